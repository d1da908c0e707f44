"""Secret spans against the plain patterns, and the network on findings kept apart.

All keys and passwords here are made up for the test.
"""

from __future__ import annotations

import random
import re

import numpy as np

from ledgerlake.llm import secrets

SCHEMA = "doc_id long, text string, spans string"


def plain(text):
    """The documented patterns, matched one after the other, failing matches dropped."""
    names = "|".join("".join(f"[{c}{c.upper()}]" for c in n) for n in ("password", "passwd", "secret", "token", "api", "key"))
    p, pw, s, t, api, key = names.split("|")
    assign = rf"""({p}|{pw}|{s}|{t}|{api}_?{key})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out = [("assign", *m.span()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    out += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out, key=lambda x: (x[1], secrets.KINDS.index(x[0])))


def odd_texts():
    rng = random.Random(4)
    parts = ["token", "TOKEN=", "api_key", "ApiKey: '", "secret = ", "passwd", ":", "=", "\"", " ", "\n", "é", "abc", "Kelvin", "AKIA", "AKIA" + "Z9" * 8, "0f" * 12, "0f" * 11, "ſecret=abcdefgh", "-", "."]
    return ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(400)]


def test_rules_equal_the_plain_patterns(spark):
    texts = ["", *odd_texts(), "a" * 700_000 + " token=abcdef1 " + "é " * 400_000 + "0a" * 20]
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(None, None, None)]
    got = secrets.secret_spans(spark.createDataFrame(rows, SCHEMA), None).collect()
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in got}
    assert found == {i: plain(t or "") for i, t, _ in rows}
    assert secrets.secret_spans(spark.createDataFrame([], SCHEMA), None).count() == 0


def made_up_findings(rng, n):
    key = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=rng.randrange(20, 40)))
    word = lambda: "".join(rng.choices(["an", "the", "ing", "or", "pre", "tion"], k=6)) + rng.choice(["", "-2024", ".html"])
    rows, labels = [], []
    for i in range(n):
        token = key() if i % 2 else word()
        text = f"some words {token} more"
        rows.append(secrets.window(text, 11, 11 + len(token)))
        labels.append(float(i % 2))
    return np.frombuffer(b"".join(rows), dtype=np.uint8).reshape(n, -1).astype(np.int64), np.array(labels)


def test_network_finds_unseen_keys():
    rng = random.Random(8)
    network = secrets.train_secret_network(*made_up_findings(rng, 1200))
    rows, labels = made_up_findings(rng, 600)
    said = network.probabilities(rows) >= network.threshold
    assert said[labels == 1].mean() >= 0.95
    assert said[labels == 0].mean() <= 0.05
    text = "see " + "Zq8" * 9 + " and token=abcdefgh and preparationtheory-2024"
    spans = secrets.find_secrets([text], network)[0]
    assert spans == [("learned", 4, 31), ("assign", 36, 50)]
    assert secrets.redacted(text, spans) == "see [SECRET] and [SECRET] and preparationtheory-2024"


def test_recall_holds_for_low_thresholds():
    rng = random.Random(8)
    network = secrets.train_secret_network(*made_up_findings(rng, 1200))
    # The same network with lower probabilities throughout: its threshold falls to one in a thousand.
    network.shift += np.log(0.001 / 0.999) - np.log(network.threshold / (1 - network.threshold))
    network.threshold = 0.001
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    texts = [f"some words {''.join(rng.choices(letters, k=rng.randrange(20, 40)))} more" for _ in range(600)]
    assert sum(map(bool, secrets.find_secrets(texts, network))) >= 0.95 * len(texts)


def test_keys_at_the_end_of_long_runs():
    rng = random.Random(8)
    network = secrets.train_secret_network(*made_up_findings(rng, 1200))
    path = "theory/another/preparing/mention/ingoring/theother/nation-2024/ortheing/"
    key = "Zq8Kw3Xv9Rt5" * 2
    assert secrets.find_secrets([f"see {path} end", f"see {path}{key} end"], network) == [[], [("learned", 4, 4 + len(path + key))]]


def test_windows_are_labelled_by_what_they_hold(spark):
    path, key = "theory/another/preparing/mention/" * 4, "0f1e2d3c" * 5
    found = secrets.labelled_findings(spark.createDataFrame([(1, f"see {path}{key} end", None)], SCHEMA)).collect()
    inside = {bytes(r.seen)[secrets.BEFORE : secrets.BEFORE + secrets.INSIDE].decode(): r.secret for r in found}
    assert inside[path[: secrets.INSIDE]] == 0 and inside[key] == 1
    assert all((key[:12] in text) == label for text, label in inside.items() if text != key[20:])


def test_training_on_documents_and_redaction(spark):
    rng = random.Random(6)
    hexes = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(60)]
    rows = [(i, f"words and thingsareverylong{i} token = {h} end", None) for i, h in enumerate(hexes)] + [(99, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    network = secrets.fit_secret_network(secrets.labelled_findings(docs))
    clean = secrets.redact_secrets(docs, network)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[99] is None
    assert all(plain(t or "") == [] and (t is None or t.startswith("words and things")) for t in texts.values())


def test_small_tables_have_a_network_too(spark):
    texts = ["see Zq8Kw3Xv9Rt5Hm2Lp7Jd now", "see theother/preparing/mention-2024.html now", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    for known in (docs, docs.limit(0)):
        network = secrets.fit_secret_network(secrets.labelled_findings(known))
        spans = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.secret_spans(docs, network).collect()}
        assert spans == {0: [("learned", 4, 24)], 1: [], 2: []}
