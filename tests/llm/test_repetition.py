"""Periodic runs against a brute-force search over every period."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

from ledgerlake.llm import repetition

SCHEMA = "doc_id long, text string, runs string, collapsed string"


def brute_force(words):
    """Every maximal stretch of smallest period q, at least 24 words and three periods long."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i + q - start
                if length >= max(24, 3 * q):
                    found.setdefault((start, length), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def expected(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = brute_force(words)
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
    digest = [
        hashlib.sha256(t.encode()).hexdigest()
        for t in ("".join(f"{s},{n},{q}\n" for s, n, q in runs), " ".join(w for i, w in enumerate(words) if i not in gone))
    ]
    strongest = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
    return (doc_id, len(runs), *strongest, *digest)


def repetitive_texts():
    rng = random.Random(11)
    texts = [None, "", " \t\n", "a", "a " * 23, "a " * 24, "a b " * 12, "a b c " * 7 + "a b", "one word only"]
    texts += [" ".join("abcdefgh") + " " + "x y z " * 9 + "x q", "la " * 5000, "a a b a a b a a c " * 40]
    for _ in range(300):
        words = []
        while len(words) < rng.choice([20, 60, 400]):
            part = [rng.choice("abc" if rng.random() < 0.5 else "abcdefghijklmnop") for _ in range(rng.choice([1, 2, 3, 8, 9, 17, 33, 70]))]
            words += (part * rng.randrange(1, 7))[: rng.randrange(1, 300)]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


def test_same_as_brute_force(spark):
    rows = [(i, t, "x", None) for i, t in enumerate(repetitive_texts())]
    rows += [rows[9], (None, "a " * 30, None, None)]
    got = repetition.summarise_repetitions(spark.createDataFrame(rows, SCHEMA)).collect()
    want = [expected(i, t) for i, t, _, _ in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert sum(r[1] for r in want) > 200


def test_runs_stay_within_their_text(spark):
    rows = [(i, "a b c d " * 5, None, None) for i in range(4)]
    found = repetition.collapse_repetitions(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.runs for r in found] == [[]] * 4
    assert {r.collapsed for r in found} == {("a b c d " * 5).strip()}


def test_empty_table(spark):
    assert repetition.summarise_repetitions(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_period_in_a_long_text(spark):
    rng = random.Random(5)
    part = [str(rng.randrange(10**9)) for _ in range(70_000)]
    text = " ".join([*part, *part, *part, *part[:10]])
    (row,) = repetition.summarise_repetitions(spark.createDataFrame([(1, text, None, None)], SCHEMA)).collect()
    assert (row.start, row.length, row.period) == (0, 210_010, 70_000)
