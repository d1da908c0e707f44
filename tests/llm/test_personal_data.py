"""Personal data spans against the plain patterns, and identifiers learned from context.

All addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import random
import re

from ledgerlake.llm import personal_data

SCHEMA = "doc_id long, text string, known string"


def luhn(digits):
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def plain(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, keep) in enumerate(rules) for m in re.finditer(p, text) if keep(m[0]))


def found(rows):
    return {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans if s.kind < 4] for r in rows}


def test_rules_equal_the_plain_patterns(spark):
    rng = random.Random(9)
    parts = ["a", "B.c", "@", "x@y.z", ".", "-", "%", "+", "1", "25", "255", "300", "0007", "4242424242424242", " ", "(", ")", "\n", "é", "🏽", "1.2.3.4", "+1 (555) 010-9999", "4000 0566 5566 5556"]
    texts = ["", *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(600))]
    # Two kinds from the same place on, the longer one first.
    texts += ["1.2.3.4@x.yy", "4242424242424242@x.yy", "+15550109999@sms.example"]
    texts += ["1 " * 60_000, "a" * 3000 + "@b" + ".c" * 50_000, "9" * 3000, "é x@y.zz 1.2.3.4\n" * 3000, "+1" + " 1" * 50_000]
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(None, None, None)]
    got = personal_data.personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert found(got) == {i: plain(t or "") for i, t, _ in rows}


def test_context_finds_unknown_identifiers(spark):
    rng = random.Random(2)
    number = lambda: "".join(rng.choices("0123456789", k=16))
    card = lambda: next(n for n in iter(number, None) if luhn(n))
    misread = next(n for n in iter(number, None) if not luhn(n))
    texts = [f"paid with card {card()} today" for _ in range(30)] + [f"my card {misread}, thanks", "room 12 in 1999", "room 14"]
    rows = [(i, t, None) for i, t in enumerate(texts)] * 2
    got = personal_data.personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    extra = {(r.doc_id, s.value, s.start) for r in got for s in r.spans if s.kind == 4}
    assert extra == {(30, misread, 8)}
    assert personal_data.personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_context_finds_formats_that_no_pattern_knows(spark):
    rng = random.Random(4)
    seeds = [f"u{i}@mail.example" for i in range(15)] + [f"10.0.{i}.{rng.randrange(256)}" for i in range(15)]
    unknown = ["(555) 010-9999", "555 010 4321", "QQ-123456-C", "maria_k", "@lenakurz"]
    texts = [f"{word} please contact {x} {rng.choice(['soon', 'today', 'first'])}" for word, x in zip("abcdefghijklmnopqrstuvwxyzabcd", seeds, strict=True)]
    texts += [f"you may contact {x}, or wait" for x in unknown]
    texts += ["contact 12 people", "order 5550104 shipped", "part AB-778899 fits", "snake_case names"]
    got = personal_data.personal_data(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {(r.doc_id, s.value) for r in got for s in r.spans if s.kind == 4} == {(30 + i, x) for i, x in enumerate(unknown)}
    assert all(texts[r.doc_id][s.start : s.end] == s.value for r in got for s in r.spans)


def test_context_words_count_however_far_away(spark):
    gap = " .-" * 100
    texts = [f"contact{gap} u{i}@mail.example" for i in range(30)] + [f"contact{gap} QQ-123456-C"]
    got = personal_data.personal_data(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert [(r.doc_id, s.value) for r in got for s in r.spans if s.kind == 4] == [(30, "QQ-123456-C")]
