"""Benchmark passages against a brute-force search for every window."""

from __future__ import annotations

import random
import re

import pytest

from ledgerlake.llm import decontamination
from ledgerlake.llm.decontamination import benchmark_passages, is_contaminated


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items):
    mine, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        width = min(13, len(other))
        for i in range(len(other) - width + 1 if width else 0):
            for k in range(len(mine) - width + 1):
                if mine[k : k + width] == other[i : i + width]:
                    hit |= set(range(k, k + width))
                    found.add(item)
    return len(mine), len(hit), sorted(found - {None})


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(2)
    vocabulary = ["a", "b", "é", "Zoë", "x9", "THE", "…", "don't"]
    say = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-", "?? "]) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([3, 5, 13, 14, 30, 40, 12])] + [(90, None), (91, ""), (92, " ,. ")]
    items += [(8, items[4][1]), (None, say(20))]
    texts = [None, "", "...", "a b", say(20_000)] + [say(rng.randrange(60)) for _ in range(60)]
    for _, item in items:
        texts += [say(30) + (item or "").upper() + say(9), (item or "")[8:]]
    return [(i, t, 1) for i, t in enumerate(texts)], items


@pytest.mark.parametrize("automaton_words", [500_000, 45, 15])
def test_same_as_brute_force(spark, tables, automaton_words, monkeypatch):
    rows, items = tables
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", automaton_words)
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    got = benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in got] == [brute_force(t, items) for _, t, _ in rows]
    for row, (_, text, _) in zip(got, rows, strict=True):
        assert sum(len(words(text[s.start : s.end])) for s in row.spans) == row.n_hit


def test_empty_tables_and_threshold(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b")], "item_id long, text string")
    assert benchmark_passages(docs.limit(0), items).count() == 0
    assert sorted(r.n_hit for r in benchmark_passages(docs, items.limit(0)).collect()) == [0, 0]
    assert benchmark_passages(docs, items).filter(is_contaminated()).count() == 1


def test_dropping_is_the_same_in_parts(spark, tables, monkeypatch):
    rows, items = tables
    docs = spark.createDataFrame(rows + rows[-4:], "doc_id long, text string, item_id int")
    items = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(decontamination.drop_contaminated(docs, items).collect(), key=repr)
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 30)
    parts = list(decontamination.benchmark_parts(items))
    assert len(parts) > 3 and all(sum(len(w) for _, w in part.items) <= 30 for part in parts)
    assert parts[0].finder is parts[0].finder
    dropped = decontamination.drop_contaminated(docs, items)
    assert dropped.schema == docs.schema and sorted(dropped.collect(), key=repr) == whole
    assert 0 < len(whole) < docs.count()
