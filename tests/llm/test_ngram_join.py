"""The Jaccard join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerlake.llm import ngram_join
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.shingles import shingle_set, word_numbers

SCHEMA = "doc_id long, text string, set_id string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            both = len(x & sets[j])
            if both and 100 * both >= 80 * len(x | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    first = {}
    for (doc, _, _), g in zip(rows, group, strict=True):
        first[g] = min(first.get(g, doc), doc)
    return sorted((doc, len(s), first[g]) for (doc, _, _), s, g in zip(rows, sets, group, strict=True))


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    line = " ".join(rng.choices(vocabulary, k=20))
    texts = [None, "", " \n", "one two", "One  TWO", "one two three", "é b c d e f", "x" * 600_000 + " tail"]
    for _ in range(30):
        base = rng.choices(vocabulary, k=rng.choice([6, 30, 120]))
        texts += [" ".join(base), " ".join(base).upper()] + [edited(rng, base, k) for k in (1, 1, 2, 3, 5)]
        texts.append(line + " " + " ".join(rng.choices(vocabulary, k=rng.choice([1, 4, 60]))))
    rng.shuffle(texts)
    return [(i, t, "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize("common_least", [32, 2])
def test_same_groups_as_all_pairs(spark, rows, common_least, monkeypatch):
    monkeypatch.setattr(ngram_join, "COMMON_LEAST", common_least)
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_clusters_larger_than_a_block(spark, rows, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 3)
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_empty_table_null_and_repeated_ids(spark):
    assert ngram_join.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    odd = [(7, "a b c d e f", None), (7, "a b c d e f", None), (None, "a b c d e f", None), (None, None, None)]
    got = ngram_join.near_duplicates(spark.createDataFrame(odd, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, got))) == ["(7, 2, 7)", "(7, 2, 7)", "(None, 0, None)", "(None, 2, 7)"]


def test_words_of_a_text_longer_than_a_block():
    rng = random.Random(1)
    words = [rng.choice("abcdef") * rng.randrange(1, 9) for _ in range(300_000)]
    long, *short = word_numbers([" ".join(words), *words[:50]])
    assert len(long) == len(words)
    assert np.array_equal(long[:50], np.concatenate(short))
    assert len(shingle_set(long)) == len(shingles(" ".join(words)))


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    chain, star = rng.sample(range(10**12), 40), rng.sample(range(10**12), 60)
    links = [*zip(chain, chain[1:], strict=False), *((star[0], x) for x in star), (None, 3), (star[1], star[0])]
    table = spark.createDataFrame(links, "a long, b long")
    expected = sorted((dict.fromkeys(chain, min(chain)) | dict.fromkeys(star, min(star))).items())
    assert sorted(map(tuple, connected_components(table).collect())) == expected


def test_nodes_of_several_passes_come_once(spark):
    assert sorted(map(tuple, connected_components(spark.createDataFrame([(5, 2), (5, 9)], "a long, b long")).collect())) == [(2, 2), (5, 2), (9, 2)]
    rng = random.Random(7)
    nodes = rng.sample(range(10**12), 600)
    stars = [nodes[i : i + 6] for i in range(0, 600, 6)]
    links = [(star[0], x) for star in stars for x in star[1:]]
    rng.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    assert sorted(map(tuple, got)) == sorted((x, min(star)) for star in stars for x in star)
