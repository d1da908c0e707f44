"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerlake.llm import spelling
from ledgerlake.llm.suffix_index import SuffixIndex

SCHEMA = "doc_id long, text string, word string, n long"


def one_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(short, long, strict=False)) if x != y), len(short))
    return short[i + (len(a) == len(b)) :] == long[i + 1 :]


def expected(texts):
    lower = {c: c + 32 for c in range(65, 91)}
    runs = Counter(w.translate(lower) for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in runs.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    form = {w: min(vs, key=lambda v: (-words[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and words[v] >= 2 * words[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())


def some_words(rng, count, letters="abé"):
    return ["".join(rng.choice(letters) for _ in range(rng.choice([4, 5, 5, 6, 6, 7, 8, 13]))) for _ in range(count)]


def test_same_as_all_pairs(spark):
    rng = random.Random(3)
    words = some_words(rng, 300) + ["Hello", "HELLO", "hello", "hallo", "Élève", "élève", "aaaaa", "aaaaaa", "a×b÷c", "x" * 3000, "x" * 3001]
    texts = [None, "", "12 -- 34", *(" ".join(rng.choices(words, weights=[rng.random() ** 4 for _ in words], k=40)) for _ in range(200))]
    texts += ["colour " * 12 + "colours " * 6 + "coulours " * 3]
    texts += [f"{words[-1]} {words[-2]} {words[-2]},hello" for _ in range(6)]
    got = spelling.spelling_variants(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA))
    want = expected(texts)
    assert sorted(map(tuple, got.collect())) == want
    assert any(r[2] != r[1] and r[1] for r in want)


def test_crowded_halves_are_dealt_over_tasks(spark):
    words = sorted(set(some_words(random.Random(4), 400, "ab")))
    table = spark.createDataFrame([(w, 3) for w in words], "word string, n long")
    found = spelling.near_words(table, index_words=7).collect()
    assert sorted((r.word, r.near) for r in found) == sorted((a, b) for a in words for b in words if one_apart(a, b))


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("query", ["b", "ab", "abcab", "zzz"])
def test_index_finds_each_kind_of_error(query):
    words = ["a", "b", "ab", "abc", "bcab", "abcab", "abcabc", "abzab", "zabcab", "zz", "zzzz", "zyz"]
    pairs = SuffixIndex(words).one_error([query], [0])
    assert {words[w] for w in pairs[1]} == {w for w in words if one_apart(query, w)}
