"""Token budgets against a plain recursive allocation, and the cut inside a source."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, mix_epoch string"


def allocate(tree, budget, weights, epochs, depth=0):
    """Budget of each leaf, filling exhausted children first; ``tree`` nests dicts down to tokens."""
    capacity = lambda t: sum(map(capacity, t.values())) if isinstance(t, dict) else t * epochs
    if not isinstance(tree, dict):
        return {(): min(budget, capacity(tree))}
    shares, left, open_ = {}, min(budget, capacity(tree)), set(tree)
    weight = {k: weights[depth].get(k, 1.0) for k in tree}
    while open_:
        unit = left / sum(weight[k] for k in open_)
        full = {k for k in open_ if capacity(tree[k]) <= unit * weight[k]}
        for k in full or open_:
            shares[k] = capacity(tree[k]) if full else unit * weight[k]
        left -= sum(shares[k] for k in full)
        open_ -= full or open_
    return {(k, *rest): b for k in tree for rest, b in allocate(tree[k], shares[k], weights, epochs, depth + 1).items()}


@pytest.fixture
def documents(spark):
    spread = [("en", "src0", 300), ("en", "src1", 5), ("de", "src1", 40), ("fr", "src7", 30), (None, "src7", 10), ("en", None, 3), ("es", "src8", 1)]
    rows = [(lang, source) for lang, source, n in spread for _ in range(n)]
    return spark.createDataFrame(
        [(i, "x" * (17 * i % 400 + 1), lang, source, "clash") for i, (lang, source) in enumerate(rows)]
        + [(-1, None, "en", "src0", None), (-2, "", "en", "src0", None)],
        SCHEMA,
    )


@pytest.mark.parametrize("share", [0.1, 0.8, 1.7, 5.0])
def test_budgets_and_cuts(documents, share, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_DOCUMENTS", 20)
    sized = documents.withColumn("n", mixing.estimated_tokens(F.col("text"))).withColumn("d", mixing.source_domain(F.col("source")))
    tree = defaultdict(lambda: defaultdict(lambda: defaultdict(int)))
    size, leaf_of = {}, {}
    for r in sized.filter("n > 0").collect():
        tree[r.d][r.lang][r.source] += r.n
        size[r.doc_id], leaf_of[r.doc_id] = r.n, (r.d, r.lang, r.source)
    levels = [mixing.WEIGHTS["domain"], mixing.WEIGHTS["lang"], {}]
    wanted = allocate(tree, share * sum(size.values()), levels, mixing.MAX_EPOCHS)

    got = mixing.mix_sources(documents, budget_share=share)
    assert got.columns == ["doc_id", "text", "lang", "source", "mix_epoch", "mix_tokens"]
    rows = got.collect()
    used, cut = Counter(), Counter()
    for r in rows:
        used[leaf_of[r.doc_id]] += r.mix_tokens
        cut[leaf_of[r.doc_id]] += r.mix_tokens < size[r.doc_id]
    assert all(abs(used[leaf] - budget) <= 1 for leaf, budget in wanted.items())
    assert max(cut.values(), default=0) <= 1
    assert len({(r.doc_id, r.mix_epoch) for r in rows}) == len(rows)
    assert sorted(rows) == sorted(mixing.mix_sources(documents.repartition(3), budget_share=share).collect())


def test_empty_and_repeated_rows(documents):
    assert mixing.mix_sources(documents.limit(0)).count() == 0
    twice = mixing.mix_sources(documents.unionAll(documents), budget_share=0.5)
    assert set(Counter((r.doc_id, r.mix_epoch) for r in twice.collect()).values()) == {2}
