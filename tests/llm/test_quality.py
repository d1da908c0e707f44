"""The label model on votes of known accuracy, and the scorer on labels it never saw."""

from __future__ import annotations

import numpy as np

from ledgerlake.llm import quality
from ledgerlake.sources.tables import parquet_scan, table_path


def test_label_model_recovers_quality():
    rng = np.random.default_rng(3)
    truth = rng.random(20_000) < 0.8
    right = np.array([0.95, 0.9, 0.85, 0.7, 0.6])
    said = np.where(rng.random((20_000, 5)) < right, truth[:, None], ~truth[:, None]).astype(int)
    said[rng.random(said.shape) < 0.3] = quality.ABSTAIN
    patterns, place, counts = np.unique(said, axis=0, return_inverse=True, return_counts=True)
    good = quality.fit_label_model(patterns, counts.astype(float))[place.ravel()]
    assert ((good > 0.5) == truth).mean() > 0.93


def test_scores_agree_with_held_labels(spark, sf_0_01):
    scored = quality.score_documents_job(spark, sf_0_01)
    assert scored.columns == ["doc_id", "quality", "keep"]
    rows = scored.join(parquet_scan(spark, table_path(sf_0_01, "labels")).withColumnRenamed("quality", "label"), "doc_id").collect()
    good = [r.keep for r in rows if r.label == 1]
    bad = [r.keep for r in rows if r.label == 0]
    assert np.mean(good) >= 0.97
    assert np.mean(bad) <= 0.15


def test_odd_rows(spark, sf_0_001):
    rows = [(1, None), (2, ""), (None, "a"), (4, "Some words of a text. " * 90_000), (4, "x")]
    odd = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, keep string")
    weights = quality.train_quality_scorer(parquet_scan(spark, table_path(sf_0_001, "documents")))
    got = quality.score_quality(odd, weights).collect()
    assert len(got) == len(rows) and all(0 <= r.quality <= 1 for r in got)
    assert {r.doc_id for r in got if r.quality == 0} == {1, 2}
    assert quality.train_quality_scorer(odd.limit(0)) is None
    assert {r.keep for r in quality.score_quality(odd, None).collect()} == {False}


def plain_label_model(votes, rounds):
    """Expectation-maximisation over single texts, step by step."""
    good = [0.9 if v.count(1) >= 2 * v.count(0) else 0.1 for v in votes]
    for _ in range(rounds):
        sides = []
        for chances in (good, [1 - g for g in good]):
            said = [[sum(c for c, v in zip(chances, votes, strict=True) if v[k] == x) + 0.5 for x in range(3)] for k in range(len(votes[0]))]
            sides.append(((sum(chances) + 1) / (len(votes) + 2), [[n / sum(row) for n in row] for row in said]))
        likely = [[share * np.prod([table[k][x] for k, x in enumerate(v)]) for share, table in sides] for v in votes]
        good = [a / (a + b) for a, b in likely]
    return good


def test_label_model_equals_a_plain_one():
    rng = np.random.default_rng(1)
    votes = [tuple(map(int, v)) for v in rng.choice(3, (200, 4), p=[0.2, 0.6, 0.2])]
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    assert np.allclose(quality.fit_label_model(patterns, counts.astype(float))[place.ravel()], plain_label_model(votes, quality.ROUNDS))


def test_many_copies_of_few_texts_train_a_scorer(spark):
    texts = ["Some plain words of a text that reads well.", "BUY!!! NOW!!! $$$ ### CHEAP", "word word word word word word word"]
    table = spark.range(100_000).selectExpr("element_at(array('" + "','".join(texts) + "'), int(id % 3) + 1) AS text")
    drawn = quality.draw_texts(table, quality.TRAINING_DOCUMENTS).collect()
    assert sorted(r.text for r in drawn) == sorted(texts) and sum(r.copies for r in drawn) == 100_000
    assert quality.draw_texts(table, 2).count() == 2
    weights = quality.train_quality_scorer(table)
    scores = {r.doc_id: r.quality for r in quality.score_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), weights).collect()}
    assert scores[0] > 0.5 > scores[1]
