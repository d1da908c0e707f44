"""Language model: the forward sum against listing segmentations, and accuracy on texts kept apart."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import language
from ledgerlake.sources.tables import parquet_scan, table_path


@pytest.fixture(scope="module")
def vocabulary():
    return language.Vocabulary.load(language.vocabulary_path())


def every_cut(word, chances, unknown):
    if not word:
        return 1.0
    total = 0.0
    for n in range(1, len(word) + 1):
        chance = chances.get(word[:n], unknown if n == 1 else 0.0)
        total += chance * every_cut(word[n:], chances, unknown)
    return total


def test_sum_over_all_segmentations(vocabulary):
    rng = np.random.default_rng(1)
    weights = rng.random((len(vocabulary.pieces) + 2, 2)) / 100
    weights[-1] = 0
    model = language.LanguageModel(vocabulary, ["a", "b"], weights)
    words = ["the", "straße", "x", "ñandú", "internation", "日本", "q" * 12, "characteristics", "unterschiedlichen"]
    got = np.exp(model.word_scores(words))
    assert {"▁characteristics", "▁unterschied"} & set(vocabulary.pieces)
    for k in range(2):
        chances = dict(zip(vocabulary.pieces, weights[:, k], strict=False))
        assert np.allclose(got[:, k], [every_cut("▁" + w, chances, weights[-2, k]) for w in words])


def test_accuracy_on_held_out_documents(spark, sf_0_01):
    documents = parquet_scan(spark, table_path(sf_0_01, "documents"))
    found = language.identify_documents_job(spark, sf_0_01)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    apart = found.filter("held_out").join(documents.select("doc_id", "lang"), "doc_id").collect()
    assert len(apart) > 100
    assert sum(r.lang == r.lang_pred for r in apart) / len(apart) >= 0.95
    assert found.count() == documents.count()


def test_odd_rows(spark, sf_0_001):
    rows = [(1, None), (2, ""), (3, "12 !! 🏽"), (None, "the and of"), (5, "z" * 900_000), (5, "z")]
    odd = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, score string")
    train = parquet_scan(spark, table_path(sf_0_001, "documents"))
    model = language.train_language_model(train, language.vocabulary_path())
    got = language.identify_language(odd, model).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if r.lang_pred == "und" and r.score == 0} == {1, 2, 3}
    assert all(0 <= r.score <= 1 for r in got)
    none = language.train_language_model(train.filter(F.lit(False)), language.vocabulary_path())
    assert {r.lang_pred for r in language.identify_language(odd, none).collect()} == {"und"}


def test_texts_with_letters_stay_without_labels(spark):
    rows = [(1, "plain words", None), (2, "12 34 ...", None), (3, None, None), (4, "7 é", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs, language.vocabulary_path())
    assert sorted(r.doc_id for r in language.keep_identified(docs, model).collect()) == [1, 4]


def test_wrong_labels_are_corrected(spark, sf_0_01):
    """Labels of one English document in ten are made wrong for the test."""
    documents = parquet_scan(spark, table_path(sf_0_01, "documents"))
    wrong = F.col("lang").eqNullSafe("en") & (F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
    mislabelled = documents.withColumn("lang", F.when(wrong, "de").otherwise(F.col("lang")))
    model = language.train_language_model(mislabelled, language.vocabulary_path())
    found = {r.doc_id: r.lang for r in language.keep_identified(mislabelled, model).collect()}
    given = documents.select("doc_id", "lang", wrong.alias("wrong")).collect()
    for part in (True, False):
        right = [found[r.doc_id] == r.lang for r in given if r.wrong == part and r.doc_id in found]
        assert len(right) > 20 and sum(right) >= 0.95 * len(right)


def test_every_letter_piece_is_found(vocabulary):
    lengths, found = vocabulary.lattice([p.removeprefix("▁") for p in vocabulary.pieces])
    whole = {int(found[i, n, k]) for i, n in enumerate(lengths) for k in (n, n - 1) if 0 < k <= vocabulary.longest}
    assert whole >= set(range(len(vocabulary.pieces))) - {vocabulary.pieces.index(p) for p in vocabulary.pieces if "▁" in p[1:] or p == "▁"}


def test_unlikely_words_keep_a_score(vocabulary):
    counts = {"a": {"the": 10**8}, "b": {"und": 10**12}}
    model = language.fit(vocabulary, {name: language.Counter(words) for name, words in counts.items()})
    names, sure = language.predict_languages(["日" * 32, "日" * 100_000, "the"], model)
    assert np.isfinite(sure).all() and (sure >= 0).all() and (sure <= 1).all()
    assert names[2] == "a" and set(names) <= {"a", "b"}


def test_missing_labels_are_predicted(spark, sf_0_01):
    documents = parquet_scan(spark, table_path(sf_0_01, "documents"))
    hidden = documents.withColumn("lang", F.when(F.crc32(F.col("doc_id").cast("string")) % 3 > 0, F.col("lang")))
    model = language.train_language_model(hidden, language.vocabulary_path())
    filled = language.keep_identified(hidden, model)
    given = documents.select("doc_id", F.col("lang").alias("given"))
    rows = filled.join(hidden.filter("lang is null").select("doc_id"), "doc_id").join(given, "doc_id").filter("given is not null").collect()
    assert len({r.given for r in rows}) > 2
    assert sum(r.lang == r.given for r in rows) / len(rows) >= 0.95
