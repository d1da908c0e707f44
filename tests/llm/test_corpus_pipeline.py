"""The stages of the corpus pipeline, one after the other, on documents with known faults.

Keys in these texts are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import decontamination, ngram_join
from ledgerlake.llm.secrets import scan_texts
from ledgerlake.sources.tables import parquet_scan, table_path


def test_each_stage_takes_effect(spark, sf_0_01, tmp_path):
    docs = parquet_scan(spark, table_path(sf_0_01, "documents"))
    items = parquet_scan(spark, table_path(sf_0_01, "benchmark"))
    passage = items.orderBy("item_id").first().text
    odd = [(-1, "12 34 ...", "en", "src0", 9), (-2, passage, "en", None, None), (-3, None, None, None, None), (-4, "see token=abcdefgh there", None, "src2", 24)]
    current = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name)
        result = stage(spark, current, sf_0_01)
        assert result.columns[:5] == docs.columns
        result.write.parquet(path)
        current = spark.read.parquet(path)
        kept[name] = {r.doc_id: r.text for r in current.collect()}
    assert not {-1, -3} & kept["language"].keys() and {-2, -4} <= kept["language"].keys()
    assert len(kept["language"]) >= docs.count()
    groups = ngram_join.near_duplicates(docs).collect()
    assert all((r.doc_id == r.component_id) == (r.doc_id in kept["near_duplicates"]) for r in groups)
    found = decontamination.benchmark_passages(docs, items).filter(decontamination.is_contaminated()).collect()
    gone = kept["near_duplicates"].keys() - kept["decontamination"].keys()
    assert gone == {-2} | {r.doc_id for r in found} & kept["near_duplicates"].keys()
    assert kept["secrets"].keys() == kept["decontamination"].keys()
    assert kept["secrets"][-4] == "see [SECRET] there"
    assert not any(scan_texts(list(kept["secrets"].values()))[0])
    assert kept["mix"].keys() < kept["secrets"].keys()


def test_run(spark, sf_0_001):
    mixed = corpus_pipeline.run(spark, sf_0_001)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "mix_epoch", "mix_tokens"]
    assert mixed.count() > 0


def test_missing_languages_are_filled_in(spark, sf_0_01):
    docs = parquet_scan(spark, table_path(sf_0_01, "documents"))
    hidden = docs.withColumn("lang", F.when(docs.doc_id % 4 > 0, docs.lang))
    found = {r.doc_id: r.lang for r in corpus_pipeline.identify(spark, hidden, sf_0_01).collect()}
    truth = {r.doc_id: r.lang for r in docs.filter("doc_id % 4 = 0 and lang is not null").collect() if r.doc_id in found}
    assert len(set(truth.values())) > 2
    assert sum(found[k] == lang for k, lang in truth.items()) >= 0.95 * len(truth)


def test_empty_and_unusual_tables(spark, sf_0_001):
    schema = "kind string, doc_id long, spans int, text string, component_id long, lang string, source string, items string"
    rows = [("a", 1, 2, "Plain words about nothing much.", 9, None, None, "x"), ("a", 1, 2, "Plain words about nothing much.", 9, None, None, "x")]
    for given in ([], [*rows, (None,) * 8, ("b", None, None, "see token=abcdefgh there", None, "en", "s", None)]):
        docs = spark.createDataFrame(given, schema)
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, sf_0_001)
            assert name == "mix" or docs.columns == [c.split()[0] for c in schema.split(", ")]
        assert {r.text for r in docs.collect()} <= {rows[0][3], "see [SECRET] there"}
