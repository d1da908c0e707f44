"""The pseudonymized copy: unrecognisable people, the same joins and counts."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import functions as F

from ledgerlake.functions.masking import pseudonym
from ledgerlake.operators.governance import IDENTIFYING_COLUMNS
from ledgerlake.plans.governance import CUSTOMER_TABLES, pseudonymized_dev_copy_job
from ledgerlake.sources.tables import read_source


def test_is_the_standard_keyed_hash(spark):
    values = ["", "a@x.com", "A@x.com", "Zoë " * 100, None]
    got = spark.createDataFrame([(v,) for v in values], "v string").select(pseudonym("v", "email", b"made up")).collect()
    key = hmac.digest(b"made up", b"email", "sha256")
    assert [r[0] for r in got] == [v if v is None else hmac.new(key, v.encode(), hashlib.sha256).hexdigest() for v in values]


def test_copy_keeps_rows_and_counts_but_no_person(spark, odd, tmp_path):
    secret = b"made up for the test"
    result = pseudonymized_dev_copy_job(spark, odd, str(tmp_path / "copy"), secret)
    original = read_source(spark, odd, "customers")
    for name, counted in CUSTOMER_TABLES.items():
        rows = read_source(spark, odd, name).groupBy("customer_id").agg(F.count("*").alias(counted))
        original = original.join(rows, "customer_id", "left").fillna(0, [counted])
    named = original.withColumns({c: pseudonym(c, c, secret) for c in IDENTIFYING_COLUMNS})
    assert result.columns == named.columns and sorted(map(repr, result.collect())) == sorted(map(repr, named.collect()))

    for name in ("customers", *CUSTOMER_TABLES):
        source, copy = read_source(spark, odd, name), read_source(spark, str(tmp_path / "copy"), name)
        others = [c for c in source.columns if c not in IDENTIFYING_COLUMNS]
        assert copy.columns == source.columns
        assert copy.select(others).exceptAll(source.select(others)).count() == 0 and copy.count() == source.count()
        for c in set(IDENTIFYING_COLUMNS) & set(source.columns):
            assert copy.select(c).dropna().intersect(source.select(c)).count() == 0
            assert copy.select(c).distinct().count() == source.select(c).distinct().count()


def test_secrets_differ_from_copy_to_copy(spark, odd):
    first, second = (pseudonymized_dev_copy_job(spark, odd).select("customer_id").dropna() for _ in range(2))
    assert first.intersect(second).count() == 0
