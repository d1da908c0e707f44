"""Written outputs: rerunnable loads, clustered layout, restores and per-day replacement."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlake.plans import history, metrics, warehouse
from ledgerlake.sources.sinks import clustered_write, partitioned_write
from ledgerlake.sources.tables import read_source


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_star_load_rerun_changes_no_table(spark, odd, tmp_path):
    root = str(tmp_path / "dwh")
    first = warehouse.load_star_schema(spark, odd, root, "dwh_rerun_test")
    before = {name: rows_of(spark.read.parquet(path)) for name, path in first.items()}
    warehouse.load_star_schema(spark, odd, root, "dwh_rerun_test")
    after = {name: rows_of(spark.read.parquet(path)) for name, path in first.items()}
    assert before == after
    fact = spark.table("dwh_rerun_test.fact_payment")
    assert fact.select("payment_key").distinct().count() == fact.count()
    assert fact.count() == fact.select("payment_id").distinct().count()
    quarantined = spark.read.parquet(f"{root}/quarantine/payments")
    assert quarantined.where(F.size("reasons") == 0).count() == 0


def test_clustered_files_are_sorted_and_disjoint(spark, sf_0_01, tmp_path):
    out = str(tmp_path / "clustered")
    df = warehouse.clustered_fact_write_job(spark, sf_0_01, out)
    assert df.count() == read_source(spark, sf_0_01, "payments").distinct().count()

    def key(row):
        d, m, s = row
        return (d is not None, d or dt.date.min, m is not None, m or "", s is not None, s or "")

    ranges = []
    for f in sorted(glob.glob(f"{out}/*.parquet")):
        t = pq.read_table(f, columns=["payment_date", "merchant_id", "status"]).to_pylist()
        keys = [key((r["payment_date"], r["merchant_id"], r["status"])) for r in t]
        if keys:
            assert keys == sorted(keys)
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi < lo


def test_restore_writes_a_new_table_and_leaves_the_log(spark, odd, tmp_path):
    before = rows_of(read_source(spark, odd, "payment_changes"))
    target = str(tmp_path / "restored")
    restored = history.restore_payments_as_of_job(spark, odd, target=target)
    assert restored.count() == history.payments_as_of_job(spark, odd, history.RESTORE_POINT).count()
    assert rows_of(read_source(spark, odd, "payment_changes")) == before
    deleted_later = history.payments_as_of_job(spark, odd, dt.datetime(2025, 3, 31, 2))
    assert deleted_later.count() < restored.count()


def test_dynamic_day_write_keeps_untouched_days(spark, odd, tmp_path):
    daily = metrics.daily_merchant_metrics_frame(spark, odd).where(F.col("payment_date").isNotNull())
    path = str(tmp_path / "days")
    partitioned_write(daily, path, ["payment_date"])
    late = daily.where(F.col("payment_date") >= F.lit(dt.date(2025, 3, 20))).withColumn(
        "txn_count", F.col("txn_count") + 1
    )
    partitioned_write(late, path, ["payment_date"], dynamic=True)
    back = spark.read.parquet(path)
    early = back.where(F.col("payment_date") < F.lit(dt.date(2025, 3, 20)))
    assert rows_of(early.select(*daily.columns)) == rows_of(
        daily.where(F.col("payment_date") < F.lit(dt.date(2025, 3, 20)))
    )
    assert rows_of(back.where(F.col("payment_date") >= F.lit(dt.date(2025, 3, 20))).select(*daily.columns)) == rows_of(late)


def test_only_a_key_too_large_for_one_file_is_spread(spark, tmp_path):
    rows = [("hot", f"{i:04}") for i in range(600)] + [(f"k{i:02}", "x") for i in range(40)]
    # These few rows would otherwise be put together in one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = clustered_write(spark.createDataFrame(rows, "k string, id string"), str(tmp_path / "c"), ["k"], "id", rows_per_file=100)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [pq.read_table(f).to_pylist() for f in glob.glob(f"{path}/*.parquet")]
    holding = lambda k: sum(any(r["k"] == k for r in rows) for rows in files)
    assert holding("hot") > 1 and all(holding(f"k{i:02}") == 1 for i in range(40))
    assert sum(map(len, files)) == len(rows)
