"""Approximate aggregates against exact answers computed by brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerlake.operators import aggregates
from ledgerlake.operators.filters import status_filter
from ledgerlake.sources.tables import read_source


def test_distinct_customers_within_bounds(spark, sf_0_01, odd):
    for folder in (sf_0_01, odd):
        pays = read_source(spark, folder, "payments")
        keys = ["payment_date", "merchant_id"]
        exact = (
            status_filter(pays)
            .groupBy(F.to_date("authorized_at").alias("payment_date"), "merchant_id")
            .agg(F.count_distinct("customer_id").alias("exact"))
        )
        est = aggregates.approx_distinct_customers_by_merchant_day(pays)
        on = [exact[k].eqNullSafe(est[k]) for k in keys]
        both = exact.join(est, on, "full_outer").select("exact", "distinct_customers").collect()
        assert all(r.exact is not None and r.distinct_customers is not None for r in both)
        for r in both:
            if r.exact <= 10:
                assert r.distinct_customers == r.exact
            else:
                assert abs(r.distinct_customers - r.exact) <= 0.15 * r.exact


def test_distinct_customers_on_a_large_group(spark):
    # One group with many customers, to exercise the estimating range of the sketch.
    df = spark.range(200_000).select(
        F.lit("2025-03-01 10:00:00").cast("timestamp_ntz").alias("authorized_at"),
        F.lit("mch_hot").alias("merchant_id"),
        F.concat(F.lit("cus_"), (F.col("id") % 50_000).cast("string")).alias("customer_id"),
        F.lit("CAPTURED").alias("status"),
    )
    r = aggregates.approx_distinct_customers_by_merchant_day(df).first()
    assert abs(r.distinct_customers - 50_000) <= 0.15 * 50_000


def test_quantiles_rank_error_within_one_percent(spark, sf_0_01):
    pays = read_source(spark, sf_0_01, "payments").distinct()
    got = {r.merchant_id: r for r in aggregates.amount_quantiles_by_merchant(pays).collect()}
    amounts = (
        status_filter(pays).where(F.col("amount_captured").isNotNull())
        .groupBy("merchant_id").agg(F.sort_array(F.collect_list("amount_captured")).alias("a"))
        .collect()
    )
    assert set(got) == {r.merchant_id for r in amounts}
    for r in amounts:
        values, n = r.a, len(r.a)
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = max(1, math.ceil(p * n))
            answer = getattr(got[r.merchant_id], name)
            assert answer in values
            ranks = [i + 1 for i, v in enumerate(values) if v == answer]
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9


def test_capture_latency_against_exact(spark, sf_0_01):
    pays = read_source(spark, sf_0_01, "payments").distinct()
    got = {(r.payment_date, r.merchant_id): r for r in aggregates.capture_latency_by_merchant_day(pays).collect()}
    secs = (F.unix_micros(F.col("captured_at").cast("timestamp")) - F.unix_micros(F.col("authorized_at").cast("timestamp"))) / 1e6
    exact = (
        status_filter(pays).where(F.col("captured_at").isNotNull() & F.col("authorized_at").isNotNull())
        .groupBy(F.to_date("authorized_at").alias("d"), "merchant_id")
        .agg(F.sort_array(F.collect_list(secs)).alias("s"))
        .collect()
    )
    assert len(got) == len(exact)
    assert any(v < 0 for r in exact for v in r.s)
    for r in exact:
        g = got[(r.d, r.merchant_id)]
        n = len(r.s)
        assert g.captured_count == n
        assert math.isclose(g.mean_seconds, sum(r.s) / n, rel_tol=1e-9, abs_tol=1e-6)
        for p, v in ((0.5, g.p50_seconds), (0.95, g.p95_seconds)):
            exact_rank = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, x in enumerate(r.s) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9
