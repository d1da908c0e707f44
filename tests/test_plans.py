"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import joins
from ledgerlake.plans import etl, gateway, governance, history, metrics, reports, warehouse
from ledgerlake.sources.tables import read_source


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_captured_filter_reaches_the_parquet_scan(spark, sf_0_001):
    text = plan_text(metrics.daily_merchant_metrics_frame(spark, sf_0_001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,CAPTURED)]" in text
    assert "failure_reason" not in text


def test_lookback_filter_reaches_the_scan(spark, sf_0_001):
    text = plan_text(etl.extract(spark, sf_0_001))
    assert "GreaterThanOrEqual(authorized_at,2025-03-24T00:00)" in text


def test_metrics_aggregate_partially_before_the_shuffle(spark, sf_0_001):
    text = plan_text(metrics.daily_merchant_metrics_frame(spark, sf_0_001))
    assert "partial_count" in text and "partial_sum" in text
    assert "SortAggregate" not in text


@pytest.mark.parametrize("job", [
    metrics.daily_merchant_metrics_frame, metrics.kpi_summary_job, metrics.approx_distinct_customers_by_merchant_day_job,
    reports.merchant_leaderboard_job, reports.denormalize_payments_job, history.customer_as_of_job,
    history.customer_history_replay_job, gateway.gateway_payment_reconciliation_job,
    governance.mask_pii_job,
])
def test_no_python_evaluation(spark, sf_0_001, job):
    text = plan_text(job(spark, sf_0_001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_windows_are_partitioned(spark, sf_0_001):
    text = plan_text(reports.merchant_leaderboard_job(spark, sf_0_001))
    assert "SinglePartition" not in text.split("TakeOrderedAndProject")[-1]


def test_day_filter_prunes_exported_partitions(spark, sf_0_001, tmp_path):
    path = str(tmp_path / "export")
    warehouse.warehouse_export_job(spark, sf_0_001, path)
    one_day = spark.read.parquet(path).where(F.col("payment_date") == F.lit("2025-03-10").cast("date"))
    text = plan_text(one_day)
    assert "PartitionFilters: [isnotnull(payment_date" in text
    assert one_day.count() == spark.read.parquet(path).where("payment_date = DATE'2025-03-10'").count()
