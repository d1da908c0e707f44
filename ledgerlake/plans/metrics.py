"""Batch metric jobs: merchant-day metrics, dashboard KPIs and sketches.

Each job reads the source folder, counts every payment once and returns a DataFrame; the
flagship job also writes its result as Parquet, one folder per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.dates import payment_day, truncate_day
from ledgerlake.functions.money import format_money
from ledgerlake.operators import aggregates
from ledgerlake.operators.filters import lookback_filter, status_filter
from ledgerlake.plans.inputs import AS_OF, LOOKBACK_DAYS, payments, table
from ledgerlake.session import fresh_dir
from ledgerlake.sources.sinks import partitioned_write
from ledgerlake.streaming.lateness import late_events_by_day

METRIC_COLUMNS = ("authorized_at", "merchant_id", "currency", "amount_captured", "fees_amount", "status")


def daily_merchant_metrics_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Captured payments per authorization day, merchant and currency (not written)."""
    return aggregates.daily_merchant_metrics(
        payments(spark, source_dir, METRIC_COLUMNS, captured_only=True)
    )


def daily_merchant_metrics_job(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The nightly batch job: merchant-day metrics written one folder per ``payment_date``.

    Replaces the previous output as a whole and returns what was written, read back.
    """
    out = output_dir or fresh_dir(spark, "daily_merchant_metrics")
    frame = daily_merchant_metrics_frame(spark, source_dir)
    partitioned_write(frame, out, ["payment_date"])
    # Read back with the written types: the day comes from folder names, not from inference.
    return spark.read.schema(frame.schema).parquet(out).select(*frame.columns)


def daily_merchant_volume_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Captured count and amount per day and merchant, all currencies together."""
    df = payments(spark, source_dir, ("authorized_at", "merchant_id", "amount_captured", "status"),
                  captured_only=True)
    return aggregates.daily_merchant_volume(df)


def status_mix_by_merchant_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment count and authorized amount per day, merchant and status as written."""
    df = payments(spark, source_dir, ("authorized_at", "merchant_id", "status", "amount_authorized"))
    return aggregates.status_mix_by_merchant_day(df)


def kpi_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard headline: payments, total revenue and mean payment, all statuses."""
    return aggregates.kpi_summary(payments(spark, source_dir, ("amount_captured",)))


def format_money_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard headline as display text: rupee sign, separators, two decimals."""
    kpi = kpi_summary_job(spark, source_dir)
    return kpi.select(
        "total_transactions",
        format_money("total_revenue").alias("total_revenue_text"),
        format_money("avg_transaction").alias("avg_transaction_text"),
    )


def daily_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard trend: revenue per authorization day, in date order."""
    return aggregates.daily_revenue(payments(spark, source_dir, ("authorized_at", "amount_captured")))


def merchant_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard bar chart: revenue per merchant id, in id order."""
    return aggregates.merchant_revenue(payments(spark, source_dir, ("merchant_id", "amount_captured")))


def payment_day_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each payment with its authorization day as a midnight timestamp and as a date."""
    df = payments(spark, source_dir, ("authorized_at",))
    return df.select(
        "payment_id",
        "authorized_at",
        truncate_day("authorized_at").alias("payment_day"),
        payment_day("authorized_at").alias("payment_date"),
    )


def approx_distinct_customers_by_merchant_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct paying customers per merchant and day, from HyperLogLog sketches.

    Payments are not de-duplicated first: a repeated row adds the same customer again, which
    a distinct count ignores, so the extra shuffle would buy nothing.
    """
    df = payments(spark, source_dir, ("authorized_at", "merchant_id", "customer_id", "status"),
                  captured_only=True, once=False)
    return aggregates.approx_distinct_customers_by_merchant_day(df)


def amount_quantiles_by_merchant_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of captured amounts per merchant."""
    df = payments(spark, source_dir, ("merchant_id", "amount_captured", "status"), captured_only=True)
    return aggregates.amount_quantiles_by_merchant(df)


def captured_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments whose status is exactly CAPTURED, every column, repeats kept."""
    return status_filter(payments(spark, source_dir, once=False))


def lookback_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments authorized in the seven days before the run's clock, with no upper bound."""
    return lookback_filter(payments(spark, source_dir, once=False), AS_OF, LOOKBACK_DAYS)



def capture_latency_by_merchant_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Authorization-to-capture latency per merchant and day: count, mean, p50 and p95."""
    df = payments(spark, source_dir, ("authorized_at", "captured_at", "merchant_id", "status"),
                  captured_only=True)
    return aggregates.capture_latency_by_merchant_day(df)


def failure_reasons_by_merchant_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed payments per day, merchant and failure reason, each payment once."""
    df = payments(
        spark, source_dir, ("authorized_at", "merchant_id", "failure_reason", "amount_authorized", "status")
    )
    return aggregates.failure_reasons_by_merchant_day(df)


def stream_late_events_by_day_job(spark: SparkSession, source_dir: str, delay_seconds: int = 3600) -> DataFrame:
    """Events that a watermark of one hour would drop, per day of arrival and merchant."""
    return late_events_by_day(table(spark, source_dir, "payment_stream"), delay_seconds)
