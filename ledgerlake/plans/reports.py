"""Merchant-day reports: rolling totals, daily ranks, top-k lists and attribute joins.

All of them start from the captured daily totals per merchant, so windows and joins work on
one row per merchant and day rather than one per payment. Joins with ``merchants`` happen after
aggregating, which is what keeps them small.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators import aggregates, customers, joins, refunds, shifts, velocity, windows
from ledgerlake.plans.inputs import AS_OF, payments, table

# The first day of the month whose books AS_OF closes.
FIRST_DAY = date(2025, 3, 1)
DAILY_COLUMNS = ("authorized_at", "merchant_id", "amount_captured", "status")


def daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Captured count and amount per authorization day and merchant, each payment once."""
    return aggregates.daily_merchant_volume(
        payments(spark, source_dir, DAILY_COLUMNS, captured_only=True)
    )


def rolling_7_row_amount_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per merchant, each active day's amount plus its six preceding active days."""
    daily = daily_totals(spark, source_dir)
    return windows.rolling_amount(daily, 7).select(
        "payment_date", "merchant_id", "amount_captured", "rolling_7d_amount"
    )


def rolling_7_day_amount_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per merchant, the amount over the seven calendar days ending on each active day."""
    daily = daily_totals(spark, source_dir)
    return windows.rolling_amount(daily, 7, calendar=True).select(
        "payment_date", "merchant_id", "amount_captured", "rolling_7d_amount"
    )


def merchant_rank_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank of each merchant within its day by captured amount, highest first."""
    daily = daily_totals(spark, source_dir)
    return windows.merchant_rank_by_day(daily).select(
        "payment_date", "merchant_id", "amount_captured", "merchant_rank_by_day"
    )


def recent_merchant_days(daily: DataFrame, merchants: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` latest merchant-days, larger amounts first within a day, with merchant names.

    The limit sits right after the sort, so Spark keeps only the top ``n`` rows per task.
    """
    enriched = joins.merchant_enrich(daily, merchants)
    return (
        enriched.orderBy(
            F.desc_nulls_last("payment_date"),
            F.desc_nulls_last("amount_captured"),
            F.asc_nulls_last("merchant_id"),
        )
        .limit(n)
        .select("payment_date", "merchant_name", "category", "txn_count", "amount_captured")
    )


def recent_merchant_days_job(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """Report of the latest merchant-days by captured amount, with name and category."""
    return recent_merchant_days(
        daily_totals(spark, source_dir), table(spark, source_dir, "merchants"), n
    )


def merchant_leaderboard(daily: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` latest merchant-days with seven-row rolling amount and rank within the day."""
    ranked = windows.merchant_rank_by_day(windows.rolling_amount(daily, 7))
    return (
        ranked.orderBy(
            F.desc_nulls_last("payment_date"),
            F.asc("merchant_rank_by_day"),
            F.asc_nulls_last("merchant_id"),
        )
        .limit(n)
        .select(
            "payment_date",
            "merchant_id",
            "amount_captured",
            "rolling_7d_amount",
            "merchant_rank_by_day",
        )
    )


def merchant_leaderboard_job(spark: SparkSession, source_dir: str, n: int = 200) -> DataFrame:
    """Leaderboard of the latest merchant-days."""
    return merchant_leaderboard(daily_totals(spark, source_dir), n)


def merchant_daily_enriched_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every captured merchant-day total with merchant name, category and country."""
    enriched = joins.merchant_enrich(
        daily_totals(spark, source_dir),
        table(spark, source_dir, "merchants"),
        ("merchant_name", "category", "country_code"),
    )
    return enriched.select(
        "payment_date",
        "merchant_id",
        "merchant_name",
        "category",
        "country_code",
        "txn_count",
        "amount_captured",
    )


def denormalize_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every payment row with its customer, merchant and method attributes."""
    return joins.denormalize_payments(
        payments(spark, source_dir, once=False),
        table(spark, source_dir, "customers"),
        table(spark, source_dir, "merchants"),
        table(spark, source_dir, "payment_methods"),
    )


def orphan_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer, merchant and method ids used by payments but missing from their tables."""
    return joins.orphan_keys(
        payments(spark, source_dir, ("customer_id", "merchant_id", "payment_method_id"), once=False),
        table(spark, source_dir, "customers"),
        table(spark, source_dir, "merchants"),
        table(spark, source_dir, "payment_methods"),
    )


def refund_link_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each refund with the payment it refunds, when that payment exists."""
    return joins.refund_link(
        payments(
            spark,
            source_dir,
            ("is_refund", "refund_of_payment_id", "status", "amount_captured", "currency"),
            once=False,
        )
    )


def refund_rate_by_merchant_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refunds per merchant and day of the refunded payment, against that day's captures."""
    return joins.refunds_by_original_day(
        payments(
            spark,
            source_dir,
            ("authorized_at", "merchant_id", "status", "amount_captured", "is_refund", "refund_of_payment_id"),
            once=False,
        )
    )


def merchant_balance_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each merchant is owed per settlement day and currency, with the running balance.

    Captured money less fees and refunds. Payments are summed per day first, so the running
    balance only orders a merchant's days. Unsettled payments (no capture time) come first.
    """
    columns = ("merchant_id", "currency", "captured_at", "amount_captured", "fees_amount", "status")
    settled = payments(spark, source_dir, columns).where(F.col("status").isin("CAPTURED", "REFUNDED"))
    total = lambda status, amount: F.coalesce(
        F.sum(F.when(F.col("status") == status, F.col(amount))), F.lit(0)
    ).cast("decimal(28,2)")
    daily = settled.groupBy(F.to_date("captured_at").alias("settlement_date"), "merchant_id", "currency").agg(
        total("CAPTURED", "amount_captured").alias("captured_amount"),
        total("CAPTURED", "fees_amount").alias("fees_amount"),
        total("REFUNDED", "amount_captured").alias("refunded_amount"),
    )
    net = (F.col("captured_amount") - F.col("fees_amount") - F.col("refunded_amount")).cast("decimal(28,2)")
    so_far = Window.partitionBy("merchant_id", "currency").orderBy(F.asc_nulls_first("settlement_date"))
    return daily.withColumn("net_amount", net).withColumn(
        "balance", F.sum("net_amount").over(so_far).cast("decimal(28,2)")
    )


def failed_payment_recovery_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each failed payment with the later one that made it good within a day."""
    return customers.failed_payment_recovery(payments(spark, source_dir, once=False))


def customer_retention_by_week_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each weekly cohort pay again in later weeks."""
    return customers.customer_retention_by_week(payments(spark, source_dir, once=False))


def payment_velocity_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each payment's customer had done in the hour and day before it, for fraud rules."""
    return velocity.payment_velocity(payments(spark, source_dir, once=False))


def refund_root_payment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each refund with the first payment behind it, however many refunds of refunds lie between."""
    return refunds.refund_roots(payments(spark, source_dir, once=False))


def refund_funding_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The captured payments that pay for each refund, first in, first out, and what is not covered."""
    return refunds.refund_funding(payments(spark, source_dir, once=False))


def merchant_level_shifts_job(
    spark: SparkSession, source_dir: str, first_day: date = FIRST_DAY, last_day: date = AS_OF.date() - timedelta(days=1)
) -> DataFrame:
    """Merchants whose daily number of captured payments moved to a new level in a period."""
    captured = payments(spark, source_dir, ("merchant_id", "authorized_at"), captured_only=True)
    return shifts.merchant_level_shifts(captured, first_day, last_day)


def metrics_by_any_level_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, captures and customers for every combination of category, country, method and currency."""
    return aggregates.metrics_by_any_level(
        payments(spark, source_dir, ("customer_id", "merchant_id", "payment_method_id", "currency", "status", "amount_captured")),
        *(table(spark, source_dir, name) for name in ("customers", "merchants", "payment_methods")),
    )
