"""Merchant and dashboard aggregates over payments.

Every aggregate here runs as a partial aggregation inside each task followed by one shuffle of
the partial results on the group keys, so a merchant holding a large share of the payments
costs no more than any other group. Inputs hold one row per payment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import payment_day
from ledgerlake.operators.filters import CAPTURED, status_filter
from ledgerlake.schemas import MONEY_SUM


def daily_merchant_metrics(payments: DataFrame) -> DataFrame:
    """Captured payments per authorization day, merchant and currency.

    ``txn_count`` counts captured payments (NULL amounts included); the amounts are sums of
    the non-NULL values. Currencies are kept apart and never converted.
    """
    return (
        status_filter(payments)
        .groupBy(payment_day("authorized_at").alias("payment_date"), "merchant_id", "currency")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("amount_captured").alias("amount_captured"),
            F.sum("fees_amount").alias("fees_amount"),
        )
    )


def daily_merchant_volume(payments: DataFrame, by_currency: bool = False) -> DataFrame:
    """Captured payment count and amount per authorization day and merchant.

    Currencies are added together unless ``by_currency`` keeps them apart.
    """
    keys = [payment_day("authorized_at").alias("payment_date"), F.col("merchant_id")]
    if by_currency:
        keys.append(F.col("currency"))
    return (
        status_filter(payments)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("amount_captured").alias("amount_captured"),
        )
    )


def status_mix_by_merchant_day(payments: DataFrame) -> DataFrame:
    """Payment count and authorized amount per day, merchant and status as written."""
    return payments.groupBy(
        payment_day("authorized_at").alias("payment_date"), "merchant_id", "status"
    ).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount_authorized").alias("amount_authorized"),
    )


def _revenue(amount: str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0).cast(MONEY_SUM)).alias("revenue")


def kpi_summary(
    payments: DataFrame, amount: str = "amount_captured", by_currency: bool = False
) -> DataFrame:
    """One row: number of payments, total revenue (0 when none) and mean payment value.

    The mean is over non-NULL amounts, ``DECIMAL(22,6)`` rounded half up, NULL when none.
    Currencies are added together unless ``by_currency`` gives one row per currency.
    """
    grouped = payments.groupBy("currency") if by_currency else payments.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.coalesce(F.sum(amount), F.lit(0).cast(MONEY_SUM)).alias("total_revenue"),
        F.avg(amount).alias("avg_transaction"),
    )


def daily_revenue(
    payments: DataFrame, amount: str = "amount_captured", by_currency: bool = False
) -> DataFrame:
    """Revenue per authorization day in date order; payments without a day are left out.

    ``by_currency`` keeps currencies apart instead of adding them together.
    """
    keys = [payment_day("authorized_at").alias("payment_date")] + (["currency"] if by_currency else [])
    return (
        payments.where(F.col("authorized_at").isNotNull())
        .groupBy(*keys)
        .agg(_revenue(amount))
        .orderBy(*(["payment_date", "currency"] if by_currency else ["payment_date"]))
    )


def merchant_revenue(
    payments: DataFrame, amount: str = "amount_captured", by_currency: bool = False
) -> DataFrame:
    """Revenue per merchant id in id order; payments without a merchant are left out.

    ``by_currency`` keeps currencies apart instead of adding them together.
    """
    keys = ["merchant_id"] + (["currency"] if by_currency else [])
    return (
        payments.where(F.col("merchant_id").isNotNull())
        .groupBy(*keys)
        .agg(_revenue(amount))
        .orderBy(*keys)
    )


def approx_distinct_customers_by_merchant_day(payments: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct paying customers per authorization day and merchant.

    Each task builds a fixed-size HyperLogLog sketch per group and only the sketches are
    shuffled, so the cost does not grow with a hot merchant's customer count. The sketch keeps
    exact coupon lists while a group is small, so small counts come out exact; with
    ``lg_k=12`` the relative standard error of large counts is about 1.6%.
    """
    return (
        status_filter(payments)
        .groupBy(payment_day("authorized_at").alias("payment_date"), "merchant_id")
        .agg(F.hll_sketch_agg("customer_id", lg_k).alias("_sketch"))
        .select(
            "payment_date",
            "merchant_id",
            F.hll_sketch_estimate("_sketch").alias("distinct_customers"),
        )
    )


def amount_quantiles_by_merchant(
    payments: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of captured amounts per merchant.

    Mergeable quantile summaries are built per task and combined after the shuffle; each
    answer is one of the group's amounts with a rank error of at most ``n / accuracy``.
    """
    captured = status_filter(payments).where(F.col("amount_captured").isNotNull())
    q = F.percentile_approx("amount_captured", list(quantiles), accuracy)
    names = [f"p{round(p * 100)}" for p in quantiles]
    return (
        captured.groupBy("merchant_id")
        .agg(q.alias("_q"))
        .select("merchant_id", *(F.col("_q")[i].alias(n) for i, n in enumerate(names)))
    )


def capture_latency_by_merchant_day(payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Seconds from authorization to capture per authorization day and merchant.

    Over captured payments with both times: how many, the mean, and approximate median and
    95th percentile (mergeable summaries, rank error at most ``n / accuracy``). A capture
    stamped before its authorization gives a negative latency and is kept, since it points at
    clock skew between systems.
    """
    seconds = F.timestamp_diff("MICROSECOND", F.col("authorized_at"), F.col("captured_at")) / F.lit(1e6)
    captured = status_filter(payments).where(
        F.col("authorized_at").isNotNull() & F.col("captured_at").isNotNull()
    )
    q = F.percentile_approx(seconds, [0.5, 0.95], accuracy)
    return (
        captured.groupBy(payment_day("authorized_at").alias("payment_date"), "merchant_id")
        .agg(
            F.count(F.lit(1)).alias("captured_count"),
            F.avg(seconds).alias("mean_seconds"),
            q.alias("_q"),
        )
        .select(
            "payment_date",
            "merchant_id",
            "captured_count",
            "mean_seconds",
            F.col("_q")[0].alias("p50_seconds"),
            F.col("_q")[1].alias("p95_seconds"),
        )
    )


def failure_reasons_by_merchant_day(payments: DataFrame) -> DataFrame:
    """Failed payments per authorization day, merchant and failure reason as written.

    Failed means status exactly ``FAILED``; a NULL in any group column forms its own group.
    Gives the count and the authorized amount at stake (NULL when no amount is known).
    """
    return (
        status_filter(payments, "FAILED")
        .groupBy(payment_day("authorized_at").alias("payment_date"), "merchant_id", "failure_reason")
        .agg(
            F.count(F.lit(1)).alias("failed_count"),
            F.sum("amount_authorized").alias("amount_authorized"),
        )
    )


def metrics_by_any_level(
    payments: DataFrame, customers: DataFrame, merchants: DataFrame, methods: DataFrame
) -> DataFrame:
    """Counts, captured amount and distinct customers for all 16 combinations of four attributes.

    ``level`` names the attributes a row is grouped by, so a NULL value inside a group is told
    from an attribute left out. Payments (each once) are first summed per customer, merchant,
    method and currency: the joins and the copies made for the levels work on those sums.
    """
    captured = F.col("status") == CAPTURED
    keys = ["customer_id", "merchant_id", "payment_method_id", "currency"]
    sums = payments.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(captured).alias("captured_count"),
        F.sum(F.when(captured, F.col("amount_captured"))).alias("amount_captured"),
    )
    named = (
        sums.join(merchants.select("merchant_id", "category"), "merchant_id", "left")
        .join(customers.select("customer_id", "country_code"), "customer_id", "left")
        .join(methods.select("payment_method_id", "method_name"), "payment_method_id", "left")
    )
    attributes = ["category", "country_code", "method_name", "currency"]
    level = F.concat_ws(",", *(F.when(F.grouping(a) == 0, F.lit(a)) for a in attributes))
    return (
        named.cube(*attributes)
        .agg(
            level.alias("level"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("captured_count").alias("captured_count"),
            F.sum("amount_captured").cast(MONEY_SUM).alias("amount_captured"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .select("level", *attributes, "txn_count", "captured_count", "amount_captured", "customers")
    )
