"""What customers do after a payment: recover from a failed one, or come back in later weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.dedupe import once_per_payment
from ledgerlake.operators.filters import status_filter

RECOVERY_HOURS = 24


def failed_payment_recovery(payments: DataFrame) -> DataFrame:
    """Each failed payment with the captured one that made it good, if any.

    That is the customer's next captured payment at the same merchant, at most 24 hours later;
    of several at the same time, the one with the smallest id. Rows sharing a ``payment_id`` are
    copies.

    Payments meet per customer, merchant and day, so a busy pair is spread over its days. The
    first captured payment of each day also appears in the day before, where it is the next one
    for failures that nothing on their own day made good.
    """
    pair = ["customer_id", "merchant_id"]
    usable = " and ".join(f"{c} is not null" for c in (*pair, "authorized_at"))
    failed = once_per_payment(
        status_filter(payments, "FAILED").select(
            "payment_id", *pair, "authorized_at", "failure_reason", "currency", "amount_authorized"
        )
    )
    paid = F.struct(F.col("authorized_at").alias("at"), F.col("payment_id").alias("id"))
    captured = status_filter(payments).where(usable).select(*pair, F.to_date("authorized_at").alias("day"), paid.alias("paid")).distinct()
    first = captured.groupBy(*pair, "day").agg(F.min("paid").alias("paid"))
    events = (
        failed.where(usable)
        .withColumn("day", F.to_date("authorized_at"))
        .withColumn("at", F.col("authorized_at"))
        .unionByName(captured.withColumn("at", F.col("paid.at")), allowMissingColumns=True)
        .unionByName(first.withColumn("day", F.date_sub("day", 1)).withColumn("at", F.col("paid.at")), allowMissingColumns=True)
    )
    micros = F.unix_micros(F.col("at").cast("timestamp"))
    later = Window.partitionBy(*pair, "day").orderBy(F.desc("micros")).rangeBetween(Window.unboundedPreceding, -1)
    in_time = F.col("next.at") <= F.col("authorized_at") + F.expr(f"INTERVAL {RECOVERY_HOURS} HOURS")
    found = (
        events.withColumn("micros", micros)
        .withColumn("next", F.min("paid").over(later))
        .where("payment_id is not null")
        .withColumn("next", F.when(in_time, F.col("next")))
    )
    nothing = failed.where(f"not ({usable})")
    return found.select(
        *failed.columns, F.col("next.id").alias("recovered_by_payment_id"), F.col("next.at").alias("recovered_at")
    ).unionByName(nothing, allowMissingColumns=True)


def customer_retention_by_week(payments: DataFrame) -> DataFrame:
    """How many customers of each week's newcomers pay again, by weeks since their first payment.

    Only captured payments with a customer and a time count. Weeks begin on Monday. Payments are
    reduced to one row per customer and week before anything is compared.
    """
    weeks = (
        status_filter(payments)
        .where("customer_id is not null and authorized_at is not null")
        .select("customer_id", F.trunc(F.to_date("authorized_at"), "week").alias("week"))
        .distinct()
    )
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_id")))
    active = cohorts.groupBy(
        "cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    # Everyone of a cohort is active in its first week.
    size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
