"""What a customer had done just before each payment, as input for fraud rules and risk models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.dedupe import once_per_payment
from ledgerlake.operators.keys import LAYOUT_COLUMNS, across_parts, range_layout

_COUNTS = ("payments_1h", "payments_24h", "failed_24h", "merchants_24h")


def _mark(at: Column, is_effect: bool = True, latest: Column | None = None, **changes: Column | int) -> Column:
    """A point in a customer's time at which counts change, or at which a payment reads them."""
    count = lambda name: F.coalesce(changes.get(name, F.lit(0)), F.lit(0)).cast("tinyint").alias(name)
    return F.struct(
        at.alias("at"),
        F.lit(is_effect).alias("is_effect"),
        (F.lit(None).cast("timestamp_ntz") if latest is None else latest).alias("latest"),
        *map(count, _COUNTS),
    )


def payment_velocity(payments: DataFrame) -> DataFrame:
    """Per payment, what the same customer did strictly before it was authorized.

    ``payments_1h`` and ``payments_24h`` count earlier payments up to exactly that long ago;
    ``failed_24h`` and ``merchants_24h`` count the failed ones and the different merchants among the
    latter. ``previous_authorized_at`` and ``new_merchant`` look at the whole history. Rows sharing a
    ``payment_id`` are copies. Without a customer or a time the counts are 0 and the rest NULL.

    Every payment marks the times at which it begins and ceases to count; running totals over a
    customer's marks then give all counts in one pass. A merchant ceases to count a day after a
    payment or at the next payment to it, which marks its own. The totals continue from one range
    partition to the next, so no task holds all payments of a busy customer.
    """
    part, place = LAYOUT_COLUMNS
    failed = F.col("status").eqNullSafe("FAILED").cast("tinyint").alias("failed")
    seen = payments.select("payment_id", "customer_id", "merchant_id", "authorized_at", failed)
    usable = F.col("customer_id").isNotNull() & F.col("authorized_at").isNotNull()

    pair = ["customer_id", "merchant_id"]
    visits = range_layout(seen.where(usable), [*pair, "authorized_at", "payment_id"], distinct=True)
    parts = Window.partitionBy(*pair).orderBy(part)
    visits = across_parts(
        visits,
        pair,
        {"_first": F.min("authorized_at")},
        {
            "_first_visit": F.min("_first").over(Window.partitionBy(*pair)),
            "_later_visit": F.min("_first").over(parts.rowsBetween(1, Window.unboundedFollowing)),
        },
    )
    next_visit = F.coalesce(F.lead("authorized_at").over(Window.partitionBy(part, *pair).orderBy(place)), F.col("_later_visit"))

    at, known = F.col("authorized_at"), F.col("merchant_id").isNotNull().cast("tinyint")
    hour_later, day_later = at + F.expr("INTERVAL 1 HOUR"), at + F.expr("INTERVAL 24 HOURS")
    marks = F.array(
        _mark(at, is_effect=False),
        _mark(at, latest=at, payments_1h=F.lit(1), payments_24h=F.lit(1), failed_24h=F.col("failed"), merchants_24h=known),
        _mark(hour_later, payments_1h=F.lit(-1)),
        _mark(day_later, payments_24h=F.lit(-1), failed_24h=-F.col("failed")),
        _mark(F.least(day_later, F.col("next_visit")), merchants_24h=-known),
    )
    new_merchant = F.when(F.col("merchant_id").isNotNull(), at == F.col("_first_visit"))
    marked = (
        visits.withColumn("next_visit", next_visit)
        .select("payment_id", "customer_id", new_merchant.alias("new_merchant"), F.explode(marks).alias("mark"))
        .select("customer_id", "mark.*", *(F.when(~F.col("mark.is_effect"), F.col(c)).alias(c) for c in ("payment_id", "new_merchant")))
    )

    # A payment reads the totals before anything of the same time changes them.
    laid_out = range_layout(marked, ["customer_id", "at", "is_effect", "payment_id"])
    earlier = Window.partitionBy("customer_id").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carried = across_parts(
        laid_out,
        ["customer_id"],
        {"_latest": F.max("latest")} | {f"_{c}": F.sum(c) for c in _COUNTS},
        {"_latest_before": F.max("_latest").over(earlier)}
        | {f"_{c}_before": F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)) for c in _COUNTS},
    )
    so_far = Window.partitionBy(part, "customer_id").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    totals = carried.select(
        "payment_id",
        *((F.col(f"_{c}_before") + F.sum(c).over(so_far)).alias(c) for c in _COUNTS),
        F.greatest(F.max("latest").over(so_far), "_latest_before").alias("previous_authorized_at"),
        "new_merchant",
    ).where("payment_id is not null")
    nothing = once_per_payment(seen.where(~usable).select("payment_id")).select(
        "payment_id", *(F.lit(0).cast("bigint").alias(c) for c in _COUNTS)
    )
    return totals.unionByName(nothing, allowMissingColumns=True)
