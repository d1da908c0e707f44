"""Refunds traced to their first payment, and to the captures that pay for them.

One merchant may hold a third of all payments, so nothing here orders a whole merchant in one
task: running totals are taken within range partitions and continued from one to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.joins import referenced
from ledgerlake.operators.keys import LAYOUT_COLUMNS, across_parts, range_layout, same_keys
from ledgerlake.sources.sinks import stored

MONEY_TOTAL = "decimal(38,2)"
_ACCOUNT = ("merchant_id", "currency")


def refund_roots(payments: DataFrame) -> DataFrame:
    """Each refund with the first payment of its chain of refunds of refunds.

    Rows sharing a ``payment_id`` are copies. ``outcome`` is ``FOUND``, ``BROKEN`` where the chain
    ends at a refund that names no payment or at an unknown id, or ``CYCLE`` where it never ends;
    the root's columns and ``steps`` are NULL unless found.

    Every pass lets each payment point twice as far along its chain, so passes grow with the
    logarithm of the longest chain. A pass in which no chain reaches its end leaves only cycles.
    """
    linked = F.col("refund_of_payment_id").isNotNull()
    chained = payments.select("payment_id", "is_refund", "refund_of_payment_id").where(F.col("is_refund") | linked)
    chained = stored(chained.distinct(), "refund-chains")
    links = chained.where(linked).select("payment_id", F.col("refund_of_payment_id").alias("to"))
    onward = links.select(F.col("payment_id").alias("to"), F.lit(False).alias("ended"))
    pointers = links.join(onward, "to", "left").select(
        "payment_id", "to", F.lit(1).alias("steps"), F.coalesce("ended", F.lit(True)).alias("ended")
    )
    pointers = stored(pointers, "refund-pointers")
    going, before = pointers.where("not ended").count(), None
    while going and going != before:
        ahead = pointers.select(F.col("payment_id").alias("to"), F.col("to").alias("_to"), F.col("steps").alias("_steps"), F.col("ended").alias("_ended"))
        further = pointers.where("not ended").join(ahead, "to").select(
            "payment_id", F.col("_to").alias("to"), (F.col("steps") + F.col("_steps")).alias("steps"), F.col("_ended").alias("ended")
        )
        pointers = stored(pointers.where("ended").unionByName(further), "refund-pointers")
        going, before = pointers.where("not ended").count(), going

    ends = pointers.where("ended").select(F.col("to").alias("payment_id"))
    roots = referenced(payments, ends, ["is_refund", "amount_captured", "currency"]).where(~F.coalesce("is_refund", F.lit(False)))
    roots = roots.select(F.col("payment_id").alias("to"), F.lit(True).alias("found"), "amount_captured", "currency")
    traced = pointers.where("ended").join(roots, "to").unionByName(pointers.where("not ended"), allowMissingColumns=True)
    outcome = F.when(F.col("found"), "FOUND").when(~F.col("ended"), "CYCLE").otherwise("BROKEN")
    root = lambda c: F.when(F.col("found"), F.col(c))
    return chained.where("is_refund").select("payment_id").join(traced, "payment_id", "left").select(
        "payment_id",
        outcome.alias("outcome"),
        root("to").alias("root_payment_id"),
        root("steps").alias("steps"),
        F.col("amount_captured").alias("root_amount_captured"),
        F.col("currency").alias("root_currency"),
    )


def refund_funding(payments: DataFrame) -> DataFrame:
    """For each refund the captures that pay for it, first in, first out, per merchant and currency.

    Rows sharing a ``payment_id`` are copies; only amounts above 0 take part. Captures and refunds
    each queue by ``captured_at`` (NULL first), then id. What no capture covers is a row without
    one.

    Laid end to end by amount, captures and refunds are two divisions of one line. Between two
    neighbouring marks of either lies money of one capture that pays for one refund: sorting the
    marks settles all overlaps without comparing captures with refunds.
    """
    part, place = LAYOUT_COLUMNS
    is_refund = (F.col("status") == "REFUNDED").alias("is_refund")
    taking_part = payments.where(F.col("status").isin("CAPTURED", "REFUNDED") & (F.col("amount_captured") > 0))
    queued = taking_part.select("payment_id", *_ACCOUNT, is_refund, "captured_at", "amount_captured")
    queue = [*_ACCOUNT, "is_refund"]
    laid_out = range_layout(queued, [*queue, "captured_at", "payment_id"], distinct=True)
    earlier = Window.partitionBy(*queue).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carried = across_parts(
        laid_out, queue, {"_sum": F.sum("amount_captured")}, {"_before": F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).cast(MONEY_TOTAL)}
    )
    so_far = Window.partitionBy(part, *queue).orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    marks = carried.withColumn("mark", (F.col("_before") + F.sum("amount_captured").over(so_far)).cast(MONEY_TOTAL))

    # Captures that begin behind the last refund pay for nothing.
    refunded = laid_out.where("is_refund").groupBy(*_ACCOUNT).agg(F.sum("amount_captured").alias("refunded"))
    needed = marks["mark"] - marks["amount_captured"] < refunded["refunded"]
    marks = marks.join(refunded, [*same_keys(marks, refunded, _ACCOUNT), needed], "left_semi").select(
        *_ACCOUNT,
        "mark",
        F.when(F.col("is_refund"), F.col("payment_id")).alias("refund"),
        F.when(~F.col("is_refund"), F.col("payment_id")).alias("capture"),
    )
    laid_out = range_layout(marks, [*_ACCOUNT, "mark"])
    # Read backwards, the next refund or capture is the last one seen: Spark carries it along, while a
    # frame that reaches forward to the end is read again for every row.
    earlier = Window.partitionBy(*_ACCOUNT).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*_ACCOUNT).orderBy(F.desc(part)).rowsBetween(Window.unboundedPreceding, -1)
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col(place)))
    carried = across_parts(
        laid_out,
        _ACCOUNT,
        {"_last": F.max("mark"), "_refund": first("refund"), "_capture": first("capture")},
        {
            "_before": F.max("_last").over(earlier),
            "_next_refund": F.last("_refund", ignorenulls=True).over(later),
            "_next_capture": F.last("_capture", ignorenulls=True).over(later),
        },
    )
    backwards = Window.partitionBy(part, *_ACCOUNT).orderBy(F.desc(place))
    onward = backwards.rowsBetween(Window.unboundedPreceding, 0)
    following = lambda c: F.coalesce(F.last(c, ignorenulls=True).over(onward), F.col(f"_next_{c}"))
    begin = F.coalesce(F.lead("mark").over(backwards), F.col("_before"), F.lit(0))
    return carried.select(
        *_ACCOUNT,
        following("refund").alias("refund_payment_id"),
        following("capture").alias("capture_payment_id"),
        (F.col("mark") - begin).cast("decimal(18,2)").alias("amount"),
    ).where("amount > 0 and refund_payment_id is not null")
