"""How late events arrive, measured on stored events, to choose a stream's watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.filters import status_filter

SECOND = 1_000_000
DAY = 86_400 * SECOND


def late_events_by_day(events: DataFrame, delay_seconds: int = 3600, window_seconds: int = 300, slot_seconds: int = 60) -> DataFrame:
    """Captured events whose window a watermark would have closed, per arrival day and merchant.

    An event is late when its window ends at or before the latest event time among earlier
    arrivals, less the delay. ``max_lateness_seconds`` is the delay that all of a group's late
    events exceed or reach: any longer one keeps them.

    The latest time so far is a running maximum over all arrivals. It is taken within each minute
    of arrival, and over the maxima of whole minutes and days before it, so no task orders
    more than a minute's events, a day's minutes or the list of days.
    """
    start = lambda c, width: F.col(c) - F.pmod(F.col(c), F.lit(width))
    captured = (
        status_filter(events)
        .where("authorized_at is not null")
        .select("merchant_id", F.unix_micros("received_at").alias("arrival"), F.unix_micros("authorized_at").alias("time"))
        .withColumn("slot", start("arrival", slot_seconds * SECOND))
    )
    slots = captured.groupBy("slot").agg(F.max("time").alias("latest")).withColumn("day", start("slot", DAY))
    days = slots.groupBy("day").agg(F.max("latest").alias("latest"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.max("latest").over(before(Window.orderBy("day"))).alias("until_day"))
    today = F.max("latest").over(before(Window.partitionBy("day").orderBy("slot")))
    slots = slots.withColumn("today", today).join(days, "day").select("slot", F.greatest("today", "until_day").alias("until_slot"))

    earlier = Window.partitionBy("slot").orderBy("arrival").rangeBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("time").over(earlier), F.col("until_slot"))
    window_end = start("time", window_seconds * SECOND) + window_seconds * SECOND
    late = (
        captured.join(slots, "slot")
        .withColumn("lateness", seen - window_end)
        .where(F.col("lateness") >= delay_seconds * SECOND)
    )
    return late.groupBy(
        F.date_from_unix_date((start("arrival", DAY) / DAY).cast("int")).alias("arrival_date"), "merchant_id"
    ).agg(F.count(F.lit(1)).alias("late_events"), (F.max("lateness") / SECOND).alias("max_lateness_seconds"))
