"""Merchants whose daily payments move to a new level."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import payment_day

BASE_DAYS = 7

# One merchant's days folded in order: ``m`` is the level of the first days, ``s`` its spread, and
# ``up`` and ``down`` sum how far later days stray. A shift starts the fold anew.
_FOLD = """
aggregate(
  per_day,
  named_struct('days', 0, 'total', 0L, 'up', 0D, 'down', 0D,
               'shifts', CAST(array() AS array<struct<day: int, direction: string, level: double>>)),
  (seen, today) -> CASE
    WHEN seen.days < {days} THEN
      named_struct('days', seen.days + 1, 'total', seen.total + today.n, 'up', 0D, 'down', 0D, 'shifts', seen.shifts)
    ELSE transform(
      array(named_struct('m', seen.total / {days}, 's', greatest(1D, sqrt(seen.total / {days})))),
      base -> transform(
        array(named_struct('up', greatest(0D, seen.up + today.n - base.m - base.s / 2),
                           'down', greatest(0D, seen.down + base.m - today.n - base.s / 2))),
        now -> IF(greatest(now.up, now.down) > 5 * base.s + 1e-6,
          named_struct('days', 0, 'total', 0L, 'up', 0D, 'down', 0D, 'shifts',
            array_append(seen.shifts, named_struct('day', today.day, 'direction', IF(now.up > now.down, 'UP', 'DOWN'), 'level', base.m))),
          named_struct('days', seen.days, 'total', seen.total, 'up', now.up, 'down', now.down, 'shifts', seen.shifts)))[0])[0]
  END,
  seen -> seen.shifts)
"""


def merchant_level_shifts(captured: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """One row per day on which a merchant's daily number of payments had moved to a new level.

    The first seven days set the level, the mean, and its spread, the mean's square root (at least
    1). From then on the excess over the level, less half a spread a day, adds up, and likewise
    the shortfall; above five spreads the merchant has shifted (``UP`` or ``DOWN``), and the next
    day begins a new level. Days without payments count as 0. ``captured`` holds each payment
    once. Payments are counted per day before a merchant's days meet, so no task gets more than
    one row per merchant and day.
    """
    day = F.unix_date(payment_day("authorized_at"))
    daily = (
        captured.where(F.col("merchant_id").isNotNull())
        .select("merchant_id", day.alias("day"))
        .where(F.col("day").between(F.unix_date(F.lit(first_day)), F.unix_date(F.lit(last_day))))
        .groupBy("merchant_id", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = daily.groupBy("merchant_id").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("counts"))
    days = F.sequence(F.unix_date(F.lit(first_day)), F.unix_date(F.lit(last_day)))
    per_day = F.transform(days, lambda d: F.struct(d.alias("day"), F.coalesce(F.col("counts")[d], F.lit(0)).alias("n")))
    shifts = counts.select("merchant_id", per_day.alias("per_day")).select(
        "merchant_id", F.explode(F.expr(_FOLD.format(days=BASE_DAYS))).alias("shift")
    )
    return shifts.select(
        "merchant_id",
        F.date_from_unix_date("shift.day").alias("shift_date"),
        F.col("shift.direction").alias("direction"),
        F.col("shift.level").alias("old_level"),
    )
