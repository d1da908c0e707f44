"""The date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import date_key


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with its calendar parts.

    Days come from ``spark.range``, so they are generated in parallel. ``day_of_week`` is ISO
    (Monday 1 to Sunday 7) and ``week_of_year`` the ISO week, so 2024-12-30 is in week 1.
    """
    n = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    days = spark.range(0, max(n, 0)).select(d.alias("date_actual"))
    return days.select(
        date_key("date_actual").alias("date_key"),
        "date_actual",
        F.year("date_actual").alias("year"),
        F.quarter("date_actual").alias("quarter"),
        F.month("date_actual").alias("month"),
        F.dayofmonth("date_actual").alias("day"),
        (F.weekday("date_actual") + 1).alias("day_of_week"),
        F.weekofyear("date_actual").alias("week_of_year"),
    )


def date_range(df: DataFrame, column: str) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest calendar day of a timestamp column (one small aggregate)."""
    row = df.agg(F.min(F.to_date(column)), F.max(F.to_date(column))).first()
    return row[0], row[1]
