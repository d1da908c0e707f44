"""Calendar helpers over zoneless timestamps.

Warehouse times are ``TIMESTAMP_NTZ``: wall-clock values with no zone. These helpers never
pass through the session time zone, so a payment's day is the same wherever the job runs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def payment_day(c: Column | str) -> Column:
    """The calendar date of a timestamp (or of a date string)."""
    return F.to_date(c)


def truncate_day(c: Column | str) -> Column:
    """Midnight of the same day, still without a time zone."""
    return F.to_date(c).cast("timestamp_ntz")


def date_key(c: Column | str) -> Column:
    """``yyyymmdd`` of a date or timestamp, as an integer."""
    d = F.to_date(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def ntz_literal(value: datetime | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal that never goes through a time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def time_offset(c: Column | str, unit: str, n: int) -> Column:
    """Shift a time by ``n`` units (``DAY``, ``HOUR``, ``MINUTE`` ...); negative goes back."""
    return F.timestamp_add(unit, F.lit(n), F.col(c) if isinstance(c, str) else c)
