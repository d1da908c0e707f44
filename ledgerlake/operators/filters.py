"""Row filters on payments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import ntz_literal, time_offset

CAPTURED = "CAPTURED"


def status_filter(df: DataFrame, status: str = CAPTURED) -> DataFrame:
    """Rows whose status equals ``status`` exactly; case and blanks matter, NULL never matches.

    A comparison of a bare column with a literal, so Parquet scans skip row groups by it.
    """
    return df.where(F.col("status") == F.lit(status))


def lookback_filter(
    df: DataFrame,
    as_of: datetime,
    days: int = 7,
    column: str = "authorized_at",
    bounded: bool = False,
) -> DataFrame:
    """Rows with ``column`` at or after ``as_of`` minus ``days``; NULL dropped.

    There is no upper bound unless ``bounded``, which also drops rows at or after ``as_of``:
    what an extract taken at ``as_of`` would have seen, for replaying past loads.
    """
    out = df.where(F.col(column) >= time_offset(ntz_literal(as_of), "DAY", -days))
    return out.where(F.col(column) < ntz_literal(as_of)) if bounded else out
