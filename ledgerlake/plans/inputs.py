"""Shared reads of the source tables for the jobs.

Filters and projections are applied before payments are de-duplicated: rows sharing a
``payment_id`` are copies, so filtering first is equivalent, and it lets the filter reach the
Parquet scan and shrinks the one shuffle de-duplication needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.dedupe import once_per_payment
from ledgerlake.operators.filters import status_filter
from ledgerlake.sources.tables import read_source

# The business clock the bundled jobs run at: the close of the March 2025 books. A scheduler
# passes its own ``as_of`` to each job.
AS_OF = datetime(2025, 3, 31, 0, 0, 0)
LOOKBACK_DAYS = 7


def payments(
    spark: SparkSession,
    source_dir: str,
    columns: Sequence[str] | None = None,
    captured_only: bool = False,
    once: bool = True,
) -> DataFrame:
    """Payments, optionally only captured ones, pruned to ``columns``, once per payment id."""
    df = read_source(spark, source_dir, "payments")
    if captured_only:
        df = status_filter(df)
    if columns is not None:
        cols = list(dict.fromkeys(["payment_id", *columns]))
        df = df.select(*cols)
    return once_per_payment(df) if once else df


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name)
