"""Writing tables: replaced extracts, per-day folders and clustered layouts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import fresh_dir, side_by_side


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of the shared work area and read back.

    A join with the result starts from a plain scan, so adaptive execution can split the
    partition of a hot key; it cannot where a side comes straight from a window or a join.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def landing_write(df: DataFrame, path: str) -> str:
    """Replaces the extract at ``path`` with ``df`` as a folder of Parquet files."""
    df.write.mode("overwrite").parquet(path)
    return path


def staging_replace(df: DataFrame, path: str) -> str:
    """Replaces a staging table stored at ``path``."""
    df.write.mode("overwrite").parquet(path)
    return path


def partitioned_write(
    df: DataFrame, path: str, by: Sequence[str], dynamic: bool = False
) -> str:
    """Writes one sub-folder per value of ``by``.

    ``dynamic=False`` replaces the whole output. ``dynamic=True`` replaces only the partitions
    present in ``df`` and leaves the others untouched, so a late batch rewrites just its days.
    Rows are rebalanced on the partition columns first: each task writes few folders, and
    adaptive execution splits a day that holds much more data than the others.
    """
    cols = list(by)
    (
        df.hint("rebalance", *cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(*cols)
        .parquet(path)
    )
    return path


def clustered_write(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    tiebreak: str | None = None,
    distinct: bool = False,
    rows_per_file: int = 5_000_000,
) -> str:
    """Writes rows range-partitioned and sorted by ``keys`` (NULL first).

    Files cover disjoint ranges of the keys, so their Parquet statistics let a scan filtering on
    the keys skip them. Only a key value with more than ``rows_per_file`` rows is spread over
    several files, by ``tiebreak``, a near-unique text column. With ``distinct``, identical rows
    are dropped first, with copies removed inside each task before any shuffle.
    """
    order = [F.asc_nulls_first(k) for k in keys]
    source = df.distinct() if distinct else df
    if tiebreak:
        large = source.groupBy(*keys).count().filter(F.col("count") > rows_per_file)
        large = stored(large.select(*[F.col(k).alias(f"_{k}") for k in keys], F.lit(True).alias("_large")), "large-keys")
        source = source.join(large, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left")
        order.append(F.asc_nulls_first(F.when(F.col("_large"), F.col(tiebreak))))
    laid_out = source.repartitionByRange(*order).sortWithinPartitions(*order)
    laid_out.select(*df.columns).write.mode("overwrite").parquet(path)
    return path


def write_concurrently(writes: dict[str, Callable[[], object]], max_parallel: int = 8) -> dict[str, object]:
    """Runs independent writes (one Spark job each) side by side; see ``side_by_side``."""
    return side_by_side(writes, max_parallel)
