"""Surrogate keys: dense, unique and independent of how the data is split.

A global ``row_number`` would run in a single task, and ``monotonically_increasing_id`` changes
with partitioning. Instead the ids to number are range-partitioned and sorted by the natural
order, stored with their places (so the sampled range bounds cannot move between passes),
counted per partition, and numbered as the partition's offset plus the row's position within it. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.sinks import stored

_POSITION_BITS = 33
# Partition and position of a row in a stored layout.
LAYOUT_COLUMNS = ("_part", "_position")


def range_layout(
    df: DataFrame, order: Sequence[str], distinct: bool = False, last: Column | None = None
) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order``, stored with each row's place.

    ``LAYOUT_COLUMNS`` hold the partition and the position in it, so later passes read only the
    columns they need and always see the same layout. Rows for which ``last`` is true stand after
    the others of their partition: without them, the others still have positions without gaps.
    With ``distinct``, identical rows are dropped first, in a hash aggregation whose map side
    removes copies inside each task, so even a row delivered millions of times reaches the range
    shuffle once per task.
    """
    ranges = [F.asc_nulls_first(c) for c in order]
    source = df.distinct() if distinct else df
    laid_out = source.repartitionByRange(*ranges).sortWithinPartitions(*([] if last is None else [last]), *ranges)
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    part, place = LAYOUT_COLUMNS
    return stored(laid_out.select("*", F.spark_partition_id().alias(part), position.alias(place)), "key-layout")


def same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Join conditions on ``keys``, a NULL being equal to NULL."""
    return [left[k].eqNullSafe(right[k]) for k in keys]


def across_parts(laid_out: DataFrame, group: Sequence[str], within: dict[str, Column], across: dict[str, Column]) -> DataFrame:
    """``laid_out`` with ``across``, window values over its partitions' ``within`` aggregates per group.

    A group has one row per partition it reaches into, so ordering them is little work.
    """
    part = LAYOUT_COLUMNS[0]
    sums = laid_out.groupBy(*group, part).agg(*(c.alias(n) for n, c in within.items()))
    carried = sums.select(*group, part, *(c.alias(n) for n, c in across.items()))
    return laid_out.join(carried, same_keys(laid_out, carried, [*group, part])).select(laid_out["*"], *across)


def number_rows(laid_out: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Numbers the rows of a ``range_layout`` result, with or without its last rows, in layout order.

    Row ``i`` of partition ``p`` gets ``start + (rows in partitions before p) + i + 1``.
    """
    part, place = LAYOUT_COLUMNS
    columns = [c for c in laid_out.columns if c not in LAYOUT_COLUMNS]
    counts = {r[part]: r["count"] for r in laid_out.groupBy(part).count().collect()}
    if not counts:
        return laid_out.select(*columns, F.lit(None).cast("bigint").alias(name))
    # Offsets indexed by partition id: an array literal, so each row's lookup is constant-time.
    offsets, running = [], start
    for p in range(max(counts) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    offset_of = F.array(*(F.lit(o).cast("bigint") for o in offsets))
    return laid_out.select(*columns, (offset_of[F.col(part)] + F.col(place) + F.lit(1)).cast("bigint").alias(name))


def sequential_ids(df: DataFrame, order: Sequence[str], name: str, start: int = 0) -> DataFrame:
    """``df`` with ``name`` numbering its rows ``start + 1, start + 2, ...`` in ``order``.

    Rows should be distinct in ``order``; ties are numbered in an unspecified order.
    """
    return number_rows(range_layout(df, order), name, start)


def max_key(existing: DataFrame | None, key: str) -> int:
    """The largest key already assigned (0 for none)."""
    if existing is None:
        return 0
    return existing.agg(F.max(key)).first()[0] or 0


def assign_surrogate_keys(
    new: DataFrame,
    existing: DataFrame | None,
    id_columns: str | Sequence[str],
    key_column: str,
    start: int | None = None,
) -> DataFrame:
    """Keys for every id: existing ids keep theirs, new ids get the next free ones in id order.

    ``id_columns`` is one column or several (e.g. a customer id and a version start). Rows
    with a NULL id get no key. New keys start after ``start`` when given (a recorded
    high-water mark, so ``existing`` may be just the slice of a large table that could hold
    these ids), else after the largest key in ``existing``. Returns the id columns and
    ``key_column`` for existing and new ids together.
    """
    ids = [id_columns] if isinstance(id_columns, str) else list(id_columns)
    if start is None:
        start = max_key(existing, key_column)
    present = F.lit(True)
    for c in ids:
        present = present & F.col(c).isNotNull()
    fresh = new.select(*ids).where(present).distinct()
    if existing is not None:
        fresh = fresh.join(existing.select(*ids), ids, "left_anti")
    numbered = sequential_ids(fresh, ids, key_column, start)
    if existing is None:
        return numbered
    return existing.select(*ids, key_column).unionByName(numbered)
