"""Repeatable merges of a batch into a table, as pure functions of (table, batch).

Plain Parquet has no ``MERGE``. Each merge here is a full outer join on the key that picks, per
column, the batch value when the batch has the key and the table value otherwise, so a change
to NULL is kept and applying a batch twice equals applying it once. The result goes to a new
location; the table being read is never overwritten in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_IN_BATCH = "_in_batch"


def upsert(
    table: DataFrame, batch: DataFrame, key: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Rows of ``table`` with batch values for ``columns`` where the batch has the key.

    ``columns`` defaults to the batch's non-key columns. Batch keys absent from the table are
    inserted (columns the batch lacks are NULL); table keys absent from the batch stay as they
    are. Both sides hold one row per key. Output columns follow ``table``.
    """
    cols = [c for c in (columns or batch.columns) if c != key]
    b = batch.select(
        F.col(key), *(F.col(c).alias(f"_b_{c}") for c in cols), F.lit(True).alias(_IN_BATCH)
    )
    joined = table.join(b, key, "full_outer")
    picked = []
    for c in table.columns:
        if c == key:
            picked.append(F.col(key))
        elif c in cols:
            picked.append(F.when(F.col(_IN_BATCH), F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c))
        else:
            picked.append(F.col(c))
    return joined.select(*picked)


def dimension_upsert(dim: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Overwrite the attributes of known members, insert new ones; no history is kept."""
    return upsert(dim, batch, key)


def latest_change(
    changes: DataFrame, key: str = "payment_id", order: Sequence[str] = ("changed_at", "change_id")
) -> DataFrame:
    """The latest change row per key by ``order``, combined within each task before the shuffle."""
    others = [c for c in changes.columns if c != key]
    latest = F.max_by(F.struct(*others), F.struct(*order))
    return changes.groupBy(key).agg(latest.alias("_last")).select(key, "_last.*")


def fact_merge(
    fact: DataFrame,
    changes: DataFrame,
    columns: Sequence[str] = (
        "merchant_id",
        "customer_id",
        "currency",
        "amount_authorized",
        "amount_captured",
        "status",
        "captured_at",
    ),
) -> DataFrame:
    """Upserts the latest inserted or updated state of each changed payment into the fact.

    Deletes are ignored here. Matched payments take the batch's ``columns`` and keep the rest;
    payments new to the fact are inserted with NULL for columns the batch lacks.
    """
    batch = latest_change(changes.where(F.col("op") != F.lit("DELETE"))).select(
        "payment_id", *columns
    )
    return upsert(fact, batch, "payment_id", columns)
