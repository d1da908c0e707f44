"""Counting each business entity once.

Sources may deliver a row more than once, identically. Because such copies are equal in every
column, keeping distinct rows of the columns a job needs keeps exactly one row per entity. That
is a hash aggregation with no aggregate buffers: the map side drops copies within each split,
and the shuffle is hashed on all columns, so a near-unique id spreads rows evenly over tasks
whatever the skew of the other columns. (``dropDuplicates`` on a key would sort every row.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def once(df: DataFrame) -> DataFrame:
    """One row per entity, for inputs whose rows sharing an id are identical copies."""
    return df.distinct()


def once_per_payment(payments: DataFrame) -> DataFrame:
    """Payments counted once per ``payment_id`` (repeated rows are identical copies)."""
    return once(payments)
