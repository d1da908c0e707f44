"""Splitting the landing extract into per-entity staging tables.

The extract repeats a customer's, merchant's or method's attributes on every payment row. Each
staging table keeps one row per id, taken from the id's earliest landed row by
``(authorized_at, payment_id)``, a rule that does not depend on file order. ``min_by`` is an
aggregate, so each task keeps only its current earliest row per id and a popular id never
gathers its rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.schemas import LANDING_ATTRIBUTES, PAYMENTS

ORDER_COLUMNS = ("authorized_at", "payment_id")


def first_row_per_id(
    df: DataFrame, key: str, columns: dict[str, str], order: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """One row per ``key``: ``columns`` (source name to output name) from the earliest row."""
    picked = F.struct(*(F.col(src).alias(dst) for src, dst in columns.items()))
    first = F.min_by(picked, F.struct(*order))
    return df.groupBy(key).agg(first.alias("_first")).select(key, "_first.*")


def _attributes(table: str) -> dict[str, str]:
    """Landing column to staging column for one source table's attributes."""
    return {dst: src for t, src, dst in LANDING_ATTRIBUTES if t == table}


def stage_customers(landing: DataFrame) -> DataFrame:
    return first_row_per_id(landing, "customer_id", _attributes("customers"))


def stage_merchants(landing: DataFrame) -> DataFrame:
    return first_row_per_id(landing, "merchant_id", _attributes("merchants"))


def stage_payment_methods(landing: DataFrame) -> DataFrame:
    return first_row_per_id(landing, "payment_method_id", _attributes("payment_methods"))


def fact_stage(landing: DataFrame) -> DataFrame:
    """The payment columns of every landed row, not de-duplicated."""
    return landing.select(*PAYMENTS.fieldNames())
