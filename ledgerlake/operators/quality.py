"""Conforming rows to the warehouse's declared types, and checking its constraints.

Parquet tables accept ``NOT NULL`` and ``VARCHAR(n)`` but only some writes enforce them, and a
failed cast stops an ANSI-mode job. So rows are checked first against plain predicates and
split into those that load and those quarantined with their reasons.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.functions.dates import ntz_literal


@dataclass(frozen=True)
class Rule:
    """A NOT NULL rule (``max_length`` None) or a length rule on one column."""

    column: str
    max_length: int | None = None

    def broken(self) -> Column:
        c = F.col(self.column)
        if self.max_length is None:
            return c.isNull()
        return c.isNotNull() & (F.length(c) > F.lit(self.max_length))

    def reason(self) -> str:
        return f"{self.column} is NULL" if self.max_length is None else f"{self.column} too long"


# The warehouse's NOT NULL and length rules for each source table, keyed by table, with the
# column that identifies a row.
SOURCE_RULES: dict[str, tuple[str, tuple[Rule, ...]]] = {
    "payments": ("payment_id", (Rule("payment_id"), Rule("currency", 3))),
    "customers": ("customer_id", (Rule("customer_id"), Rule("country_code", 2))),
    "merchants": ("merchant_id", (Rule("merchant_id"), Rule("country_code", 2))),
}


def reasons(rules: Sequence[Rule]) -> Column:
    """The reasons a row breaks ``rules``, as an array (empty when it passes)."""
    return F.array_compact(F.array(*(F.when(r.broken(), F.lit(r.reason())) for r in rules)))


def check(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``df`` with ``_reasons``, the rules each row breaks."""
    return df.withColumn("_reasons", reasons(rules))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(passed, rejected)`` from a ``check`` result."""
    passed = checked.where(F.size("_reasons") == 0).drop("_reasons")
    rejected = checked.where(F.size("_reasons") > 0).withColumnRenamed("_reasons", "reasons")
    return passed, rejected


def constraint_split(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """``(passed, rejected)``: rows that satisfy every rule, and the others with ``reasons``.

    Both outputs are filters of one checked frame.
    """
    return split_checked(check(df, rules))


def conform_schema(
    df: DataFrame,
    schema: StructType,
    renames: dict[str, str] | None = None,
    defaults: dict[str, Column] | None = None,
) -> DataFrame:
    """Rows in ``schema``'s column order and types.

    ``renames`` maps target columns to the source columns that feed them. A target column the
    source lacks takes its entry in ``defaults`` (or NULL); a column that is present keeps its
    values, an explicit NULL included.
    """
    renames = renames or {}
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        src = renames.get(field.name, field.name)
        if src in present:
            value = F.col(src)
        else:
            value = defaults.get(field.name, F.lit(None))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_time_default(load_time: datetime) -> dict[str, Column]:
    """``created_at`` defaults to the load time of the run."""
    return {"created_at": ntz_literal(load_time)}
