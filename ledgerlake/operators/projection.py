"""Picking and renaming columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Only the columns in ``mapping`` (source name to output name), in its order."""
    return df.select(*(F.col(src).alias(dst) for src, dst in mapping.items()))
