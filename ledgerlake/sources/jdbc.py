"""Relational database sources, read in parallel range slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower_bound: str,
    upper_bound: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Reads ``table`` (a name or a parenthesised subquery) in ``num_partitions`` slices.

    Each slice is one query with a range predicate on ``column``; the bounds only shape the
    slices, rows outside them still land in the first or last slice, and the first slice also
    takes rows where ``column`` is NULL. Timestamps without a zone stay zoneless. A subquery
    lets the database run a join or filter before the rows cross the network.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", lower_bound)
        .option("upperBound", upper_bound)
        .option("numPartitions", num_partitions)
        .option("preferTimestampNTZ", True)
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
