"""Reading the source tables of a run from a folder of Parquet tables.

A source folder holds one Parquet table per source, named ``<table>.parquet``. Tables are
read with their declared schemas, so Parquet footers are checked against them and every later
filter and projection is pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.schemas import SOURCE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet file or folder, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table of a run, with its declared schema."""
    return parquet_scan(spark, table_path(source_dir, name), SOURCE_SCHEMAS[name])
