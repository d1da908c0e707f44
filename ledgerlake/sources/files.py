"""Delimited-text sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Timestamps in text files carry microseconds; the default pattern would cut them to millis.
MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# The reader's NULL marker. An unquoted empty field always reads as NULL; with the default
# marker (the empty string) a quoted empty field would read as NULL too, so the marker is a
# control character that does not occur in the data, and "" stays an empty string.
NULL_MARKER = "\u0000"


def csv_scan(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Reads CSV files with a header line using the declared ``schema``.

    An empty field is NULL, a quoted empty field (``""``) is an empty string, and blanks inside
    values are kept. Set ``multiline`` only when quoted values hold line breaks, as it stops Spark
    from splitting a file across tasks.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("timestampNTZFormat", MICROS_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multiline)
        .csv(path)
    )


def csv_write(df: DataFrame, path: str) -> str:
    """Writes ``df`` as CSV with a header, microsecond timestamps and values untrimmed.

    NULL is written as an empty field and an empty string as ``""``.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", MICROS_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path
