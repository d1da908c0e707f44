"""Payment events delivered as message-queue records.

Records have the shape a Kafka source produces (``key`` and ``value`` as bytes). Decoding is a
projection, so it works the same on ``spark.readStream.format("kafka")`` and on a batch of
records read any other way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import PAYMENT_EVENT


def decode_payment_records(records: DataFrame) -> DataFrame:
    """The seven typed event fields from each record's JSON value.

    A value that is not valid JSON gives a row of NULLs instead of failing the stream.
    """
    decoded = F.from_json(F.col("value").cast("string"), PAYMENT_EVENT, {"mode": "PERMISSIVE"})
    return records.select(decoded.alias("e")).select("e.*")


def kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, max_offsets_per_trigger: int
) -> DataFrame:
    """A stream of records from a Kafka topic, a bounded number per trigger.

    Needs the Kafka connector on the classpath; decode it with ``decode_payment_records``.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        .load()
    )
