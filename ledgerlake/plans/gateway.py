"""Gateway jobs: load raw callbacks, quarantine bad ones, read and reconcile their fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import gateway
from ledgerlake.plans.inputs import payments, table
from ledgerlake.schemas import RAW_GATEWAY_EVENTS
from ledgerlake.session import fresh_dir


def gateway_ingest_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the gateway events table with parsed payloads; returns it read back.

    Every delivery is kept, repeats included; unparsable payload text is kept beside it.
    """
    path = output_dir or fresh_dir(spark, "raw_gateway_events")
    gateway.gateway_ingest(table(spark, source_dir, "gateway_events")).write.mode("overwrite").parquet(path)
    return spark.read.schema(RAW_GATEWAY_EVENTS).parquet(path)


def gateway_bad_payloads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events whose payload is not valid JSON, once per event id."""
    return gateway.bad_payloads(table(spark, source_dir, "gateway_events")).distinct()


def parsed_events(spark: SparkSession, source_dir: str, once: bool = False) -> DataFrame:
    """Gateway events with parsed payloads; ``once`` keeps one row per repeated delivery.

    Repeats are dropped on the raw text, before parsing, as variants cannot be compared.
    """
    raw = table(spark, source_dir, "gateway_events")
    return gateway.gateway_ingest(raw.distinct() if once else raw)


def gateway_payload_fields_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction id, card BIN, amount, currency and status of every delivered callback."""
    return gateway.payload_fields(parsed_events(spark, source_dir))


def gateway_captured_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered callbacks reporting a capture, with their fields."""
    return gateway.gateway_captured(parsed_events(spark, source_dir))


def gateway_payment_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each captured callback (once per event) beside the payment it names."""
    captured = gateway.gateway_captured(parsed_events(spark, source_dir, once=True))
    pays = payments(spark, source_dir, ("status", "amount_captured", "currency"), once=False)
    return gateway.reconcile(captured, pays)


def gateway_payment_mismatches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Captured callbacks whose payment is missing or disagrees on amount or currency."""
    return gateway.payment_mismatches(gateway_payment_reconciliation_job(spark, source_dir))


def gateway_health_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily callback counts per normalised gateway, with unparsable and captured counts."""
    return gateway.gateway_health_by_day(table(spark, source_dir, "gateway_events").distinct())


def captured_without_callback_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Captured payments sent through a gateway that did not report the capture within an hour."""
    columns = ("merchant_id", "captured_at", "currency", "amount_captured")
    captured = payments(spark, source_dir, columns, captured_only=True, once=False)
    events = gateway.gateway_captured(parsed_events(spark, source_dir))
    return gateway.captured_without_callback(captured, table(spark, source_dir, "gateway_routes"), events)
