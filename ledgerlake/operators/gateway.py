"""Gateway callbacks: loading raw JSON as semi-structured values and reading fields from them.

Each payload is parsed once into a ``VARIANT``. Unparsable text (bad JSON, or an object with a
repeated key) is kept verbatim beside a NULL payload, so nothing is lost and the load never
fails on one bad callback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.payload import parse_payload, payload_decimal, payload_text
from ledgerlake.operators.joins import referenced


def gateway_ingest(raw: DataFrame) -> DataFrame:
    """Raw callbacks with ``payload`` parsed, and ``payload_text`` kept only when it fails."""
    parsed = parse_payload("payload")
    return raw.select(
        "event_id",
        "received_at",
        "gateway_name",
        parsed.alias("payload"),
        F.when(parsed.isNull(), F.col("payload")).alias("payload_text"),
    )


def bad_payloads(raw: DataFrame) -> DataFrame:
    """Callbacks whose payload text does not parse, with the text unchanged."""
    return raw.where(parse_payload("payload").isNull()).select(
        "event_id", "received_at", "gateway_name", "payload"
    )


PAYLOAD_FIELDS = {
    "transaction_id": "$.transaction_id",
    "card_bin": "$.card.bin",
    "currency": "$.currency",
    "status": "$.status",
}


def payload_fields(events: DataFrame, payload: str = "payload") -> DataFrame:
    """Transaction id, card BIN, amount, currency and status read from each parsed payload."""
    p = F.col(payload)
    return events.select(
        "event_id",
        "received_at",
        payload_text(p, PAYLOAD_FIELDS["transaction_id"]).alias("transaction_id"),
        payload_text(p, PAYLOAD_FIELDS["card_bin"]).alias("card_bin"),
        payload_decimal(p, "$.amount").alias("amount"),
        payload_text(p, PAYLOAD_FIELDS["currency"]).alias("currency"),
        payload_text(p, PAYLOAD_FIELDS["status"]).alias("status"),
    )


def gateway_captured(events: DataFrame, payload: str = "payload") -> DataFrame:
    """Callbacks whose payload status is exactly CAPTURED, with their fields."""
    return (
        payload_fields(events, payload)
        .where(F.col("status") == F.lit("CAPTURED"))
        .drop("status")
    )


def reconcile(captured: DataFrame, payments: DataFrame) -> DataFrame:
    """Each captured callback beside the payment it names, if any.

    ``captured`` holds one row per event. Rows of ``payments`` sharing a ``payment_id`` are
    copies; only the payments some callback names are de-duplicated and joined.
    """
    named = captured.select(F.col("transaction_id").alias("payment_id"))
    side = referenced(payments, named, ["status", "amount_captured", "currency"]).select(
        F.col("payment_id").alias("transaction_id"),
        F.lit(True).alias("payment_found"),
        F.col("status").alias("payment_status"),
        F.col("amount_captured").alias("payment_amount_captured"),
        F.col("currency").alias("payment_currency"),
    )
    return captured.join(side, "transaction_id", "left").select(
        "event_id",
        "transaction_id",
        F.col("amount").alias("gateway_amount"),
        F.col("currency").alias("gateway_currency"),
        F.coalesce("payment_found", F.lit(False)).alias("payment_found"),
        "payment_status",
        "payment_amount_captured",
        "payment_currency",
    )


def payment_mismatches(reconciled: DataFrame) -> DataFrame:
    """Reconciled captured callbacks that disagree with the payment they name, with why.

    ``reason`` is ``payment not found``, ``amount differs`` or ``currency differs`` (NULLs
    compared as values); a callback can appear once per reason.
    """
    checks = [
        (~F.col("payment_found"), "payment not found"),
        (
            F.col("payment_found")
            & ~F.col("gateway_amount").eqNullSafe(F.col("payment_amount_captured")),
            "amount differs",
        ),
        (
            F.col("payment_found")
            & ~F.col("gateway_currency").eqNullSafe(F.col("payment_currency")),
            "currency differs",
        ),
    ]
    reasons = F.array_compact(F.array(*(F.when(c, F.lit(r)) for c, r in checks)))
    return reconciled.select("*", F.explode(reasons).alias("reason"))


def gateway_health_by_day(raw: DataFrame) -> DataFrame:
    """Callbacks per day of receipt and gateway: how many, how many unparsable, how many captures.

    Gateway names arrive with case and blank variants, so they are compared trimmed and in
    lower case. Input holds one row per event (repeated deliveries removed); a NULL day or
    gateway forms its own group.
    """
    parsed = parse_payload("payload")
    status = payload_text(parsed, "$.status")
    return raw.groupBy(
        F.to_date("received_at").alias("received_date"),
        F.lower(F.trim("gateway_name")).alias("gateway"),
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(parsed.isNull()).alias("unparsable"),
        F.count_if(status == F.lit("CAPTURED")).alias("captured"),
    )


def captured_without_callback(captured: DataFrame, routes: DataFrame, callbacks: DataFrame, hours: int = 1) -> DataFrame:
    """Captured payments in ``routes`` that no captured callback reported in time.

    ``callbacks`` name a ``transaction_id``. One is in time from when the payment was sent until
    ``hours`` later, and also when its time of receipt is unknown. Rows of ``captured`` sharing a
    ``payment_id`` are copies; ``routes`` has one row per payment.
    """
    until = F.col("sent_at") + F.expr(f"INTERVAL {hours} HOURS")
    reported = (
        callbacks.select(F.col("transaction_id").alias("payment_id"), "received_at")
        .join(routes.select("payment_id", "sent_at"), "payment_id")
        .where(F.col("received_at").isNull() | F.col("received_at").between(F.col("sent_at"), until))
        .select("payment_id")
        .distinct()
    )
    columns = ["merchant_id", "captured_at", "currency", "amount_captured"]
    sent = referenced(captured, routes, columns).join(routes, "payment_id")
    return sent.join(reported, "payment_id", "left_anti").select(
        "payment_id", "merchant_id", "gateway_name", "sent_at", "captured_at", "currency", "amount_captured"
    )
