"""Declared schemas of the source tables, the warehouse tables and the payment stream.

Sources are read with these schemas instead of inferring types, so a file that drifts
(a column turned into text, a timestamp that gained a zone) fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PAYMENTS = _struct(
    ("payment_id", StringType()),
    ("customer_id", StringType()),
    ("merchant_id", StringType()),
    ("payment_method_id", StringType()),
    ("authorized_at", TimestampNTZType()),
    ("captured_at", TimestampNTZType()),
    ("currency", StringType()),
    ("amount_authorized", MONEY),
    ("amount_captured", MONEY),
    ("fees_amount", MONEY),
    ("status", StringType()),
    ("failure_reason", StringType()),
    ("is_refund", BooleanType()),
    ("refund_of_payment_id", StringType()),
)

CUSTOMER_ATTRIBUTES = ("full_name", "email", "phone", "country_code", "segment")

CUSTOMERS = _struct(
    ("customer_id", StringType()),
    *((name, StringType()) for name in CUSTOMER_ATTRIBUTES),
)

CUSTOMER_SNAPSHOTS = _struct(
    ("customer_id", StringType()),
    ("snapshot_at", TimestampNTZType()),
    *((name, StringType()) for name in CUSTOMER_ATTRIBUTES),
)

MERCHANTS = _struct(
    ("merchant_id", StringType()),
    ("merchant_name", StringType()),
    ("category", StringType()),
    ("country_code", StringType()),
    ("onboarded_at", TimestampNTZType()),
    ("is_active", BooleanType()),
)

PAYMENT_METHODS = _struct(
    ("payment_method_id", StringType()),
    ("method_name", StringType()),
    ("scheme", StringType()),
    ("is_tokenized", BooleanType()),
)

GATEWAY_EVENTS = _struct(
    ("event_id", StringType()),
    ("received_at", TimestampNTZType()),
    ("gateway_name", StringType()),
    ("payload", StringType()),
)

GATEWAY_ROUTES = _struct(
    ("payment_id", StringType()),
    ("gateway_name", StringType()),
    ("sent_at", TimestampNTZType()),
)

PAYMENT_STREAM = _struct(
    ("payment_id", StringType()),
    ("merchant_id", StringType()),
    ("customer_id", StringType()),
    ("amount_captured", DoubleType()),
    ("currency", StringType()),
    ("status", StringType()),
    ("authorized_at", TimestampType()),
    ("received_at", TimestampType()),
)

# The seven fields a payment event carries on the wire (arrival time is added by the transport).
PAYMENT_EVENT = StructType([f for f in PAYMENT_STREAM.fields if f.name != "received_at"])

PAYMENT_CHANGES = _struct(
    ("change_id", LongType()),
    ("payment_id", StringType()),
    ("op", StringType()),
    ("changed_at", TimestampNTZType()),
    ("merchant_id", StringType()),
    ("customer_id", StringType()),
    ("currency", StringType()),
    ("amount_authorized", MONEY),
    ("amount_captured", MONEY),
    ("status", StringType()),
    ("captured_at", TimestampNTZType()),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "payments": PAYMENTS,
    "customers": CUSTOMERS,
    "customer_snapshots": CUSTOMER_SNAPSHOTS,
    "merchants": MERCHANTS,
    "payment_methods": PAYMENT_METHODS,
    "gateway_events": GATEWAY_EVENTS,
    "gateway_routes": GATEWAY_ROUTES,
    "payment_stream": PAYMENT_STREAM,
    "payment_changes": PAYMENT_CHANGES,
}

# Landing extract: the payment columns, then the attributes each join adds, renamed with the
# entity they came from where the bare name would clash.
LANDING_ATTRIBUTES = (
    ("customers", "full_name", "full_name"),
    ("customers", "email", "email"),
    ("customers", "phone", "phone"),
    ("customers", "country_code", "customer_country_code"),
    ("customers", "segment", "customer_segment"),
    ("merchants", "merchant_name", "merchant_name"),
    ("merchants", "category", "merchant_category"),
    ("merchants", "country_code", "merchant_country_code"),
    ("payment_methods", "method_name", "method_name"),
    ("payment_methods", "scheme", "scheme"),
    ("payment_methods", "is_tokenized", "is_tokenized"),
)

# Warehouse tables. Keys are BIGINT surrogates; NOT NULL columns are listed separately because
# Parquet tables accept the keyword but do not enforce it; the quality checks do.
DIM_CUSTOMER = _struct(
    ("customer_key", LongType()),
    ("customer_id", StringType()),
    *((name, StringType()) for name in CUSTOMER_ATTRIBUTES),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
    ("is_current", BooleanType()),
    ("valid_from", TimestampNTZType()),
    ("valid_to", TimestampNTZType()),
)

DIM_MERCHANT = _struct(
    ("merchant_key", LongType()),
    ("merchant_id", StringType()),
    ("merchant_name", StringType()),
    ("category", StringType()),
    ("country_code", StringType()),
    ("onboarded_at", TimestampNTZType()),
    ("is_active", BooleanType()),
)

DIM_PAYMENT_METHOD = _struct(
    ("payment_method_key", LongType()),
    ("payment_method_id", StringType()),
    ("method_name", StringType()),
    ("scheme", StringType()),
    ("is_tokenized", BooleanType()),
    ("created_at", TimestampNTZType()),
)

DIM_DATE = _struct(
    ("date_key", IntegerType()),
    ("date_actual", DateType()),
    ("year", IntegerType()),
    ("quarter", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
    ("day_of_week", IntegerType()),
    ("week_of_year", IntegerType()),
)

FACT_PAYMENT = _struct(
    ("payment_key", LongType()),
    ("payment_id", StringType()),
    ("customer_key", LongType()),
    ("merchant_key", LongType()),
    ("payment_method_key", LongType()),
    ("date_key", IntegerType()),
    ("authorized_at", TimestampNTZType()),
    ("captured_at", TimestampNTZType()),
    ("currency", StringType()),
    ("amount_auth", MONEY),
    ("amount_captured", MONEY),
    ("fees_amount", MONEY),
    ("status", StringType()),
    ("failure_reason", StringType()),
    ("is_refund", BooleanType()),
    ("refund_of_payment_id", StringType()),
    ("created_at", TimestampNTZType()),
)

RAW_GATEWAY_EVENTS = _struct(
    ("event_id", StringType()),
    ("received_at", TimestampNTZType()),
    ("gateway_name", StringType()),
    ("payload", VariantType()),
    ("payload_text", StringType()),
)

# Warehouse DDL: Spark SQL column lists with the declared lengths. VARCHAR(n) is enforced on
# insert into a table; casts do not enforce it, so the quality checks test lengths themselves.
WAREHOUSE_DDL: dict[str, str] = {
    "dim_customer": (
        "customer_key BIGINT, customer_id STRING NOT NULL, full_name STRING, email STRING, "
        "phone STRING, country_code VARCHAR(2), segment STRING, created_at TIMESTAMP_NTZ, "
        "updated_at TIMESTAMP_NTZ, is_current BOOLEAN, valid_from TIMESTAMP_NTZ, "
        "valid_to TIMESTAMP_NTZ"
    ),
    "dim_merchant": (
        "merchant_key BIGINT, merchant_id STRING NOT NULL, merchant_name STRING, "
        "category STRING, country_code VARCHAR(2), onboarded_at TIMESTAMP_NTZ, is_active BOOLEAN"
    ),
    "dim_payment_method": (
        "payment_method_key BIGINT, payment_method_id STRING NOT NULL, method_name STRING, "
        "scheme STRING, is_tokenized BOOLEAN, created_at TIMESTAMP_NTZ"
    ),
    "dim_date": (
        "date_key INT NOT NULL, date_actual DATE NOT NULL, year INT, quarter INT, month INT, "
        "day INT, day_of_week INT, week_of_year INT"
    ),
    "fact_payment": (
        "payment_key BIGINT, payment_id STRING NOT NULL, customer_key BIGINT, "
        "merchant_key BIGINT, payment_method_key BIGINT, date_key INT, "
        "authorized_at TIMESTAMP_NTZ, captured_at TIMESTAMP_NTZ, currency VARCHAR(3), "
        "amount_auth DECIMAL(18,2), amount_captured DECIMAL(18,2), fees_amount DECIMAL(18,2), "
        "status STRING, failure_reason STRING, is_refund BOOLEAN, "
        "refund_of_payment_id STRING, created_at TIMESTAMP_NTZ"
    ),
    "raw_gateway_events": (
        "event_id STRING NOT NULL, received_at TIMESTAMP_NTZ, gateway_name STRING, "
        "payload VARIANT, payload_text STRING"
    ),
}

# How the fact is physically partitioned in the warehouse.
WAREHOUSE_PARTITIONS: dict[str, str] = {"fact_payment": "date_key"}

_SOURCE_TYPES = {
    "customers": {f.name: f.dataType for f in CUSTOMERS.fields},
    "merchants": {f.name: f.dataType for f in MERCHANTS.fields},
    "payment_methods": {f.name: f.dataType for f in PAYMENT_METHODS.fields},
}

LANDING = StructType(
    PAYMENTS.fields
    + [StructField(dst, _SOURCE_TYPES[t][src], True) for t, src, dst in LANDING_ATTRIBUTES]
)

# Payments conformed to the fact's columns, before surrogate keys are attached.
CONFORMED_PAYMENT = StructType(
    [
        StructField("amount_auth" if f.name == "amount_authorized" else f.name, f.dataType, True)
        for f in PAYMENTS.fields
    ]
    + [StructField("created_at", TimestampNTZType(), True)]
)

CUSTOMER_HISTORY = _struct(
    ("customer_id", StringType()),
    *((name, StringType()) for name in CUSTOMER_ATTRIBUTES),
    ("valid_from", TimestampNTZType()),
    ("valid_to", TimestampNTZType()),
    ("is_current", BooleanType()),
)
