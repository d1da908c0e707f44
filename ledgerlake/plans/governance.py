"""Governance jobs: per-role views and exports of customers and gateway callbacks."""

from __future__ import annotations

import secrets
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.masking import mask_email
from ledgerlake.operators import governance
from ledgerlake.plans.inputs import table
from ledgerlake.schemas import CUSTOMERS, RAW_GATEWAY_EVENTS
from ledgerlake.session import fresh_dir
from ledgerlake.sources.sinks import write_concurrently
from ledgerlake.sources.tables import read_source, table_path

DEFAULT_ROLE = governance.DEFAULT_ROLE
# Tables about customers, with what a copied customer's rows in each are counted as.
CUSTOMER_TABLES = {
    "customer_snapshots": "snapshots",
    "payments": "payments",
    "payment_changes": "changes",
    "payment_stream": "stream_events",
}


def mask_email_job(spark: SparkSession, source_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """Every customer's email as ``role`` may see it."""
    customers = table(spark, source_dir, "customers")
    return customers.select("customer_id", mask_email("email", role).alias("email"))


def mask_pii_job(spark: SparkSession, source_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """Every customer's email and phone as ``role`` may see them."""
    customers = table(spark, source_dir, "customers").select("customer_id", "email", "phone")
    return governance.mask_pii(customers, role)


def country_row_filter_job(spark: SparkSession, source_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """The customer rows ``role`` may see."""
    return governance.country_row_filter(table(spark, source_dir, "customers"), role)


def governed_customers_job(
    spark: SparkSession, source_dir: str, role: str = DEFAULT_ROLE, output_dir: str | None = None
) -> DataFrame:
    """Writes ``role``'s export of the customer table and returns it read back."""
    path = output_dir or fresh_dir(spark, f"customers_{role.lower()}")
    governance.governed_customers(table(spark, source_dir, "customers"), role).write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.schema(CUSTOMERS).parquet(path)


def governed_gateway_events_job(
    spark: SparkSession, source_dir: str, role: str = DEFAULT_ROLE, output_dir: str | None = None
) -> DataFrame:
    """Writes ``role``'s export of the gateway callbacks and returns it read back."""
    path = output_dir or fresh_dir(spark, f"gateway_events_{role.lower()}")
    events = governance.governed_gateway_events(table(spark, source_dir, "gateway_events"), role)
    events.write.mode("overwrite").parquet(path)
    return spark.read.schema(RAW_GATEWAY_EVENTS).parquet(path).select(*events.columns)


def pseudonymize_tables(spark: SparkSession, source_dir: str, target_dir: str, secret: bytes) -> None:
    """Copies every table about customers to the new folder ``target_dir``, with pseudonyms for people."""
    write_concurrently(
        {
            name: partial(
                governance.pseudonymized(table(spark, source_dir, name), secret).write.mode("errorifexists").parquet,
                table_path(target_dir, name),
            )
            for name in ("customers", *CUSTOMER_TABLES)
        }
    )


def pseudonymized_dev_copy_job(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, secret: bytes | None = None
) -> DataFrame:
    """A development copy in which nobody can be recognised; returns its customers with their row counts.

    Without a ``secret`` each copy gets a new random one that is kept nowhere, so copies cannot be
    joined with each other. Spark's query logs show keys derived from it: keep them from the
    copy's readers.
    """
    target = target_dir or fresh_dir(spark, "pseudonymized_copy")
    pseudonymize_tables(spark, source_dir, target, secret or secrets.token_bytes(32))
    copied = read_source(spark, target, "customers")
    for name, counted in CUSTOMER_TABLES.items():
        rows = read_source(spark, target, name).groupBy("customer_id").agg(F.count(F.lit(1)).alias(counted))
        copied = copied.join(rows, "customer_id", "left")
    return copied.fillna(0, list(CUSTOMER_TABLES.values()))
