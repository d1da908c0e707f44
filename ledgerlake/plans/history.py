"""History jobs: payments as of a past time, restores, customer history and as-of joins."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import ntz_literal, payment_day
from ledgerlake.operators.filters import status_filter
from ledgerlake.operators.history import change_log_audit, changes_as_of, history_from_snapshots, initial_versions, scd2_merge
from ledgerlake.operators.joins import customer_as_of
from ledgerlake.sources.sinks import stored
from ledgerlake.operators.merges import fact_merge
from ledgerlake.plans.inputs import AS_OF, payments, table
from ledgerlake.schemas import PAYMENTS
from ledgerlake.session import fresh_dir

# Accidental mass deletes are recovered from the state five minutes before them.
RESTORE_POINT = datetime(2025, 3, 31, 0, 55, 0)

# The customer snapshot merged by the single-batch history job.
SNAPSHOT_BATCH_AT = datetime(2025, 3, 15, 2, 0, 0)


def payments_as_of_job(spark: SparkSession, source_dir: str, at: datetime = AS_OF) -> DataFrame:
    """The payments table as it stood at ``at``, rebuilt from the change log."""
    return changes_as_of(table(spark, source_dir, "payment_changes"), at)


def restore_payments_as_of(
    spark: SparkSession, source_dir: str, at: datetime, target: str
) -> str:
    """Saves the payments table as it stood at ``at`` as a new table at ``target``.

    The change log is only read. The target must be a new location.
    """
    changes_as_of(table(spark, source_dir, "payment_changes"), at).write.mode(
        "errorifexists"
    ).parquet(target)
    return target


def restore_payments_as_of_job(
    spark: SparkSession, source_dir: str, at: datetime = RESTORE_POINT, target: str | None = None
) -> DataFrame:
    """Recovers payments as they stood before a mass delete, as a new table read back."""
    path = restore_payments_as_of(spark, source_dir, at, target or fresh_dir(spark, "payments_restored"))
    return spark.read.parquet(path)


def change_log_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments that lost a change or got a wrong one, by the state their change log gives."""
    return change_log_audit(payments(spark, source_dir, once=False), table(spark, source_dir, "payment_changes"))


def starting_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One open version per customer, valid from the start of time."""
    return initial_versions(table(spark, source_dir, "customers"))


def scd2_merge_job(
    spark: SparkSession, source_dir: str, snapshot_at: datetime = SNAPSHOT_BATCH_AT
) -> DataFrame:
    """Merges the customer snapshot taken at ``snapshot_at`` into the starting history."""
    snapshots = table(spark, source_dir, "customer_snapshots")
    batch = snapshots.where(F.col("snapshot_at") == ntz_literal(snapshot_at))
    return scd2_merge(starting_history(spark, source_dir), batch, snapshot_at)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full customer history: first versions, then every snapshot in time order."""
    return history_from_snapshots(
        table(spark, source_dir, "customers"), table(spark, source_dir, "customer_snapshots")
    )


def customer_history_replay_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer version from replaying all snapshots."""
    return customer_history(spark, source_dir)


def customer_as_of_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each payment, the customer version in effect at authorization."""
    pays = payments(spark, source_dir, ("customer_id", "authorized_at"))
    versions = customer_history(spark, source_dir).select(
        "customer_id", "valid_from", "valid_to", "segment", "country_code"
    )
    return customer_as_of(pays, stored(versions, "customer-versions")).select(
        "payment_id", "customer_id", "authorized_at", "valid_from", "segment", "country_code"
    )


def segment_revenue_as_of_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Captured payments and amount per day and the customer segment at authorization."""
    pays = payments(
        spark, source_dir, ("customer_id", "authorized_at", "amount_captured", "status"), captured_only=True
    )
    versions = customer_history(spark, source_dir).select("customer_id", "valid_from", "valid_to", "segment")
    matched = customer_as_of(status_filter(pays), stored(versions, "customer-versions"))
    return matched.groupBy(payment_day("authorized_at").alias("payment_date"), "segment").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount_captured").alias("amount_captured")
    )


def fact_merge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upserts the latest state of each changed payment into the fact, by payment id."""
    fact = table(spark, source_dir, "payments").distinct()
    return fact_merge(fact, table(spark, source_dir, "payment_changes")).select(*PAYMENTS.fieldNames())
