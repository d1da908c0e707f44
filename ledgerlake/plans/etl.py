"""Extract and staging jobs.

The extract keeps payments authorized in the look-back window whose customer, merchant and
method all exist, joined to their attributes, and lands them as one wide Parquet extract. The
staging job splits that extract into one table per entity plus the payment rows. Payment rows
never pass through the driver, and every write replaces its previous output.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import quality, staging
from ledgerlake.operators.filters import lookback_filter
from ledgerlake.operators.joins import denormalize_payments
from ledgerlake.plans.inputs import AS_OF, LOOKBACK_DAYS, table
from ledgerlake.schemas import CONFORMED_PAYMENT, LANDING, PAYMENTS
from ledgerlake.session import fresh_dir
from ledgerlake.sources.sinks import landing_write, staging_replace, write_concurrently
from ledgerlake.sources.tables import parquet_scan


def extract(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    source_payments: DataFrame | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Recent payments with customer, merchant and method attributes (not written).

    ``bounded`` leaves out payments authorized at or after ``as_of``, to replay an earlier
    extract.
    """
    pays = source_payments if source_payments is not None else table(spark, source_dir, "payments")
    return denormalize_payments(
        lookback_filter(pays, as_of, days, bounded=bounded),
        table(spark, source_dir, "customers"),
        table(spark, source_dir, "merchants"),
        table(spark, source_dir, "payment_methods"),
    )


def extract_payments_to_landing_job(
    spark: SparkSession, source_dir: str, landing_dir: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Lands the extract as Parquet, replacing the previous one, and returns it read back."""
    path = landing_dir or fresh_dir(spark, "landing")
    landing_write(extract(spark, source_dir, as_of), path)
    return parquet_scan(spark, path, LANDING)


STAGING_TABLES = {
    "customers": staging.stage_customers,
    "merchants": staging.stage_merchants,
    "payment_methods": staging.stage_payment_methods,
}


def _stage_one(spark: SparkSession, source_dir: str, name: str, staging_dir: str | None) -> DataFrame:
    path = staging_dir or fresh_dir(spark, f"stage_{name}")
    staging_replace(STAGING_TABLES[name](extract(spark, source_dir)), path)
    return spark.read.parquet(path)


def stage_customers_job(spark: SparkSession, source_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Replaces the customer staging table: one row per customer in the extract."""
    return _stage_one(spark, source_dir, "customers", staging_dir)


def stage_merchants_job(spark: SparkSession, source_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Replaces the merchant staging table: one row per merchant in the extract."""
    return _stage_one(spark, source_dir, "merchants", staging_dir)


def stage_payment_methods_job(
    spark: SparkSession, source_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Replaces the method staging table: one row per payment method in the extract."""
    return _stage_one(spark, source_dir, "payment_methods", staging_dir)


def stage_landing(spark: SparkSession, landing_path: str, staging_root: str) -> dict[str, str]:
    """Splits a landed extract into four staging tables under ``staging_root``, replacing them."""
    landing = parquet_scan(spark, landing_path, LANDING)
    frames = {name: stage(landing) for name, stage in STAGING_TABLES.items()}
    frames["payments"] = staging.fact_stage(landing)
    return write_concurrently(
        {
            name: partial(staging_replace, df, f"{staging_root}/{name}")
            for name, df in frames.items()
        }
    )


def stage_landing_extract_job(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Whole staging run: land the extract, split it, return the payment staging table."""
    root = work_dir or fresh_dir(spark, "staging_run")
    landing_write(extract(spark, source_dir, as_of), f"{root}/landing")
    written = stage_landing(spark, f"{root}/landing", f"{root}/staging")
    return parquet_scan(spark, written["payments"], PAYMENTS)


def conform_payments(payments: DataFrame, load_time: datetime) -> DataFrame:
    """Payments in the fact's columns and types; ``created_at`` is the load time."""
    return quality.conform_schema(
        payments,
        CONFORMED_PAYMENT,
        renames={"amount_auth": "amount_authorized"},
        defaults=quality.load_time_default(load_time),
    )


def conform_payments_job(spark: SparkSession, source_dir: str, load_time: datetime = AS_OF) -> DataFrame:
    """Each payment once, cast to the fact's columns, with defaults for absent columns."""
    return conform_payments(table(spark, source_dir, "payments").distinct(), load_time)


QUALITY_TABLES = ("payments", "customers", "merchants")


def constraint_check_job(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sorts source rows by the NOT NULL and length rules; returns each broken rule.

    Rows that pass are kept for loading in ``output_dir/passed/<table>``, rejected ones with
    their reasons in ``output_dir/quarantine/<table>``. The result lists
    ``(source_table, row_id, reason)`` once each.
    """
    root = output_dir or fresh_dir(spark, "constraint_check")
    writes = {}
    for name in QUALITY_TABLES:
        _, rules = quality.SOURCE_RULES[name]
        passed, rejected = quality.constraint_split(table(spark, source_dir, name), rules)
        for kind, rows in (("passed", passed), ("quarantine", rejected)):
            writes[f"{kind}/{name}"] = partial(rows.write.mode("overwrite").parquet, f"{root}/{kind}/{name}")
    write_concurrently(writes)
    parts = [
        spark.read.parquet(f"{root}/quarantine/{name}").select(
            F.lit(name).alias("source_table"),
            F.col(quality.SOURCE_RULES[name][0]).alias("row_id"),
            F.explode("reasons").alias("reason"),
        )
        for name in QUALITY_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _stage_figures(df: DataFrame, stage: str) -> tuple[DataFrame, Observation]:
    """``df`` observed as its rows stream past; only filters and projections may follow before a write.

    The figures of a write's own tasks count once, however often a task runs. Before a shuffle, a
    stage repeated for a lost executor would add its rows again.
    """
    obs = Observation(stage)
    observed = df.observe(
        obs,
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount_authorized").alias("amount_authorized_total"),
    )
    return observed, obs


def load_metrics_job(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Runs extract and load while recording row counts and authorized totals per stage.

    The figures are observed metrics: they are collected by the writes themselves, as the
    rows stream past, without another pass over the data. Stages: ``source`` (every payments
    row read), ``landed`` (the extract) and ``loaded`` (each landed payment once, passing the
    fact's length rule on currency). The recent payments are stored before they are joined, so
    that the source is counted by a write too.
    """
    root = work_dir or fresh_dir(spark, "load_run")
    source, source_obs = _stage_figures(table(spark, source_dir, "payments"), "source")
    landing_write(lookback_filter(source, as_of), f"{root}/recent_payments")
    recent = parquet_scan(spark, f"{root}/recent_payments", PAYMENTS)
    landed, landed_obs = _stage_figures(extract(spark, source_dir, as_of, source_payments=recent), "landed")
    landing_write(landed, f"{root}/landing")

    landing = parquet_scan(spark, f"{root}/landing", LANDING)
    id_column, rules = quality.SOURCE_RULES["payments"]
    passed, _ = quality.constraint_split(staging.fact_stage(landing).distinct(), rules)
    loaded, loaded_obs = _stage_figures(passed, "loaded")
    staging_replace(conform_payments(loaded, as_of), f"{root}/fact_payment_stage")

    rows = []
    for stage, obs in (("source", source_obs), ("landed", landed_obs), ("loaded", loaded_obs)):
        got = obs.get
        rows.append((stage, got["row_count"], got["amount_authorized_total"]))
    return spark.createDataFrame(
        rows, "stage string, row_count bigint, amount_authorized_total decimal(28,2)"
    )
