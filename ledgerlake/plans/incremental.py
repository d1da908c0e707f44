"""Incremental loads of the star schema from successive landing extracts.

The warehouse lives in one folder: the dimensions, the calendar, the payment fact partitioned by
date key, and a small table of the loads so far. A load merges one landing
extract into it:

- the dimensions, which are small, are rebuilt from the current ones and the extract: merchants
  and methods upserted, customers versioned where their attributes changed;
- only the fact's date partitions that the extract touches are read, merged and written
  anew, so a daily load costs the size of its days, not of the whole fact (a payment's authorization time, and so its partition, never changes);
- ids never seen before get keys after the recorded high-water marks, so no load scans the
  whole fact for its largest key.

Nothing is overwritten. A load writes its dimensions and fact days into folders of its own and
then appends one row to the ``loads`` table: the load's name, the days it replaces and the largest
keys it used. Readers follow that table, so a load that stops at any point before the append has
changed nothing, and a missing table of a recorded load is an error, never an empty table. Folders
that no recorded load needs any more can be removed by whoever owns the warehouse.

Overlapping extracts never double count: payments are upserted by id and keep their key and
creation time, and loading the same extract again changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import date_key, ntz_literal
from ledgerlake.operators import quality, staging
from ledgerlake.operators.calendar import date_dimension, date_range
from ledgerlake.operators.history import FIRST_VERSION_START, scd2_merge
from ledgerlake.operators.joins import resolve_fact_keys
from ledgerlake.operators.keys import assign_surrogate_keys, max_key
from ledgerlake.operators.merges import upsert
from ledgerlake.plans.etl import conform_payments, extract
from ledgerlake.plans.inputs import AS_OF
from ledgerlake.schemas import (
    CUSTOMER_ATTRIBUTES,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_MERCHANT,
    DIM_PAYMENT_METHOD,
    FACT_PAYMENT,
    LANDING,
)
from ledgerlake.session import fresh_dir
from ledgerlake.sources.sinks import landing_write, write_concurrently
from ledgerlake.sources.tables import parquet_scan

DIMENSIONS = {
    "dim_customer": DIM_CUSTOMER,
    "dim_merchant": DIM_MERCHANT,
    "dim_payment_method": DIM_PAYMENT_METHOD,
    "dim_date": DIM_DATE,
}
LOADS = "load_number int, load_id string, days array<int>, largest_keys map<string,bigint>"
KEYED = {
    "dim_customer": "customer_key",
    "dim_merchant": "merchant_key",
    "dim_payment_method": "payment_method_key",
}


def recorded_loads(spark: SparkSession, root: str) -> list[Row]:
    """The loads published so far, oldest first; one small row per load."""
    try:
        return spark.read.schema(LOADS).parquet(f"{root}/loads").orderBy("load_number").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def read_dimension(spark: SparkSession, root: str, loads: list[Row], name: str) -> DataFrame:
    """A dimension as the latest load left it; empty before the first load."""
    if not loads:
        return spark.createDataFrame([], DIMENSIONS[name])
    return spark.read.schema(DIMENSIONS[name]).parquet(f"{root}/{name}/{loads[-1].load_id}")


def read_fact(spark: SparkSession, root: str, loads: list[Row], days: list[int] | None = None) -> DataFrame:
    """The payment fact, or only some of its days, each from the load that last wrote it."""
    newest = {day: load.load_id for load in loads for day in load.days}
    base = f"{root}/fact_payment"
    folder = lambda day: "__HIVE_DEFAULT_PARTITION__" if day is None else day
    paths = [
        f"{base}/load_id={load}/date_key={folder(day)}" for day, load in newest.items() if days is None or day in days
    ]
    if not paths:
        return spark.createDataFrame([], FACT_PAYMENT)
    found = spark.read.schema(FACT_PAYMENT).option("basePath", base).parquet(*paths)
    return found.select(*FACT_PAYMENT.fieldNames())


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The warehouse tables under ``root``."""
    loads = recorded_loads(spark, root)
    dims = {name: read_dimension(spark, root, loads, name) for name in DIMENSIONS}
    return {**dims, "fact_payment": read_fact(spark, root, loads)}


def _merge_dimension(
    current: DataFrame, batch: DataFrame, id_column: str, key_column: str, start: int, defaults: dict
) -> DataFrame:
    """Upsert of attributes; existing keys kept, new ids keyed after ``start``."""
    attrs = upsert(current.drop(key_column), batch, id_column)
    for column, value in defaults.items():
        attrs = attrs.withColumn(column, F.coalesce(F.col(column), value))
    keys = assign_surrogate_keys(attrs, current, id_column, key_column, start=start)
    return attrs.join(keys, id_column, "left").select(*current.columns)


def _merge_customers(current: DataFrame, batch: DataFrame, as_of: datetime, loaded, start: int) -> DataFrame:
    """SCD2 merge of the batch's customer states; each version has its own key.

    A customer seen for the first time opens a version valid from the start of time, so its
    earlier payments find it too.
    """
    history = current.select("customer_id", *CUSTOMER_ATTRIBUTES, "valid_from", "valid_to", "is_current")
    merged = scd2_merge(history, batch, as_of, first_version_start=FIRST_VERSION_START)
    version = ["customer_id", "valid_from"]
    keys = assign_surrogate_keys(merged, current, version, "customer_key", start=start)
    before = current.select(
        *version,
        F.col("created_at").alias("_created"),
        F.col("updated_at").alias("_updated"),
        F.col("valid_to").alias("_valid_to"),
        F.lit(True).alias("_known"),
    )
    out = merged.join(keys, version, "left").join(before, version, "left")
    unchanged = F.coalesce(F.col("_known"), F.lit(False)) & F.col("_valid_to").eqNullSafe(F.col("valid_to"))
    return out.select(
        "customer_key",
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        F.coalesce("_created", loaded).alias("created_at"),
        F.when(unchanged, F.col("_updated")).otherwise(loaded).alias("updated_at"),
        "is_current",
        "valid_from",
        "valid_to",
    )


def _build_and_write(build: Callable[[], DataFrame], path: str) -> None:
    build().write.parquet(path)


def incremental_load(
    spark: SparkSession, root: str, landing: DataFrame, as_of: datetime, load_time: datetime
) -> None:
    """Merges one landing extract into the warehouse under ``root``.

    Customer versions change at ``as_of``; a payment takes the customer version in effect at
    its authorization. Rejected payments, customers and merchants go to
    ``root/quarantine/<load>``. Loads of one warehouse run one after the other.
    """
    load_id = uuid.uuid4().hex
    loaded = ntz_literal(load_time)
    loads = recorded_loads(spark, root)
    current = {name: read_dimension(spark, root, loads, name) for name in DIMENSIONS}
    state = loads[-1].largest_keys if loads else {}

    pays, bad_pays = quality.constraint_split(
        staging.fact_stage(landing).distinct(), quality.SOURCE_RULES["payments"][1]
    )
    customers, bad_customers = quality.constraint_split(
        staging.stage_customers(landing), quality.SOURCE_RULES["customers"][1]
    )
    merchants, bad_merchants = quality.constraint_split(
        staging.stage_merchants(landing), quality.SOURCE_RULES["merchants"][1]
    )
    methods = staging.stage_payment_methods(landing)

    # Each dimension numbers its new keys with a few small jobs of its own: the three are
    # built and staged side by side.
    builders = {
        "dim_merchant": partial(
            _merge_dimension, current["dim_merchant"], merchants, "merchant_id", "merchant_key",
            state.get("merchant_key", 0), {},
        ),
        "dim_payment_method": partial(
            _merge_dimension, current["dim_payment_method"], methods, "payment_method_id",
            "payment_method_key", state.get("payment_method_key", 0), {"created_at": loaded},
        ),
        "dim_customer": partial(
            _merge_customers, current["dim_customer"], customers, as_of, loaded,
            state.get("customer_key", 0),
        ),
    }
    write_concurrently(
        {name: partial(_build_and_write, build, f"{root}/{name}/{load_id}") for name, build in builders.items()}
    )
    staged = {name: spark.read.schema(DIMENSIONS[name]).parquet(f"{root}/{name}/{load_id}") for name in builders}

    # The keyed batch feeds the affected days, the calendar, the new keys and the merge.
    batch = (
        resolve_fact_keys(
            conform_payments(pays, load_time),
            {
                "customer_id": ("customer_key", "dim_customer", staged["dim_customer"]),
                "merchant_id": ("merchant_key", "dim_merchant", staged["dim_merchant"]),
                "payment_method_id": (
                    "payment_method_key", "dim_payment_method", staged["dim_payment_method"],
                ),
            },
            as_of="authorized_at",
        )
        .withColumn("date_key", date_key("authorized_at"))
        .checkpoint()
    )
    # One entry per day the extract covers: bounded by its look-back, not by the data.
    days = [r[0] for r in batch.select("date_key").distinct().collect()]
    touched = read_fact(spark, root, loads, days)
    payment_keys = assign_surrogate_keys(
        batch, touched, "payment_id", "payment_key", start=state.get("payment_key", 0)
    )
    keyed = batch.join(payment_keys, "payment_id", "left").select(*FACT_PAYMENT.fieldNames())
    changing = [c for c in FACT_PAYMENT.fieldNames() if c not in ("payment_id", "created_at")]
    merged = upsert(touched, keyed, "payment_id", changing).withColumn(
        "created_at", F.coalesce("created_at", loaded)
    )

    spans = [date_range(batch, "authorized_at")]
    have = current["dim_date"].agg(F.min("date_actual"), F.max("date_actual")).first()
    spans.append((have[0], have[1]))
    firsts = [a for a, _ in spans if a is not None]
    lasts = [b for _, b in spans if b is not None]
    calendar = date_dimension(spark, min(firsts), max(lasts)) if firsts else current["dim_date"]

    write_concurrently(
        {
            "dim_date": partial(calendar.write.parquet, f"{root}/dim_date/{load_id}"),
            "fact_payment": partial(
                merged.hint("rebalance", "date_key").write.partitionBy("date_key").parquet,
                f"{root}/fact_payment/load_id={load_id}",
            ),
            **{
                f"quarantine/{name}": partial(rows.write.parquet, f"{root}/quarantine/{load_id}/{name}")
                for name, rows in (("payments", bad_pays), ("customers", bad_customers), ("merchants", bad_merchants))
            },
        }
    )
    largest = {key: max_key(staged[name], key) for name, key in KEYED.items()}
    largest["payment_key"] = max_key(payment_keys, "payment_key")
    largest = {key: max(value, state.get(key, 0)) for key, value in largest.items()}
    publish(spark, root, Row(len(loads) + 1, load_id, days, largest))


def publish(spark: SparkSession, root: str, load: Row) -> None:
    """Records a finished load; from then on readers see it."""
    spark.createDataFrame([load], LOADS).coalesce(1).write.mode("append").parquet(f"{root}/loads")


def _landed(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    landing_write(df, path)
    return parquet_scan(spark, path, LANDING)


# Two overlapping extracts: one taken a week before the run's clock, seeing only payments
# authorized before it, then the run's own with a ten-day look-back.
FIRST_EXTRACT_AT = AS_OF - timedelta(days=7)
SECOND_EXTRACT_DAYS = 10


def incremental_star_load_job(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Loads two overlapping extracts into one warehouse; returns the fact after both.

    Each extract is landed as Parquet first, since every table of a load reads it.
    """
    root = work_dir or fresh_dir(spark, "incremental_load")
    first = _landed(spark, extract(spark, source_dir, FIRST_EXTRACT_AT, bounded=True), f"{root}/landing_1")
    incremental_load(spark, f"{root}/warehouse", first, FIRST_EXTRACT_AT, FIRST_EXTRACT_AT)
    second = _landed(spark, extract(spark, source_dir, AS_OF, days=SECOND_EXTRACT_DAYS), f"{root}/landing_2")
    incremental_load(spark, f"{root}/warehouse", second, AS_OF, AS_OF)
    return read_warehouse(spark, f"{root}/warehouse")["fact_payment"]
