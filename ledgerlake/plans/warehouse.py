"""Warehouse jobs: create the star schema, load it, and lay out, export or copy its tables.

The warehouse is a set of Parquet tables under one root folder, registered in the session
catalog as external tables of one database. Dimensions get surrogate keys ranked by natural id,
so a rerun over the same input writes the same keys and changes no table.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ledgerlake.functions.dates import date_key, ntz_literal, payment_day
from ledgerlake.operators import quality
from ledgerlake.operators.calendar import date_dimension, date_range
from ledgerlake.operators.history import initial_versions
from ledgerlake.operators.joins import resolve_fact_keys
from ledgerlake.operators.keys import LAYOUT_COLUMNS, assign_surrogate_keys, number_rows, range_layout
from ledgerlake.plans.etl import conform_payments
from ledgerlake.plans.inputs import AS_OF, table
from ledgerlake.schemas import (
    FACT_PAYMENT,
    MERCHANTS,
    PAYMENTS,
    SOURCE_SCHEMAS,
    WAREHOUSE_DDL,
    WAREHOUSE_PARTITIONS,
)
from ledgerlake.session import fresh_dir, side_by_side
from ledgerlake.sources.sinks import clustered_write, partitioned_write, stored, write_concurrently

WAREHOUSE_DATABASE = "payments_dwh"


def star_schema_create(spark: SparkSession, database: str, location: str) -> list[str]:
    """Creates the database and the empty warehouse tables under ``location``.

    Tables are external Parquet tables with the declared column types; the fact is partitioned
    by ``date_key``. Existing tables are left as they are. Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names = []
    for name, columns in WAREHOUSE_DDL.items():
        part = WAREHOUSE_PARTITIONS.get(name)
        partitioned = f" PARTITIONED BY ({part})" if part else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet"
            f"{partitioned} LOCATION '{location}/{name}'"
        )
        names.append(f"{database}.{name}")
    return names


def _dimension(rows: DataFrame, id_column: str, key_column: str) -> DataFrame:
    keys = assign_surrogate_keys(rows, None, id_column, key_column)
    return rows.join(keys, id_column, "left")


def build_star(
    spark: SparkSession, source_dir: str, load_time: datetime = AS_OF
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The star schema's tables and the quarantined source rows, as DataFrames (not written).

    Payments count once per id. Source rows that break a NOT NULL or length rule are
    quarantined with their reasons; payments whose customer or merchant row was quarantined
    get a NULL key for it. The checked payments are de-duplicated, laid out and stored
    once, so the payment source is scanned a single time for the quarantine, the key
    numbering and the fact.
    """
    loaded = ntz_literal(load_time)
    # Payments once each, checked, range-partitioned by id and materialised a single time:
    # the quarantine and the numbered fact are both filters of this one layout.
    checked = quality.check(
        conform_payments(table(spark, source_dir, "payments"), load_time),
        quality.SOURCE_RULES["payments"][1],
    )
    layout = range_layout(checked, ["payment_id"], distinct=True, last=F.size("_reasons") > 0)
    pays, bad_pays = quality.split_checked(layout)
    bad_pays = bad_pays.drop(*LAYOUT_COLUMNS)
    customers, bad_customers = quality.constraint_split(
        table(spark, source_dir, "customers"), quality.SOURCE_RULES["customers"][1]
    )
    merchants, bad_merchants = quality.constraint_split(
        table(spark, source_dir, "merchants"), quality.SOURCE_RULES["merchants"][1]
    )
    methods = table(spark, source_dir, "payment_methods").where(
        F.col("payment_method_id").isNotNull()
    )

    # The three dimensions and the payment layout each number keys with small jobs of their
    # own: they are built side by side.
    built = side_by_side(
        {
            "dim_customer": lambda: _dimension(
                initial_versions(customers), "customer_id", "customer_key"
            ).select(
                "customer_key",
                "customer_id",
                "full_name",
                "email",
                "phone",
                "country_code",
                "segment",
                loaded.alias("created_at"),
                loaded.alias("updated_at"),
                "is_current",
                "valid_from",
                "valid_to",
            ),
            "dim_merchant": lambda: _dimension(merchants, "merchant_id", "merchant_key").select(
                "merchant_key", *MERCHANTS.fieldNames()
            ),
            "dim_payment_method": lambda: _dimension(
                methods, "payment_method_id", "payment_method_key"
            ).select(
                "payment_method_key",
                "payment_method_id",
                "method_name",
                "scheme",
                "is_tokenized",
                loaded.alias("created_at"),
            ),
            "numbered": lambda: number_rows(pays, "payment_key"),
        }
    )
    # Stored before the payments join them, so that a hot merchant or customer can be split.
    numbered = built.pop("numbered")
    dims = side_by_side({name: partial(stored, df, name) for name, df in built.items()})
    dim_customer, dim_merchant, dim_method = dims["dim_customer"], dims["dim_merchant"], dims["dim_payment_method"]
    first, last = date_range(numbered, "authorized_at")
    dim_date = (
        date_dimension(spark, first, last)
        if first is not None
        else date_dimension(spark, load_time.date(), load_time.date()).limit(0)
    )
    keyed = resolve_fact_keys(
        numbered,
        {
            "customer_id": ("customer_key", "dim_customer", dim_customer),
            "merchant_id": ("merchant_key", "dim_merchant", dim_merchant),
            "payment_method_id": ("payment_method_key", "dim_payment_method", dim_method),
        },
    )
    fact = keyed.withColumn("date_key", date_key("authorized_at")).select(*FACT_PAYMENT.fieldNames())
    tables = {
        "dim_customer": dim_customer,
        "dim_merchant": dim_merchant,
        "dim_payment_method": dim_method,
        "dim_date": dim_date,
        "fact_payment": fact,
    }
    rejected = {"payments": bad_pays, "customers": bad_customers, "merchants": bad_merchants}
    return tables, rejected


def load_star_schema(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    database: str = WAREHOUSE_DATABASE,
    load_time: datetime = AS_OF,
) -> dict[str, str]:
    """First load of the star schema into ``warehouse_dir``; returns table name to path.

    Creates the tables, writes quarantined rows under ``quarantine/``, and inserts every table
    with overwrite, the fact partitioned by ``date_key``. Inserting into the declared tables
    enforces their column types and lengths.
    """
    star_schema_create(spark, database, warehouse_dir)
    tables, rejected = build_star(spark, source_dir, load_time)
    writes = {
        f"quarantine/{name}": partial(
            df.write.mode("overwrite").parquet, f"{warehouse_dir}/quarantine/{name}"
        )
        for name, df in rejected.items()
    }
    for name, df in tables.items():
        target = f"{database}.{name}"
        part = WAREHOUSE_PARTITIONS.get(name)
        if part:
            df = df.hint("rebalance", part)
        # Inserts match columns by position, and a partition column sits last in the table.
        ordered = df.select(*spark.table(target).columns)
        writes[name] = partial(ordered.write.insertInto, target, overwrite=True)
    write_concurrently(writes)
    return {name: f"{warehouse_dir}/{name}" for name in tables}


def load_star_schema_job(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Loads the star schema from the source tables and returns the fact as written.

    Without arguments the warehouse goes to a new folder under its own database name.
    """
    root = warehouse_dir or fresh_dir(spark, "warehouse")
    database = database or f"{WAREHOUSE_DATABASE}_{uuid.uuid4().hex[:12]}"
    load_star_schema(spark, source_dir, root, database)
    return spark.table(f"{database}.fact_payment").select(*FACT_PAYMENT.fieldNames())


def star_frames(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The star schema's tables as DataFrames, for ad-hoc queries without writing them."""
    return build_star(spark, source_dir)[0]


def date_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar rows covering every day from the first to the last authorization."""
    pays = table(spark, source_dir, "payments").select("authorized_at")
    first, last = date_range(pays, "authorized_at")
    if first is None:
        return date_dimension(spark, AS_OF.date(), AS_OF.date()).limit(0)
    return date_dimension(spark, first, last)


def normalize_merchants(merchants: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(merchants, countries, categories)``: country and category split into dimensions.

    Each dimension holds one row per distinct non-NULL value, compared exactly, with a key;
    merchants carry ``country_key`` and ``category_key`` instead (NULL for a NULL value).
    """
    keyed = side_by_side(
        {
            "countries": lambda: assign_surrogate_keys(
                merchants.select("country_code"), None, "country_code", "country_key"
            ),
            "categories": lambda: assign_surrogate_keys(
                merchants.select("category"), None, "category", "category_key"
            ),
        }
    )
    countries, categories = keyed["countries"], keyed["categories"]
    out = (
        merchants.join(countries, "country_code", "left")
        .join(categories, "category", "left")
        .select("merchant_id", "merchant_name", "country_key", "category_key", "onboarded_at", "is_active")
    )
    return out, countries, categories


def normalize_merchants_job(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Writes the country and category dimensions and returns merchants with their keys."""
    root = output_dir or fresh_dir(spark, "normalized_merchants")
    out, countries, categories = normalize_merchants(table(spark, source_dir, "merchants"))
    write_concurrently(
        {
            "dim_country": partial(countries.write.mode("overwrite").parquet, f"{root}/dim_country"),
            "dim_category": partial(categories.write.mode("overwrite").parquet, f"{root}/dim_category"),
        }
    )
    return out


EXPORT_SCHEMA = StructType(PAYMENTS.fields + [StructField("payment_date", DateType(), True)])


def fact_with_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment fact (each payment once) with its authorization day."""
    return table(spark, source_dir, "payments").distinct().withColumn(
        "payment_date", payment_day("authorized_at")
    )


def warehouse_export_job(spark: SparkSession, source_dir: str, export_dir: str | None = None) -> DataFrame:
    """Exports the fact to Parquet, one folder per day, replacing the previous export."""
    path = export_dir or fresh_dir(spark, "fact_export")
    partitioned_write(fact_with_day(spark, source_dir), path, ["payment_date"])
    return spark.read.schema(EXPORT_SCHEMA).parquet(path).select(*EXPORT_SCHEMA.fieldNames())


CLUSTER_KEYS = ("payment_date", "merchant_id", "status")


def clustered_fact_write_job(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Writes the fact sorted by day, merchant and status, each file its own key range."""
    path = output_dir or fresh_dir(spark, "fact_clustered")
    fact = table(spark, source_dir, "payments").withColumn("payment_date", payment_day("authorized_at"))
    clustered_write(fact, path, CLUSTER_KEYS, tiebreak="payment_id", distinct=True)
    return spark.read.parquet(path)


# Routes are the gateways' own log, not a table that development works on.
DEV_TABLES = tuple(name for name in SOURCE_SCHEMAS if name != "gateway_routes")


def clone_tables(spark: SparkSession, source_dir: str, target_dir: str) -> dict[str, str]:
    """Physically copies every table to ``target_dir``; the copies share no files."""
    copies = {name: f"{target_dir}/{name}.parquet" for name in DEV_TABLES}
    write_concurrently(
        {
            name: partial(table(spark, source_dir, name).write.mode("overwrite").parquet, path)
            for name, path in copies.items()
        }
    )
    return copies


def clone_schema_for_dev_job(spark: SparkSession, source_dir: str, dev_dir: str | None = None) -> DataFrame:
    """Copies every table to a development folder; returns each copy's row count."""
    root = dev_dir or fresh_dir(spark, "dev_copy")
    copies = clone_tables(spark, source_dir, root)
    counts = [
        spark.read.parquet(path).groupBy().count().select(F.lit(name).alias("table_name"), "count")
        for name, path in copies.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.withColumnRenamed("count", "row_count")
