"""Joins between payments and their dimensions.

Spark picks each join's strategy from the sides' sizes in bytes: small sides are broadcast,
others are shuffled on the key, and adaptive execution splits any partition that a hot key has
made much larger than the rest. It can do so where both sides come from plain scans or filters,
so callers store a dimension that a window or another join has made before joining payments to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.projection import project_rename
from ledgerlake.schemas import LANDING_ATTRIBUTES, PAYMENTS
from ledgerlake.session import allow_skew_split


def denormalize_payments(
    payments: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
    methods: DataFrame,
) -> DataFrame:
    """Each payment with its customer, merchant and method attributes (inner joins).

    A payment whose customer, merchant or method id is NULL or unknown is dropped; repeated
    rows stay repeated. Columns: the payment columns, then the attributes in
    ``LANDING_ATTRIBUTES`` order, prefixed where the bare name would clash.
    """
    sides = {
        "customers": ("customer_id", customers),
        "merchants": ("merchant_id", merchants),
        "payment_methods": ("payment_method_id", methods),
    }
    out = payments
    for table, (key, dim) in sides.items():
        renamed = {src: dst for t, src, dst in LANDING_ATTRIBUTES if t == table}
        out = out.join(project_rename(dim, {key: key, **renamed}), key, "inner")
    return out.select(*PAYMENTS.fieldNames(), *(dst for _, _, dst in LANDING_ATTRIBUTES))


def merchant_enrich(
    daily: DataFrame,
    merchants: DataFrame,
    attributes: tuple[str, ...] = ("merchant_name", "category"),
) -> DataFrame:
    """Adds merchant attributes to rows already aggregated per merchant; unknown ids drop."""
    side = merchants.select("merchant_id", *attributes)
    return daily.join(side, "merchant_id", "inner")


def orphan_keys(
    payments: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
    methods: DataFrame,
) -> DataFrame:
    """Ids used by payments with no row in their dimension, and how many payments use each.

    Rows sharing a ``payment_id`` in ``payments`` are copies. One scan turns each payment's ids
    into rows, which are anti-joined with the ids that exist, so only the rare orphans are
    de-duplicated and counted.
    """
    dims = {"customer_id": customers, "merchant_id": merchants, "payment_method_id": methods}
    used = payments.select(
        "payment_id",
        F.explode(F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).alias("key_value")) for k in dims])).alias("used"),
    ).select("payment_id", "used.*")
    known = reduce(
        DataFrame.unionByName,
        (dim.select(F.lit(k).alias("key_column"), F.col(k).alias("key_value")) for k, dim in dims.items()),
    )
    orphans = used.where(F.col("key_value").isNotNull()).join(known, ["key_column", "key_value"], "left_anti")
    return orphans.distinct().groupBy("key_column", "key_value").agg(F.count(F.lit(1)).alias("payment_count"))


def referenced(payments: DataFrame, ids: DataFrame, columns: list[str]) -> DataFrame:
    """Payments (once each) whose ``payment_id`` is in ``ids``, with ``columns``.

    A semi-join keeps only the referenced payments before copies are dropped. A payment
    delivered many times swells one partition of that join, which adaptive execution splits.
    """
    allow_skew_split(payments.sparkSession)
    wanted = ids.where(F.col("payment_id").isNotNull())
    return payments.select("payment_id", *columns).join(wanted, "payment_id", "left_semi").distinct()


def refund_link(payments: DataFrame) -> DataFrame:
    """Each refund with the payment it refunds, if that payment exists.

    Rows sharing a ``payment_id`` are copies. Refunds are rows with ``is_refund`` true; the
    original's status, captured amount and currency are NULL when it is not found. Only the
    payments some refund names are de-duplicated and joined, not every payment.
    """
    refunds = payments.where(F.col("is_refund")).select("payment_id", "refund_of_payment_id").distinct()
    named = refunds.select(F.col("refund_of_payment_id").alias("payment_id"))
    originals = referenced(payments, named, ["status", "amount_captured", "currency"]).select(
        F.col("payment_id").alias("refund_of_payment_id"),
        F.lit(True).alias("original_found"),
        F.col("status").alias("original_status"),
        F.col("amount_captured").alias("original_amount_captured"),
        F.col("currency").alias("original_currency"),
    )
    return refunds.join(originals, "refund_of_payment_id", "left").select(
        "payment_id",
        "refund_of_payment_id",
        F.coalesce("original_found", F.lit(False)).alias("original_found"),
        "original_status",
        "original_amount_captured",
        "original_currency",
    )


def customer_as_of(
    payments: DataFrame, history: DataFrame, at: str = "authorized_at"
) -> DataFrame:
    """For each payment, the customer version in effect at ``at``.

    A version matches when ``valid_from <= at < valid_to`` (an open ``valid_to`` never ends),
    so a payment exactly at a boundary matches the newer version. The join is an equi-join on
    ``customer_id`` with the interval as an extra condition; payments with no match keep NULL
    version columns.
    """
    versions = history.select(
        F.col("customer_id").alias("_cid"),
        "valid_from",
        "valid_to",
        *(c for c in history.columns if c not in ("customer_id", "valid_from", "valid_to")),
    )
    cond = (
        (F.col("customer_id") == F.col("_cid"))
        & (F.col("valid_from") <= F.col(at))
        & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    )
    return payments.join(versions, cond, "left").drop("_cid")


def resolve_fact_keys(
    stage: DataFrame, dims: dict[str, tuple[str, str, DataFrame]], as_of: str | None = None
) -> DataFrame:
    """Swaps natural ids for surrogate keys, keeping every staged row.

    ``dims`` maps a natural id column to ``(key_column, dimension_name, dimension)``. Each
    dimension joins on its id (left join), so an unknown or NULL id gives a NULL key. For a
    versioned dimension (one with ``valid_from``), the current version is used, or, with
    ``as_of`` naming a time column, the version in effect at that time.
    """
    out = stage
    for id_column, (key_column, _, dim) in dims.items():
        if "valid_from" not in dim.columns:
            out = out.join(dim.select(id_column, key_column), id_column, "left")
        elif as_of is None:
            current = dim.where(F.col("is_current")).select(id_column, key_column)
            out = out.join(current, id_column, "left")
        else:
            versions = dim.select(id_column, key_column, "valid_from", "valid_to")
            out = customer_as_of(out, versions, as_of).drop("valid_from", "valid_to")
    return out


def refunds_by_original_day(payments: DataFrame) -> DataFrame:
    """Refunds per merchant and day of the payment they refund, beside that day's captures.

    Rows sharing a ``payment_id`` are copies. Each refund (``is_refund`` true) whose original
    payment exists is attributed to the original's authorization day and merchant. One row per
    (payment_date, merchant_id) with captured payments or attributed refunds, NULLs forming
    their own groups: captured count and amount, refund count and refunded amount (the
    refunds' captured amounts), and ``refund_rate``, refunded over captured amount, NULL when
    nothing was captured.
    """
    day = F.to_date("authorized_at")
    captured = (
        payments.where(F.col("status") == F.lit("CAPTURED"))
        .select("payment_id", day.alias("payment_date"), "merchant_id", "amount_captured")
        .distinct()
        .groupBy("payment_date", "merchant_id")
        .agg(
            F.count(F.lit(1)).alias("captured_count"),
            F.sum("amount_captured").alias("captured_amount"),
        )
    )
    refunds = (
        payments.where(F.col("is_refund"))
        .select("payment_id", "refund_of_payment_id", F.col("amount_captured").alias("refund_amount"))
        .distinct()
    )
    named = refunds.select(F.col("refund_of_payment_id").alias("payment_id"))
    originals = referenced(payments, named, ["authorized_at", "merchant_id"]).select(
        F.col("payment_id").alias("refund_of_payment_id"),
        day.alias("payment_date"),
        "merchant_id",
    )
    refunded = (
        refunds.join(originals, "refund_of_payment_id", "inner")
        .groupBy("payment_date", "merchant_id")
        .agg(
            F.count(F.lit(1)).alias("refund_count"),
            F.sum("refund_amount").alias("refunded_amount"),
        )
    )
    keys = ["payment_date", "merchant_id"]
    on = [captured[k].eqNullSafe(refunded[k]) for k in keys]
    both = captured.join(refunded, on, "full_outer")
    return both.select(
        *(F.coalesce(captured[k], refunded[k]).alias(k) for k in keys),
        F.coalesce("captured_count", F.lit(0)).cast("bigint").alias("captured_count"),
        "captured_amount",
        F.coalesce("refund_count", F.lit(0)).cast("bigint").alias("refund_count"),
        "refunded_amount",
        F.when(
            F.col("captured_amount") != F.lit(0),
            F.round(F.coalesce("refunded_amount", F.lit(0)) / F.col("captured_amount"), 4),
        ).cast("decimal(38,4)").alias("refund_rate"),
    )
