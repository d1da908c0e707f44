"""Tables as they stood in the past, and customer history (slowly changing, type 2).

Time travel is rebuilt from an ordinary change log: the latest change per key at or before a
time decides whether the key exists then and with what values. Customer history keeps one row
per version with ``[valid_from, valid_to)``; ``valid_to`` is NULL while a version is current.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import ntz_literal
from ledgerlake.operators.joins import referenced
from ledgerlake.operators.merges import latest_change
from ledgerlake.schemas import CUSTOMER_ATTRIBUTES

# The start of every customer's first version, so payments before any change still match it.
FIRST_VERSION_START = dt.datetime(1970, 1, 1)

HISTORY_COLUMNS = ("valid_from", "valid_to", "is_current")

PAYMENT_STATE_COLUMNS = (
    "merchant_id",
    "customer_id",
    "currency",
    "amount_authorized",
    "amount_captured",
    "status",
    "captured_at",
)


def changes_as_of(
    changes: DataFrame,
    at: dt.datetime,
    key: str = "payment_id",
    columns: Sequence[str] = PAYMENT_STATE_COLUMNS,
) -> DataFrame:
    """The table rebuilt from ``changes`` as it stood at ``at``.

    Per key, the latest change at or before ``at`` by ``(changed_at, change_id)`` decides: a
    DELETE (or no change yet) means the key is absent, anything else gives the change's
    values, NULLs included, with ``last_changed_at``.
    """
    visible = changes.where(F.col("changed_at") <= ntz_literal(at))
    latest = latest_change(visible, key)
    return latest.where(F.col("op") != F.lit("DELETE")).select(
        key, *columns, F.col("changed_at").alias("last_changed_at")
    )


def change_log_audit(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Payments that disagree with the last state their change log gives.

    ``problem`` is ``NOT_DELETED`` for a payment the log deleted, ``MISSING`` for one it has and
    ``payments`` lacks, and ``DIFFERENT`` where values differ; ``different_columns`` then names them.
    Values are compared exactly, NULL being equal to NULL. Rows sharing a ``payment_id`` are copies.
    Payments without a change are not judged, and only those with one are de-duplicated.
    """
    identified = changes.where(F.col("payment_id").isNotNull())
    columns = list(PAYMENT_STATE_COLUMNS)
    held = referenced(payments, identified.select("payment_id"), columns).select("payment_id", F.struct(*columns).alias("held"))
    compared = latest_change(identified.select("payment_id", "change_id", "op", "changed_at", *columns)).join(held, "payment_id", "left")
    deleted, missing = F.col("op").eqNullSafe("DELETE"), F.col("held").isNull()
    differing = F.array_compact(
        F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"held.{c}")), F.lit(c)) for c in columns))
    )
    problem = (
        F.when(deleted, F.when(~missing, "NOT_DELETED"))
        .when(missing, "MISSING")
        .when(F.size(differing) > 0, "DIFFERENT")
    )
    judged = compared.select(
        "payment_id", problem.alias("problem"), differing.alias("differing"), F.col("changed_at").alias("last_changed_at")
    ).where("problem is not null")
    named = F.when(F.col("problem") == "DIFFERENT", F.col("differing")).otherwise(F.array().cast("array<string>"))
    return judged.select("payment_id", "problem", named.alias("different_columns"), "last_changed_at")


def initial_versions(
    current: DataFrame,
    key: str = "customer_id",
    attributes: Sequence[str] = CUSTOMER_ATTRIBUTES,
    start: dt.datetime = FIRST_VERSION_START,
) -> DataFrame:
    """A history with one open version per row of ``current``, valid from ``start``."""
    return current.select(
        key,
        *attributes,
        ntz_literal(start).alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def _state(prefix: str, attributes: Sequence[str]) -> Column:
    return F.struct(*(F.col(f"{prefix}{a}").alias(a) for a in attributes))


def scd2_merge(
    history: DataFrame,
    batch: DataFrame,
    effective_at: dt.datetime,
    key: str = "customer_id",
    attributes: Sequence[str] = CUSTOMER_ATTRIBUTES,
    first_version_start: dt.datetime | None = None,
) -> DataFrame:
    """Merges one batch of states into ``history`` and returns every version after it.

    A batch row whose attributes differ from the current version (exactly, NULL equal to
    NULL) closes it at ``effective_at`` and opens a new version from then; an unknown key opens
    a first version. Identical repeated batch rows act once and keys absent from the batch are
    untouched. A change not later than the current version's start is ignored, so versions
    never overlap. Current versions and the batch meet in one full outer join on a key unique
    on both sides; each joined row then yields its old and, if changed, its new version.
    ``first_version_start``, when given, is where an unknown key's first version starts
    instead of ``effective_at`` (a warehouse load uses the start of time, so that payments
    made before the key was first loaded still find a version).
    """
    eff = ntz_literal(effective_at)
    first_start = eff if first_version_start is None else ntz_literal(first_version_start)
    b = (
        batch.select(key, *attributes)
        .distinct()
        .select(key, *(F.col(a).alias(f"_b_{a}") for a in attributes), F.lit(True).alias("_in_batch"))
    )
    current = history.where(F.col("is_current")).select(key, *attributes, "valid_from")
    joined = current.join(b, key, "full_outer")

    has_current = F.col("valid_from").isNotNull()
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    old, new = _state("", attributes), _state("_b_", attributes)
    changed = has_current & in_batch & ~old.eqNullSafe(new) & (eff > F.col("valid_from"))
    opens = changed | (~has_current & in_batch)

    def version(state: Column, valid_from: Column, valid_to: Column, is_current: Column) -> Column:
        return F.struct(
            state.alias("s"),
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
            is_current.alias("is_current"),
        )

    no_end = F.lit(None).cast("timestamp_ntz")
    kept_or_closed = version(
        old,
        F.col("valid_from"),
        F.when(changed, eff).otherwise(no_end),
        ~changed,
    )
    opened = version(new, F.when(has_current, eff).otherwise(first_start), no_end, F.lit(True))
    rows = F.array_compact(
        F.array(F.when(has_current, kept_or_closed), F.when(opens, opened))
    )
    merged = joined.select(key, F.explode(rows).alias("v")).select(
        key,
        *(F.col(f"v.s.{a}").alias(a) for a in attributes),
        *(F.col(f"v.{c}").alias(c) for c in HISTORY_COLUMNS),
    )
    closed_before = history.where(~F.col("is_current")).select(key, *attributes, *HISTORY_COLUMNS)
    return closed_before.unionByName(merged)


def history_from_snapshots(
    current: DataFrame,
    snapshots: DataFrame,
    key: str = "customer_id",
    time_column: str = "snapshot_at",
    attributes: Sequence[str] = CUSTOMER_ATTRIBUTES,
    start: dt.datetime = FIRST_VERSION_START,
) -> DataFrame:
    """Full history from first states and every snapshot, as if merged one by one in time order.

    Merging in order opens a version exactly where a customer's state differs from its state
    just before, and each version ends where the next begins. So the whole replay is two
    window passes per customer, in one shuffle on the key, instead of one merge per snapshot.
    A key's window holds one row per snapshot it appears in.
    """
    first = current.select(key, *attributes, ntz_literal(start).alias("_at"))
    later = snapshots.select(key, *attributes, F.col(time_column).alias("_at")).distinct()
    states = first.unionByName(later)
    w = Window.partitionBy(key).orderBy("_at")
    state = F.struct(*attributes)
    versions = states.withColumn("_before", F.lag(state).over(w)).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state)
    )
    valid_to = F.lead("_at").over(w)
    return versions.select(
        key,
        *attributes,
        F.col("_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
