"""Captured totals per merchant, kept right from the change log of payments.

A payment may be corrected, refunded or deleted after it was counted, and changes may arrive in any
order. The stream remembers what each payment counts for. When a later change decides otherwise, it
emits what the totals lose and gain.

Every group of a stateful stream costs a call to Python, so payments are remembered by slices, not
each in a group of its own. A trigger reads and writes the slices its changes fall into.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlake.operators.filters import CAPTURED
from ledgerlake.streaming.jobs import stream_session
from ledgerlake.streaming.sinks import emitted_updates, run_update_stream
from ledgerlake.streaming.sources import payment_change_files

GROUP = ["captured_date", "merchant_id", "currency"]
_COUNTED = "captured_date date, merchant_id string, currency string, amount decimal(18,2)"
# What a payment counts for travels as JSON text, NULL where it doesn't count.
_DELTA = "counted string, n int"
_STATE = "payment_id array<string>, changed_at array<bigint>, change_id array<bigint>, counted array<string>"
# Slices of payments, by a hash of their id. A checkpoint keeps to the number it began with.
SLICES = 16_384


def _recount(key: tuple[int], changes: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What a slice's payments take from the totals and add to them when later changes arrive."""
    known = {pid: change for pid, *change in zip(*state.get, strict=True)} if state.exists else {}
    before = {}
    for part in changes:
        for pid, *change in zip(*(part[c].tolist() for c in ("payment_id", "changed_at", "change_id", "counted")), strict=True):
            last = known.get(pid)
            if last is None or change[:2] > last[:2]:
                before.setdefault(pid, last)
                known[pid] = change
    if before:
        state.update((list(known), *map(list, zip(*known.values(), strict=True))))
        deltas = [(row[2], n) for pid, last in before.items() for row, n in ((last, -1), (known[pid], 1)) if row and row[2] is not None]
        yield pd.DataFrame(deltas, columns=["counted", "n"])


def total_changes(changes: DataFrame) -> DataFrame:
    """What each trigger's changes take from the totals (``n`` -1) and add to them (``n`` 1)."""
    counts = (F.col("op") != "DELETE") & (F.col("status") == CAPTURED)
    counted = F.struct(F.to_date("captured_at").alias("captured_date"), "merchant_id", "currency", F.col("amount_captured").alias("amount"))
    read = changes.select(
        F.pmod(F.xxhash64("payment_id"), F.lit(SLICES)).alias("slice"),
        "payment_id",
        F.unix_micros(F.col("changed_at").cast("timestamp")).alias("changed_at"),
        "change_id",
        F.when(counts, F.to_json(counted)).alias("counted"),
    )
    return read.groupBy("slice").applyInPandasWithState(_recount, _DELTA, _STATE, "update", GroupStateTimeout.NoTimeout)


def per_group(deltas: DataFrame) -> DataFrame:
    """One trigger's changes to each group's count, amount and number of known amounts."""
    signed = lambda amount: F.sum(F.col("n") * amount)
    return deltas.select(F.from_json("counted", _COUNTED).alias("counted"), "n").select("counted.*", "n").groupBy(*GROUP).agg(
        F.sum("n").alias("txn_count"),
        signed(F.coalesce("amount", F.lit(0))).cast("decimal(28,2)").alias("amount_captured"),
        signed(F.col("amount").isNotNull().cast("int")).alias("amounts"),
    )


def run_live_totals_stream(
    spark: SparkSession,
    landing_dir: str,
    totals_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    state_partitions: int | None = None,
    rocksdb_state: bool = False,
) -> None:
    """Brings the totals up to date with every file of changes that has landed, then stops.

    The totals are right after each trigger. Run it again with the same checkpoint to go on.
    """
    session = stream_session(spark, state_partitions, rocksdb_state)
    changes = payment_change_files(session, landing_dir, max_files_per_trigger)
    run_update_stream(total_changes(changes), totals_dir, checkpoint_dir, prepare=per_group)


def live_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """Captured payments and amount per day, merchant and currency, as of the last finished trigger."""
    sums = emitted_updates(spark, totals_dir).groupBy(*GROUP).agg(
        *(F.sum(c).alias(c) for c in ("txn_count", "amount_captured", "amounts"))
    )
    amount = F.when(F.col("amounts") > 0, F.col("amount_captured")).cast("decimal(28,2)").alias("amount_captured")
    return sums.where("txn_count > 0").select(*GROUP, "txn_count", amount)
