"""History: point-in-time rebuilds, SCD2 merges, snapshot replay, merges and keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from rows import frame, payment, payments

from ledgerlake.operators.history import (
    changes_as_of,
    history_from_snapshots,
    initial_versions,
    scd2_merge,
)
from ledgerlake.operators.joins import customer_as_of, resolve_fact_keys
from ledgerlake.operators.keys import assign_surrogate_keys, number_rows, range_layout, sequential_ids
from ledgerlake.operators.merges import dimension_upsert, fact_merge
from ledgerlake.schemas import CUSTOMER_SNAPSHOTS, CUSTOMERS, MERCHANTS, PAYMENT_CHANGES
from ledgerlake.sources.tables import read_source

T = dt.datetime


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_changes_as_of_latest_change_decides(spark):
    ch = frame(spark, PAYMENT_CHANGES, [
        {"change_id": 1, "payment_id": "p1", "op": "INSERT", "changed_at": T(2025, 3, 1), "status": "AUTHORIZED"},
        {"change_id": 2, "payment_id": "p1", "op": "UPDATE", "changed_at": T(2025, 3, 2), "status": "CAPTURED"},
        {"change_id": 4, "payment_id": "p1", "op": "DELETE", "changed_at": T(2025, 3, 5)},
        {"change_id": 5, "payment_id": "p1", "op": "INSERT", "changed_at": T(2025, 3, 6), "status": "AUTHORIZED"},
        {"change_id": 3, "payment_id": "p2", "op": "INSERT", "changed_at": T(2025, 3, 2), "status": "A"},
        {"change_id": 6, "payment_id": "p2", "op": "UPDATE", "changed_at": T(2025, 3, 2), "status": "B"},
    ])
    def status(at):
        return {r.payment_id: r.status for r in changes_as_of(ch, at).collect()}

    assert status(T(2025, 2, 28)) == {}
    assert status(T(2025, 3, 2)) == {"p1": "CAPTURED", "p2": "B"}
    assert status(T(2025, 3, 5)) == {"p2": "B"}
    assert status(T(2025, 3, 7)) == {"p1": "AUTHORIZED", "p2": "B"}


def _customers(spark):
    return frame(spark, CUSTOMERS, [
        {"customer_id": "c1", "email": "a@x.com", "segment": "SMB"},
        {"customer_id": "c2", "email": "b@x.com", "segment": "RETAIL"},
    ])


def _snapshot(spark, at, rows):
    return frame(spark, CUSTOMER_SNAPSHOTS, [{**r, "snapshot_at": at} for r in rows])


def test_scd2_merge_closes_and_opens_and_is_idempotent(spark):
    eff = T(2025, 3, 15, 2)
    batch = _snapshot(spark, eff, [
        {"customer_id": "c1", "email": None, "segment": "SMB"},
        {"customer_id": "c1", "email": None, "segment": "SMB"},
        {"customer_id": "c3", "email": "new@x.com"},
    ])
    once = scd2_merge(initial_versions(_customers(spark)), batch, eff)
    got = {(r.customer_id, r.valid_from): (r.email, r.valid_to, r.is_current) for r in once.collect()}
    assert got == {
        ("c1", T(1970, 1, 1)): ("a@x.com", eff, False),
        ("c1", eff): (None, None, True),
        ("c2", T(1970, 1, 1)): ("b@x.com", None, True),
        ("c3", eff): ("new@x.com", None, True),
    }
    twice = scd2_merge(once, batch, eff)
    assert rows_of(twice) == rows_of(once)


def test_replay_equals_merging_each_snapshot_in_order(spark, odd):
    customers = read_source(spark, odd, "customers")
    snapshots = read_source(spark, odd, "customer_snapshots")
    merged = initial_versions(customers)
    times = sorted(r[0] for r in snapshots.select("snapshot_at").distinct().collect())
    for at in times:
        batch = snapshots.where(F.col("snapshot_at") == F.lit(at).cast("timestamp_ntz"))
        merged = scd2_merge(merged, batch, at).checkpoint()
    replayed = history_from_snapshots(customers, snapshots)
    assert rows_of(replayed) == rows_of(merged.select(*replayed.columns))
    current = replayed.where("is_current").groupBy("customer_id").count()
    assert current.where("count <> 1").count() == 0
    assert current.count() == replayed.select("customer_id").distinct().count()


def test_customer_as_of_boundary_matches_newer_version(spark):
    eff = T(2025, 3, 15, 2)
    history = history_from_snapshots(
        _customers(spark), _snapshot(spark, eff, [{"customer_id": "c1", "email": "a@x.com", "segment": "PREMIUM"}])
    )
    pays = payments(spark, [
        payment("before", customer_id="c1", authorized_at=T(2025, 3, 15, 1, 59, 59, 999999)),
        payment("at", customer_id="c1", authorized_at=eff),
        payment("none", customer_id="c9"),
        payment("null_time", customer_id="c1", authorized_at=None),
    ])
    got = {r.payment_id: r.segment for r in customer_as_of(pays, history).collect()}
    assert got == {"before": "SMB", "at": "PREMIUM", "none": None, "null_time": None}


def test_upsert_takes_batch_values_including_null_and_is_idempotent(spark):
    target = frame(spark, MERCHANTS, [
        {"merchant_id": "m1", "category": "FOOD", "merchant_name": "One"},
        {"merchant_id": "m2", "category": "RETAIL", "merchant_name": "Two"},
    ])
    batch = frame(spark, MERCHANTS, [
        {"merchant_id": "m2", "category": None, "merchant_name": "Two!"},
        {"merchant_id": "m3", "category": "ONLINE"},
    ])
    once = dimension_upsert(target, batch, "merchant_id")
    got = {r.merchant_id: (r.category, r.merchant_name) for r in once.collect()}
    assert got == {"m1": ("FOOD", "One"), "m2": (None, "Two!"), "m3": ("ONLINE", None)}
    assert rows_of(dimension_upsert(once, batch, "merchant_id")) == rows_of(once)


def test_fact_merge_ignores_deletes_and_keeps_other_columns(spark):
    fact = payments(spark, [payment("p1", status="AUTHORIZED", fees_amount=Decimal("0.50"))])
    changes = frame(spark, PAYMENT_CHANGES, [
        {"change_id": 1, "payment_id": "p1", "op": "UPDATE", "changed_at": T(2025, 3, 2), "status": "CAPTURED"},
        {"change_id": 2, "payment_id": "p1", "op": "DELETE", "changed_at": T(2025, 3, 3)},
        {"change_id": 3, "payment_id": "p9", "op": "INSERT", "changed_at": T(2025, 3, 3), "status": "AUTHORIZED"},
    ])
    once = fact_merge(fact, changes)
    got = {r.payment_id: (r.status, r.fees_amount, r.merchant_id) for r in once.collect()}
    assert got == {"p1": ("CAPTURED", Decimal("0.50"), None), "p9": ("AUTHORIZED", None, None)}
    assert rows_of(fact_merge(once, changes)) == rows_of(once)


def test_sequential_ids_do_not_depend_on_partitioning(spark, sf_0_01):
    ids = read_source(spark, sf_0_01, "payments").select("payment_id").distinct()
    a = sequential_ids(ids.repartition(3), ["payment_id"], "k")
    b = sequential_ids(ids.repartition(11), ["payment_id"], "k", start=0)
    assert rows_of(a) == rows_of(b)
    keys = [r.k for r in a.collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_new_keys_start_after_existing(spark):
    existing = spark.createDataFrame([("a", 1), ("b", 7)], "id string, k bigint")
    new = spark.createDataFrame([("b",), ("c",), ("d",), (None,)], "id string")
    got = dict((r.id, r.k) for r in assign_surrogate_keys(new, existing, "id", "k").collect())
    assert got == {"a": 1, "b": 7, "c": 8, "d": 9}


def test_resolve_fact_keys_current_or_in_effect(spark):
    dim = spark.createDataFrame(
        [("c1", 1, T(1970, 1, 1), T(2025, 3, 15, 2), False), ("c1", 2, T(2025, 3, 15, 2), None, True)],
        "customer_id string, customer_key bigint, valid_from timestamp_ntz, "
        "valid_to timestamp_ntz, is_current boolean",
    )
    pays = payments(spark, [
        payment("a", customer_id="c1", authorized_at=T(2025, 3, 1)),
        payment("b", customer_id="c1", authorized_at=T(2025, 3, 20)),
        payment("c", customer_id=None),
    ])
    dims = {"customer_id": ("customer_key", "dim_customer", dim)}
    in_effect = {r.payment_id: r.customer_key for r in resolve_fact_keys(pays, dims, "authorized_at").collect()}
    current = {r.payment_id: r.customer_key for r in resolve_fact_keys(pays, dims).collect()}
    assert in_effect == {"a": 1, "b": 2, "c": None}
    assert current == {"a": 2, "b": 2, "c": None}


def test_rows_put_last_leave_no_gaps(spark):
    ids = spark.range(100).withColumn("bad", F.col("id") % 3 == 0).repartition(7)
    laid_out = range_layout(ids, ["id"], last=F.col("bad"))
    good = [r.id for r in number_rows(laid_out.where("not bad"), "k", start=10).orderBy("k").collect()]
    keys = [r.k for r in number_rows(laid_out.where("not bad"), "k", start=10).orderBy("k").collect()]
    assert good == [i for i in range(100) if i % 3]
    assert keys == list(range(11, 11 + len(good)))
