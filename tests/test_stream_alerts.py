"""Alerts for unanswered authorizations and live totals: cuts and restarts of the stream change nothing."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from ledgerlake.schemas import PAYMENT_CHANGES
from ledgerlake.streaming import totals
from ledgerlake.streaming.totals import live_totals, run_live_totals_stream

START = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


def event(pid, status, minute, merchant="m"):
    return (pid, merchant, "c", 1.0, "INR", status, None, START + dt.timedelta(minutes=minute))


def change(number, pid, op="UPDATE", status="CAPTURED", amount="1.00", merchant="m", day=1, at=None):
    time = dt.datetime(2025, 3, 1) + dt.timedelta(minutes=number if at is None else at)
    return (number, pid, op, time, merchant, "c", "INR", None, amount and Decimal(amount), status, day and dt.datetime(2025, 3, day))


def test_totals_follow_corrections_in_any_order(spark, tmp_path):
    changes = [
        change(1, "a", "INSERT", "AUTHORIZED"), change(2, "a"), change(3, "b", amount=None), change(4, "moves"),
        change(9, "late", amount="5.00"), change(5, "gone", amount="7.00"), change(6, "moves", merchant=None, amount="2.00"),
        change(7, "gone", "DELETE", None, None, None, None), change(8, "late", amount="6.00"), change(2, "a"),
        change(11, "tie", status="REFUNDED", at=50), change(10, "tie", at=50),
    ]
    folders = [str(tmp_path / n) for n in ("in", "totals", "checkpoint")]
    seen = []
    for part in (changes[:3], changes[3:6], changes[6:]):
        spark.createDataFrame(part, PAYMENT_CHANGES).write.mode("append").parquet(folders[0])
        run_live_totals_stream(spark, *folders, state_partitions=1)
        seen.append({r.merchant_id: (r.txn_count, r.amount_captured) for r in live_totals(spark, folders[1]).collect()})
    assert seen == [
        {"m": (2, Decimal("1.00"))},
        {"m": (5, Decimal("14.00"))},
        {"m": (3, Decimal("6.00")), None: (1, Decimal("2.00"))},
    ]


def test_payments_are_remembered_in_few_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(totals, "SLICES", 3)
    rng = random.Random(5)
    changes = [
        change(i, f"p{rng.randrange(60)}", rng.choice(["UPDATE"] * 5 + ["DELETE"]), rng.choice(["CAPTURED", "CAPTURED", "REFUNDED", None]),
               rng.choice([None, "0.10", "9999999999999999.99"]), rng.choice([None, "m", 'say "m"\n']), rng.choice([None, 1, 2]), rng.randrange(200))
        for i in range(400)
    ]
    want = {}
    for c in {c[1]: c for c in sorted(changes, key=lambda c: (c[3], c[0]))}.values():
        if c[2] != "DELETE" and c[9] == "CAPTURED":
            want.setdefault((c[10] and c[10].date(), c[4]), []).append(c[8])
    folders = [str(tmp_path / n) for n in ("in", "totals", "checkpoint")]
    for part in (changes[::2], changes[1::2]):
        spark.createDataFrame(part, PAYMENT_CHANGES).write.mode("append").parquet(folders[0])
        run_live_totals_stream(spark, *folders, max_files_per_trigger=3, state_partitions=1)
    got = {(r.captured_date, r.merchant_id): (r.txn_count, r.amount_captured) for r in live_totals(spark, folders[1]).collect()}
    known = {k: [a for a in amounts if a is not None] for k, amounts in want.items()}
    assert got == {k: (len(want[k]), sum(a) if a else None) for k, a in known.items()}
    assert spark.read.format("statestore").load(folders[2]).count() == 3
