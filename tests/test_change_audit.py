"""The change log audit on hand-written payments and changes."""

from __future__ import annotations

import datetime as dt

from rows import frame, payment, payments

from ledgerlake.operators.history import PAYMENT_STATE_COLUMNS, change_log_audit
from ledgerlake.schemas import PAYMENT_CHANGES

T = dt.datetime(2025, 3, 10)


def change(number, state, op="UPDATE", at=T, **kw):
    logged = {} if op == "DELETE" else {c: state.get(c) for c in PAYMENT_STATE_COLUMNS}
    return {"change_id": number, "payment_id": state["payment_id"], "op": op, "changed_at": at, **logged, **kw}


def test_each_problem_is_named(spark):
    same, stale, lost, undead, gone, unlogged = (payment(p) for p in ("same", "stale", "lost", "undead", "gone", "unlogged"))
    log = [
        change(1, same, status="AUTHORIZED"), change(2, same),
        change(3, stale), change(4, stale, status="captured", captured_at=T),
        change(5, lost), change(6, undead), change(7, undead, "DELETE", T + dt.timedelta(seconds=1)),
        change(8, gone, "DELETE"), change(9, {"payment_id": None}),
    ]
    found = change_log_audit(payments(spark, [same, same, stale, stale, undead, unlogged]), frame(spark, PAYMENT_CHANGES, log))
    assert sorted(map(tuple, found.collect())) == [
        ("lost", "MISSING", [], T),
        ("stale", "DIFFERENT", ["status", "captured_at"], T),
        ("undead", "NOT_DELETED", [], T + dt.timedelta(seconds=1)),
    ]
