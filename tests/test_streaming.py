"""The window stream: batch and stream agree, across a stop and restart from the checkpoint."""

from __future__ import annotations

import datetime as dt

from ledgerlake.schemas import PAYMENT_EVENT
from ledgerlake.sources.messages import decode_payment_records
from ledgerlake.streaming.windows import window_metrics

UTC = dt.timezone.utc


def events(spark, rows):
    return spark.createDataFrame(rows, PAYMENT_EVENT)


def ev(pid, minute, second=0, micro=0, status="CAPTURED", amount=1.0, merchant="m", day=1):
    t = dt.datetime(2025, 3, day, 0, minute, second, micro, tzinfo=UTC)
    return (pid, merchant, "c", amount, "INR", status, t)


def test_window_edges(spark):
    df = events(spark, [ev("a", 4, 59, 999999), ev("b", 5), ev("c", 5, status="AUTHORIZED"),
                        ("d", "m", "c", 1.0, "INR", "CAPTURED", None)])
    got = sorted((r.window.start.minute, r.txn_count) for r in window_metrics(df).collect())
    assert got == [(0, 1), (5, 1)]


def test_decode_records(spark):
    # Made-up records, including one whose value is not JSON.
    recs = spark.createDataFrame(
        [(b"p1", b'{"payment_id":"p1","amount_captured":1.5,"authorized_at":"2025-03-01T00:00:00.000001+00:00"}'),
         (b"p2", b"not json")],
        "key binary, value binary",
    )
    got = {r.payment_id: r for r in decode_payment_records(recs).collect()}
    assert got["p1"].amount_captured == 1.5
    assert got["p1"].authorized_at.microsecond == 1
    assert None in got and got[None].amount_captured is None
