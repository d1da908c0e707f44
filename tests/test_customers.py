"""Recovered payments and returning customers on hand-written rows."""

from __future__ import annotations

import datetime as dt

from rows import payment, payments

from ledgerlake.operators.customers import customer_retention_by_week, failed_payment_recovery

T = dt.datetime(2025, 3, 10, 23, 0)


def failed(pid, at=T, **kw):
    return payment(pid, status="FAILED", authorized_at=at, failure_reason="declined", **kw)


def after(**kw):
    return T + dt.timedelta(**kw)


def recovered(spark, rows):
    return {r.payment_id: r.recovered_by_payment_id for r in failed_payment_recovery(payments(spark, rows)).collect()}


def test_next_capture_within_a_day_recovers(spark):
    rows = [
        failed("f1"), failed("f1"),
        failed("f2", at=after(minutes=30)),
        payment("same_time", authorized_at=T),
        payment("c2", authorized_at=after(minutes=30)),
        payment("c1", authorized_at=after(minutes=30)),
        payment("next_day", authorized_at=after(hours=20)),
    ]
    assert recovered(spark, rows) == {"f1": "c1", "f2": "next_day"}


def test_exactly_24_hours_counts_and_a_microsecond_more_does_not(spark):
    rows = [failed("f"), payment("c", authorized_at=after(days=1))]
    assert recovered(spark, rows) == {"f": "c"}
    rows = [failed("f"), payment("c", authorized_at=after(days=1, microseconds=1))]
    assert recovered(spark, rows) == {"f": None}


def test_nulls_and_other_merchants_recover_nothing(spark):
    rows = [
        failed("no_customer", customer_id=None), failed("no_time", at=None), failed("elsewhere", merchant_id="mch_2"),
        payment("c", authorized_at=after(hours=1)), payment("d", customer_id=None, authorized_at=after(hours=1)),
    ]
    assert recovered(spark, rows) == {"no_customer": None, "no_time": None, "elsewhere": None}


def test_retention_counts_each_customer_once_a_week(spark):
    monday = dt.datetime(2025, 3, 3)
    rows = [
        payment("1", customer_id="a", authorized_at=monday),
        payment("2", customer_id="a", authorized_at=monday + dt.timedelta(days=6, hours=23)),
        payment("3", customer_id="b", authorized_at=monday + dt.timedelta(days=2)),
        payment("4", customer_id="a", authorized_at=monday + dt.timedelta(days=14)),
        payment("5", customer_id="c", authorized_at=monday + dt.timedelta(days=7)),
        payment("6", customer_id=None),
        payment("7", customer_id="b", status="FAILED"),
    ]
    got = {(r.cohort_week.day, r.weeks_later): (r.active_customers, r.cohort_size, r.retention)
           for r in customer_retention_by_week(payments(spark, rows)).collect()}
    assert got == {(3, 0): (2, 2, 1.0), (3, 2): (1, 2, 0.5), (10, 0): (1, 1, 1.0)}
