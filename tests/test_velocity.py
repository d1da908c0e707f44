"""Payment velocity against a plain scan of each customer's earlier payments."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from rows import payment, payments

from ledgerlake.operators.velocity import payment_velocity

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


@pytest.fixture
def many_partitions(spark):
    """Keeps small shuffles in several partitions, as large ones are."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def plain_scan(rows):
    found = set()
    for r in rows:
        at = r["authorized_at"]
        past = [h for h in rows if None not in (at, r["customer_id"], h["authorized_at"])
                and h["customer_id"] == r["customer_id"] and h["authorized_at"] < at]
        day = [h for h in past if at - h["authorized_at"] <= DAY]
        found.add((
            r["payment_id"],
            sum(at - h["authorized_at"] <= HOUR for h in past),
            len(day),
            sum(h["status"] == "FAILED" for h in day),
            len({h["merchant_id"] for h in day} - {None}),
            max((h["authorized_at"] for h in past), default=None),
            None if None in (at, r["customer_id"], r["merchant_id"]) else r["merchant_id"] not in {h["merchant_id"] for h in past},
        ))
    return found


def test_equals_plain_scan(spark, many_partitions):
    rng = random.Random(3)
    start = dt.datetime(2025, 3, 29, 12)
    rows = [
        payment(
            f"p{i:03}",
            customer_id=rng.choice(["hot"] * 6 + ["a", "b", None]),
            merchant_id=rng.choice(["m1", "m1", "m2", "m3", None]),
            # Half hours give many ties and distances of exactly an hour or a day.
            authorized_at=rng.choice([None, *[start + rng.randrange(150) * HOUR / 2] * 9]),
            status=rng.choice(["CAPTURED", "FAILED", "failed", None]),
        )
        for i in range(500)
    ]
    found = payment_velocity(payments(spark, rows + rows[:60])).collect()
    assert len(found) == len(rows) and set(map(tuple, found)) == plain_scan(rows)


def test_no_payments(spark):
    assert payment_velocity(payments(spark, [])).collect() == []
