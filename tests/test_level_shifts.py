"""Level shifts against a plain walk over each merchant's days; drill-down levels keep real NULLs apart."""

from __future__ import annotations

import datetime as dt
import random

from rows import payment, payments

from ledgerlake.operators.aggregates import metrics_by_any_level
from ledgerlake.operators.shifts import merchant_level_shifts

FIRST = dt.date(2025, 3, 1)


def plain_walk(counts):
    shifts, start, up, down = [], 0, 0.0, 0.0
    for i, x in enumerate(counts):
        if i < start + 7:
            continue
        m = sum(counts[start : start + 7]) / 7
        s = max(1.0, m**0.5)
        up, down = max(0.0, up + x - m - s / 2), max(0.0, down + m - x - s / 2)
        if max(up, down) > 5 * s + 1e-6:
            shifts.append((FIRST + dt.timedelta(days=i), "UP" if up > down else "DOWN", round(m, 9)))
            start, up, down = i + 1, 0.0, 0.0
    return shifts


def test_same_as_a_plain_walk(spark):
    rng = random.Random(1)
    days = {
        "steady": [4] * 30,
        "fails": [12] * 14 + [0] * 16,
        "grows": [1] * 10 + [9] * 10 + [30] * 10,
        "late": [0] * 29 + [6],
        **{f"noisy{i}": [rng.randrange(rng.choice([3, 12])) for _ in range(30)] for i in range(12)},
    }
    at = lambda i: dt.datetime.combine(FIRST, dt.time(23, 59)) + dt.timedelta(days=i)
    rows = [payment(f"{m}-{i}-{k}", merchant_id=m, authorized_at=at(i)) for m, xs in days.items() for i, x in enumerate(xs) for k in range(x)]
    rows += [payment("x", merchant_id=None), payment("y", authorized_at=None), *(payment(f"z{i}", authorized_at=at(-1)) for i in range(50))]
    found = merchant_level_shifts(payments(spark, rows), FIRST, dt.date(2025, 3, 30)).collect()
    want = {(m, *shift) for m, xs in days.items() for shift in plain_walk(xs)}
    assert {(r.merchant_id, r.shift_date, r.direction, round(r.old_level, 9)) for r in found} == want
    assert {("fails", "DOWN"), ("grows", "UP"), ("late", "UP")} <= {(w[0], w[2]) for w in want}
    assert len(found) == len(want)


def test_levels_tell_missing_values_from_subtotals(spark):
    rows = [payment("a", currency=None), payment("b", status="FAILED"), payment("c", customer_id=None, merchant_id="unknown")]
    side = lambda key, value, rows: spark.createDataFrame(rows, f"{key} string, {value} string")
    found = metrics_by_any_level(
        payments(spark, rows),
        side("customer_id", "country_code", [("cus_1", "IN")]),
        side("merchant_id", "category", [("mch_1", None)]),
        side("payment_method_id", "method_name", [("pm_card", "CARD")]),
    ).collect()
    at = lambda level: sorted((r[1:] for r in found if r.level == level), key=repr)
    assert len({r.level for r in found}) == 16
    (total,) = at("")
    assert total[:6] == (None, None, None, None, 3, 2) and total[7] == 1
    assert [r[3:6] for r in at("currency")] == [("INR", 2, 1), (None, 1, 1)]
    assert [r[4] for r in at("category")] == [3]
