"""Refund chains walked step by step, and refunds paid from a plain queue of captures."""

from __future__ import annotations

import datetime as dt
import random
from collections import deque
from decimal import Decimal

from rows import payment, payments

from ledgerlake.operators.refunds import refund_funding, refund_roots


def refund(pid, of, **kw):
    return payment(pid, **{"is_refund": True, "refund_of_payment_id": of, "status": "REFUNDED", **kw})


def test_chains_end_at_a_payment_nowhere_or_never(spark):
    rows = [payment("p"), payment("q", is_refund=None, currency=None), payment("between", refund_of_payment_id="p")]
    rows += [refund("long0", "between")] + [refund(f"long{i}", f"long{i - 1}") for i in range(1, 40)]
    rows += [refund("nothing", None), refund("unknown", "gone"), refund("after", "nothing"), refund("of_q", "q")]
    rows += [refund("self", "self"), refund("a", "b"), refund("b", "c"), refund("c", "a"), refund("tail", "a"), refund("tail2", "tail")]
    got = {r.payment_id: r for r in refund_roots(payments(spark, rows + rows[3:6])).collect()}
    assert len(got) == 40 + 4 + 6
    assert [(got[f"long{i}"].root_payment_id, got[f"long{i}"].steps) for i in range(40)] == [("p", i + 2) for i in range(40)]
    assert {k: r.outcome for k, r in got.items() if not k.startswith("long")} == {
        **dict.fromkeys(["nothing", "unknown", "after"], "BROKEN"),
        **dict.fromkeys(["self", "a", "b", "c", "tail", "tail2"], "CYCLE"),
        "of_q": "FOUND",
    }
    assert all(r[2:] == (None,) * 4 for r in got.values() if r.outcome != "FOUND")
    assert (got["of_q"].root_amount_captured, got["of_q"].root_currency) == (Decimal("1.00"), None)


def test_no_refunds(spark):
    assert refund_roots(payments(spark, [payment("p")])).collect() == []
    assert refund_funding(payments(spark, [payment("p")])).collect() == []
    assert refund_funding(payments(spark, [])).collect() == []


def plain_queue(rows):
    """Each refund takes from the oldest capture with money left."""
    funded, accounts = {}, {}
    for r in rows:
        accounts.setdefault((r["merchant_id"], r["currency"]), []).append(r)
    for (merchant, currency), own in accounts.items():
        own.sort(key=lambda r: (r["captured_at"] is not None, r["captured_at"] or dt.datetime.min, r["payment_id"]))
        captures = deque([r["payment_id"], r["amount_captured"]] for r in own if r["status"] == "CAPTURED" and (r["amount_captured"] or 0) > 0)
        for r in own:
            left = r["amount_captured"] if r["status"] == "REFUNDED" else 0
            while left and left > 0:
                part = min(left, captures[0][1]) if captures else left
                funded[merchant, currency, r["payment_id"], captures[0][0] if captures else None] = part
                left -= part
                if captures:
                    captures[0][1] -= part
                    if not captures[0][1]:
                        captures.popleft()
    return funded


def test_refunds_take_from_captures_in_turn(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        at = rng.choice([None, *(dt.datetime(2025, 3, d) for d in range(1, 9))])
        amount = rng.choice([None, Decimal("0.00"), *(Decimal(n) for n in ("0.01", "1.00", "2.50", "99.99", "1000.00"))])
        # One merchant has most payments; the last one refunds more than it captured.
        merchant = rng.choice(["hot"] * 6 + [None, "m", "debtor"])
        refunded = rng.random() < (0.8 if merchant == "debtor" else 0.3)
        rows.append(
            payment(f"p{i:03}", merchant_id=merchant, currency=rng.choice(["INR", "INR", None]), captured_at=at, amount_captured=amount,
                    status="REFUNDED" if refunded else rng.choice(["CAPTURED", "CAPTURED", "captured"]))
        )
    found = refund_funding(payments(spark, rows + rows[:50])).collect()
    want = plain_queue(rows)
    assert len(found) == len(want) and {tuple(r[:4]): r.amount for r in found} == want
    assert any(k[3] is None for k in want)


def test_no_row_reads_all_later_rows(spark, capsys):
    """Spark reads such a frame again for every row, which takes a large merchant's square."""
    refund_funding(payments(spark, [payment("p"), refund("r", "p")])).explain()
    plan = capsys.readouterr().out
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
