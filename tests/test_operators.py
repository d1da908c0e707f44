"""Edge cases of the operators on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from rows import frame, payment, payments

from ledgerlake.functions.dates import time_offset, truncate_day
from ledgerlake.functions.money import format_money
from ledgerlake.functions.payload import parse_payload, payload_decimal, payload_text
from ledgerlake.operators import aggregates, joins, quality, staging, windows
from ledgerlake.operators.calendar import date_dimension
from ledgerlake.operators.filters import lookback_filter, status_filter
from ledgerlake.schemas import CUSTOMERS, MERCHANTS, PAYMENT_METHODS

D = Decimal


def test_status_filter_keeps_exact_text_only(spark):
    df = payments(spark, [
        payment("p1"), payment("p2", status="captured"), payment("p3", status="CAPTURED "),
        payment("p4", status=None),
    ])
    assert [r.payment_id for r in status_filter(df).collect()] == ["p1"]


def test_lookback_bounds(spark):
    as_of = dt.datetime(2025, 3, 31)
    df = payments(spark, [
        payment("edge", authorized_at=dt.datetime(2025, 3, 24)),
        payment("early", authorized_at=dt.datetime(2025, 3, 23, 23, 59, 59, 999999)),
        payment("future", authorized_at=dt.datetime(2025, 4, 2)),
        payment("none", authorized_at=None),
    ])
    kept = {r.payment_id for r in lookback_filter(df, as_of, 7).collect()}
    assert kept == {"edge", "future"}


def test_daily_metrics_counts_null_amounts(spark):
    df = payments(spark, [
        payment("a1", amount_captured=D("10.00")),
        payment("a2", amount_captured=None, fees_amount=None),
        payment("b1", merchant_id="mch_2", amount_captured=None, fees_amount=None),
        payment("n1", merchant_id=None, currency=None, authorized_at=None),
    ])
    got = {(r.merchant_id, r.currency): (r.txn_count, r.amount_captured)
           for r in aggregates.daily_merchant_metrics(df).collect()}
    assert got[("mch_1", "INR")] == (2, D("10.00"))
    assert got[("mch_2", "INR")] == (1, None)
    assert got[(None, None)] == (1, D("1.00"))


def test_kpi_summary_and_empty_input(spark):
    df = payments(spark, [
        payment("a", amount_captured=D("10")), payment("b", amount_captured=D("20")),
        payment("c", amount_captured=None),
    ])
    r = aggregates.kpi_summary(df).first()
    assert (r.total_transactions, r.total_revenue, r.avg_transaction) == (3, D("30.00"), D("15.000000"))
    e = aggregates.kpi_summary(df.limit(0)).first()
    assert (e.total_transactions, e.total_revenue, e.avg_transaction) == (0, D("0.00"), None)


def test_revenue_drops_null_keys_and_sums_null_to_zero(spark):
    df = payments(spark, [
        payment("a", merchant_id=None, authorized_at=None),
        payment("b", merchant_id="mch_9", amount_captured=None),
    ])
    assert [(r.merchant_id, r.revenue) for r in aggregates.merchant_revenue(df).collect()] == [("mch_9", D("0.00"))]
    assert [r.revenue for r in aggregates.daily_revenue(df).collect()] == [D("0.00")]


def test_rolling_rows_versus_calendar(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 8)] + [dt.date(2024, 1, 20)]
    daily = spark.createDataFrame(
        [(d, "m", D("1.00")) for d in days] + [(None, "m", D("5.00"))],
        "payment_date date, merchant_id string, amount_captured decimal(28,2)",
    )
    by_rows = {r.payment_date: r.rolling_7d_amount for r in windows.rolling_amount(daily, 7).collect()}
    by_days = {r.payment_date: r.rolling_7d_amount
               for r in windows.rolling_amount(daily, 7, calendar=True).collect()}
    assert by_rows[dt.date(2024, 1, 20)] == D("7.00")
    assert by_days[dt.date(2024, 1, 20)] == D("1.00")
    assert by_rows[None] == D("11.00")
    assert by_days[None] == D("5.00")


def test_rank_ties_leave_gaps_and_nulls_last(spark):
    daily = spark.createDataFrame(
        [(dt.date(2024, 1, 1), m, a) for m, a in
         [("a", D("50")), ("b", D("50")), ("c", D("20")), ("d", None)]],
        "payment_date date, merchant_id string, amount_captured decimal(28,2)",
    )
    got = {r.merchant_id: r.merchant_rank_by_day for r in windows.merchant_rank_by_day(daily).collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4}


def test_denormalize_drops_unknown_and_null_ids(spark):
    pays = payments(spark, [
        payment("ok"), payment("unknown_merchant", merchant_id="mch_x"),
        payment("null_customer", customer_id=None), payment("dup"), payment("dup"),
    ])
    customers = frame(spark, CUSTOMERS, [{"customer_id": "cus_1", "email": None}])
    merchants = frame(spark, MERCHANTS, [{"merchant_id": "mch_1", "category": "food"}])
    methods = frame(spark, PAYMENT_METHODS, [{"payment_method_id": "pm_card", "method_name": "CARD"}])
    out = joins.denormalize_payments(pays, customers, merchants, methods)
    assert sorted(r.payment_id for r in out.collect()) == ["dup", "dup", "ok"]
    assert len(out.columns) == 25
    assert out.first().merchant_category == "food"


def test_orphan_keys_counts_distinct_payments(spark):
    pays = payments(spark, [payment("a", merchant_id="mch_x"), payment("b", merchant_id="mch_x"),
                            payment("b", merchant_id="mch_x"), payment("c", merchant_id=None)])
    customers = frame(spark, CUSTOMERS, [{"customer_id": "cus_1"}])
    merchants = frame(spark, MERCHANTS, [{"merchant_id": "mch_1"}])
    methods = frame(spark, PAYMENT_METHODS, [{"payment_method_id": "pm_card", "method_name": "CARD"}])
    got = [tuple(r) for r in joins.orphan_keys(pays, customers, merchants, methods).collect()]
    assert got == [("merchant_id", "mch_x", 2)]


def test_refund_link_found_and_missing(spark):
    pays = payments(spark, [
        payment("orig", status="CAPTURED", amount_captured=D("5.00")),
        payment("orig", status="CAPTURED", amount_captured=D("5.00")),
        payment("r1", status="REFUNDED", is_refund=True, refund_of_payment_id="orig"),
        payment("r1", status="REFUNDED", is_refund=True, refund_of_payment_id="orig"),
        payment("r2", status="REFUNDED", is_refund=True, refund_of_payment_id="gone"),
        payment("r3", status="REFUNDED", is_refund=None, refund_of_payment_id="orig"),
    ])
    rows = joins.refund_link(pays).collect()
    got = {r.payment_id: (r.original_found, r.original_amount_captured) for r in rows}
    assert got == {"r1": (True, D("5.00")), "r2": (False, None)}
    assert len(rows) == 2


def test_first_row_per_id_takes_the_earliest_row_whole(spark):
    landing = spark.createDataFrame(
        [("cus_1", dt.datetime(2025, 3, 25), "p2", None, "IN"),
         ("cus_1", dt.datetime(2025, 3, 26), "p1", "x@y.com", "US")],
        "customer_id string, authorized_at timestamp_ntz, payment_id string, email string, "
        "customer_country_code string",
    )
    row = staging.first_row_per_id(
        landing, "customer_id", {"email": "email", "customer_country_code": "country_code"}
    ).first()
    assert (row.email, row.country_code) == (None, "IN")


def test_constraint_split_reasons(spark):
    pays = payments(spark, [payment(None), payment("p2", currency="USDT"), payment("p3", currency=None)])
    passed, rejected = quality.constraint_split(pays, quality.SOURCE_RULES["payments"][1])
    assert [r.payment_id for r in passed.collect()] == ["p3"]
    reasons = {r.payment_id: r.reasons for r in rejected.collect()}
    assert reasons == {None: ["payment_id is NULL"], "p2": ["currency too long"]}


def test_payload_parsing_and_amounts(spark):
    # Made-up gateway payloads, some deliberately broken.
    texts = [
        '{"status":', '{"a":1,"a":2}', '{"amount":1.005}', '{"amount":"2.50"}',
        '{"amount":"x"}', '{"amount":null}', '{"amount":true}', '{"card":{"bin":"4111"}}',
        '{"card":null}', "null",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "payload string").select(
        "payload", parse_payload("payload").alias("v")
    )
    got = {r.payload: r for r in df.select(
        "payload",
        F.col("v").isNull().alias("bad"),
        payload_decimal("v", "$.amount").alias("amount"),
        payload_text("v", "$.card.bin").alias("bin"),
    ).collect()}
    assert got['{"status":'].bad and got['{"a":1,"a":2}'].bad
    assert not got["null"].bad
    assert got['{"amount":1.005}'].amount == D("1.01")
    assert got['{"amount":"2.50"}'].amount == D("2.50")
    assert got['{"amount":"x"}'].amount is None
    assert got['{"amount":null}'].amount is None
    assert got['{"amount":true}'].amount is None
    assert got['{"card":{"bin":"4111"}}'].bin == "4111"
    assert got['{"card":null}'].bin is None


def test_format_money(spark):
    df = spark.createDataFrame(
        [(D("1234567.500000"),), (D("0"),), (None,), (D("0.125000"),), (D("0.135000"),)],
        "v decimal(22,6)",
    )
    assert [r[0] for r in df.select(format_money("v")).collect()] == [
        "₹ 1,234,567.50", "₹ 0.00", None, "₹ 0.12", "₹ 0.14",
    ]


def test_truncate_day_stays_zoneless(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 1, 23, 59, 59),)], "t timestamp_ntz")
    r = df.select(truncate_day("t").alias("d")).first()
    assert r.d == dt.datetime(2025, 3, 1)
    assert dict(df.select(truncate_day("t").alias("d")).dtypes)["d"] == "timestamp_ntz"


def test_date_dimension_iso_parts(spark):
    rows = {r.date_actual: r for r in
            date_dimension(spark, dt.date(2024, 1, 7), dt.date(2024, 12, 30)).collect()}
    assert len(rows) == 359
    assert rows[dt.date(2024, 1, 7)].day_of_week == 7
    last = rows[dt.date(2024, 12, 30)]
    assert (last.year, last.week_of_year, last.day_of_week, last.date_key) == (2024, 1, 1, 20241230)


def test_time_offset_moves_back_and_forth(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 31),)], "t timestamp_ntz")
    r = df.select(time_offset("t", "DAY", -7).alias("a"), time_offset("t", "MINUTE", 5).alias("b")).first()
    assert (r.a, r.b) == (dt.datetime(2025, 3, 24), dt.datetime(2025, 3, 31, 0, 5))


def test_dashboard_aggregates_by_currency(spark):
    df = payments(spark, [
        payment("a", currency="INR", amount_captured=D("1.00")),
        payment("b", currency="USD", amount_captured=D("2.00")),
        payment("c", currency="USD", amount_captured=None),
    ])
    kpi = {r.currency: (r.total_transactions, r.total_revenue) for r in aggregates.kpi_summary(df, by_currency=True).collect()}
    assert kpi == {"INR": (1, D("1.00")), "USD": (2, D("2.00"))}
    assert [tuple(r) for r in aggregates.merchant_revenue(df, by_currency=True).collect()] == [
        ("mch_1", "INR", D("1.00")), ("mch_1", "USD", D("2.00")),
    ]
    assert [r.currency for r in aggregates.daily_revenue(df, by_currency=True).collect()] == ["INR", "USD"]
