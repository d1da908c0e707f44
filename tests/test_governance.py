"""Role policies on customer rows: email and phone masking, country row filter."""

from __future__ import annotations

from pyspark.sql import functions as F
from rows import frame

from ledgerlake.functions.masking import masked_email
from ledgerlake.operators.governance import country_row_filter, governed_customers, governed_gateway_events, mask_pii
from ledgerlake.schemas import CUSTOMERS, GATEWAY_EVENTS

# Made-up contact details for the test.
EMAILS = ["alice@x.com", "a@x.com", "no-at-sign", "ab@c@d.com", None, " Bo@X.COM", "x@@"]


def customers(spark):
    return frame(spark, CUSTOMERS, [
        {"customer_id": f"c{i}", "email": e, "phone": p, "country_code": cc}
        for i, (e, p, cc) in enumerate(zip(
            EMAILS,
            ["+1 555 0100", "12", None, "(029) 28973050", "9", "", "1234"],
            ["US", "us", None, "IN", "US", "US", "USA"],
        ))
    ])


def test_email_mask_for_read_only_role(spark):
    got = [r.email for r in mask_pii(customers(spark), "PAYMENTS_READONLY", phones=()).orderBy("customer_id").collect()]
    assert got == ["a***@x.com", "a@x.com", "no-at-sign", "a***@d.com", None, " ***@X.COM", "x@@"]


def test_phone_mask_keeps_last_four(spark):
    got = [r.phone for r in mask_pii(customers(spark), "PUBLIC").orderBy("customer_id").collect()]
    assert got == ["***0100", "***12", None, "***3050", "***9", "***", "***1234"]


def test_privileged_roles_see_values(spark):
    for role in ("ACCOUNTADMIN", "SECURITYADMIN", "PAYMENTS_ANALYST"):
        got = [r.email for r in mask_pii(customers(spark), role).orderBy("customer_id").collect()]
        assert got == EMAILS


def test_country_rows_per_role(spark):
    df = customers(spark)
    assert country_row_filter(df, "ACCOUNTADMIN").count() == 7
    assert country_row_filter(df, "PAYMENTS_ANALYST").count() == 7
    assert sorted(r.customer_id for r in country_row_filter(df, "PAYMENTS_READONLY").collect()) == ["c0", "c4", "c5"]
    assert country_row_filter(df, "SECURITYADMIN").count() == 0
    assert country_row_filter(df, "payments_readonly").count() == 0


def test_governed_view_combines_both(spark):
    got = {r.customer_id: r.email for r in governed_customers(customers(spark)).collect()}
    assert got == {"c0": "a***@x.com", "c4": None, "c5": " ***@X.COM"}
    analyst = governed_customers(customers(spark), "PAYMENTS_ANALYST")
    assert analyst.count() == 7
    assert {r.email for r in analyst.collect()} == set(EMAILS)


def test_strict_email_mask_hides_unmatched_values(spark):
    df = customers(spark).select("customer_id", masked_email("email", strict=True).alias("m"))
    got = [r.m for r in df.orderBy("customer_id").collect()]
    assert got == ["a***@x.com", "***", "***", "a***@d.com", None, " ***@X.COM", "***"]


def test_card_data_is_masked_inside_payloads(spark):
    # Made-up callbacks.
    texts = {
        "object": '{"a":1.5,"card":{"bin":"4111","more":{"x":1},"none":null},"z":[1,null]}',
        "null": '{"card":null}', "text": '{"card":"4111"}', "other case": '{"Card":{"bin":"1"}}', "list": "[1]", "bad": '{"card":',
    }
    raw = spark.createDataFrame([(k, None, "gw", v) for k, v in texts.items()], GATEWAY_EVENTS)

    def payloads(df):
        return {r.event_id: r.p for r in df.select("event_id", F.to_json("payload").alias("p")).collect()}

    masked = payloads(governed_gateway_events(raw))
    assert masked == {
        "object": '{"a":1.5,"card":{"bin":"***","more":"***","none":null},"z":[1,null]}',
        "null": '{"card":null}', "text": '{"card":"***"}', "other case": '{"Card":{"bin":"1"}}', "list": "[1]", "bad": None,
    }
    open_ = payloads(governed_gateway_events(raw, "PAYMENTS_ANALYST"))
    assert open_ == {k: v for k, v in texts.items() if k != "bad"} | {"bad": None}
    again = raw.select("event_id", "received_at", "gateway_name").join(
        spark.createDataFrame(list(masked.items()), "event_id string, payload string"), "event_id"
    )
    assert payloads(governed_gateway_events(again)) == masked
