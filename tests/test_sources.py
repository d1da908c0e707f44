"""Round trips through the text formats and the gateway load."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F
from rows import payment, payments

from ledgerlake.plans import gateway
from ledgerlake.schemas import PAYMENTS
from ledgerlake.sources.files import csv_scan, csv_write
from ledgerlake.sources.tables import read_source


def test_csv_round_trip_keeps_awkward_values(spark, tmp_path):
    # Made-up failure reasons with the characters CSV has to quote.
    df = payments(spark, [
        payment("p1", failure_reason='said "no", then left'),
        payment("p2", failure_reason="line one\nline two"),
        payment("p3", failure_reason="  padded  ", currency=""),
        payment("p4", failure_reason=None, authorized_at=dt.datetime(2025, 3, 1, 0, 0, 0, 1)),
        payment("p5", amount_captured=Decimal("9999999999.99"), is_refund=None),
    ])
    path = str(tmp_path / "csv")
    csv_write(df, path)
    back = csv_scan(spark, path, PAYMENTS, multiline=True)
    assert back.schema == PAYMENTS
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def _dup_key_check(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def test_gateway_ingest_round_trip(spark, odd):
    raw = {r.event_id: r.payload for r in read_source(spark, odd, "gateway_events").collect()}
    loaded = gateway.gateway_ingest_job(spark, odd)
    rows = loaded.select(
        "event_id", F.to_json("payload").alias("json"), "payload_text"
    ).collect()
    assert len(rows) == read_source(spark, odd, "gateway_events").count()
    for r in rows:
        assert (r.json is None) != (r.payload_text is None)
        text = raw[r.event_id]
        try:
            expected = json.loads(text, object_pairs_hook=_dup_key_check, parse_float=Decimal)
        except ValueError:
            expected = None
        if expected is None:
            assert r.payload_text == text
        else:
            assert json.loads(r.json, parse_float=Decimal) == expected
