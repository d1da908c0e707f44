"""Payload text counts as JSON only when it is exactly one value."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.functions.payload import parse_payload

VALID = ['{"a":1}', ' {"a":[1,{"b":null}]}\n', "1", '"x"', "null", "[]", '"],["']
INVALID = ['{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},', '{"a":1}]', '{"a":1}}', "1,2", "1],[2", '1},{"v":2', "", " ", '{"status":', '{"a":1,"a":2}', None]


def test_one_value_and_nothing_else(spark):
    texts = spark.createDataFrame([(t,) for t in VALID + INVALID], "t string")
    parsed = {r.t for r in texts.where(parse_payload(F.col("t")).isNotNull()).collect()}
    assert parsed == set(VALID)
