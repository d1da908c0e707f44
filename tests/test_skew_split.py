"""Adaptive execution splits the partition of a hot customer, merchant or repeated payment."""

from __future__ import annotations

import pytest
from rows import payment, payments

from ledgerlake.operators import joins
from ledgerlake.operators.history import initial_versions
from ledgerlake.sources.sinks import stored

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
}


@pytest.fixture
def small_thresholds(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture
def hot(spark):
    """Made-up payments of which one customer and merchant hold most."""
    others = [payment(f"p{i}", customer_id=f"c{i}", merchant_id=f"m{i}") for i in range(300)]
    made = payments(spark, [payment(f"hot{i}") for i in range(20_000)] + others)
    return stored(made.repartition(8), "hot-payments")


def splits(df):
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_hot_customer_and_merchant(spark, small_thresholds, hot):
    customers = hot.select("customer_id").distinct().selectExpr("customer_id", *(f"'x' as {c}" for c in ("full_name", "email", "phone", "country_code", "segment")))
    versions = stored(initial_versions(customers), "versions")
    assert splits(joins.customer_as_of(hot, versions))
    merchants = stored(hot.select("merchant_id").distinct().selectExpr("merchant_id", "hash(merchant_id) as merchant_key"), "merchants")
    assert splits(joins.resolve_fact_keys(hot, {"merchant_id": ("merchant_key", "dim_merchant", merchants)}))


def test_payment_delivered_many_times(spark, small_thresholds, hot):
    copies = hot.selectExpr("if(payment_id like 'hot%', 'hot', payment_id) as payment_id", "uuid() as status")
    copies = stored(copies, "copies")
    wanted = stored(hot.selectExpr("concat('p', monotonically_increasing_id() % 300) as payment_id").union(spark.createDataFrame([("hot",)], "payment_id string")), "wanted")
    assert splits(joins.referenced(copies, wanted, ["status"]))
