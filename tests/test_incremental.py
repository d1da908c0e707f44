"""Incremental star loads: overlapping extracts never double count, reruns change nothing."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerlake.plans import incremental
from ledgerlake.plans.etl import extract
from ledgerlake.plans.inputs import AS_OF
from ledgerlake.sources.tables import read_source


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def snapshot(spark, root):
    tables = {name: rows_of(df) for name, df in incremental.read_warehouse(spark, root).items()}
    return tables, incremental.recorded_loads(spark, root)[-1].largest_keys


def test_two_overlapping_loads_and_a_rerun(spark, odd, tmp_path):
    root = str(tmp_path / "dwh")
    first = extract(spark, odd, incremental.FIRST_EXTRACT_AT, bounded=True)
    second = extract(spark, odd, AS_OF, days=incremental.SECOND_EXTRACT_DAYS)

    incremental.incremental_load(spark, root, first, incremental.FIRST_EXTRACT_AT, incremental.FIRST_EXTRACT_AT)
    after_first = incremental.read_warehouse(spark, root)["fact_payment"].select(
        "payment_id", "payment_key", "created_at"
    ).collect()
    incremental.incremental_load(spark, root, second, AS_OF, AS_OF)
    fact = incremental.read_warehouse(spark, root)["fact_payment"]

    # One row per payment, keys unique, first-load keys and creation times kept.
    assert fact.count() == fact.select("payment_id").distinct().count()
    assert fact.select("payment_key").distinct().count() == fact.count()
    kept = {r.payment_id: (r.payment_key, r.created_at) for r in after_first}
    now = {r.payment_id: (r.payment_key, r.created_at) for r in fact.collect()}
    assert all(now[p] == v for p, v in kept.items())

    # Every landed payment of both extracts is in the fact exactly once.
    landed = (
        first.unionByName(second)
        .where(F.col("currency").isNull() | (F.length("currency") <= 3))
        .select("payment_id").distinct()
    )
    assert rows_of(landed) == rows_of(fact.select("payment_id"))

    # Only payments of customers or merchants quarantined for a too long country code lack keys.
    customers = read_source(spark, odd, "customers")
    merchants = read_source(spark, odd, "merchants")
    bad_customers = customers.where(F.length("country_code") > 2).select("customer_id")
    bad_merchants = merchants.where(F.length("country_code") > 2).select("merchant_id")
    ids = read_source(spark, odd, "payments").select("payment_id", "customer_id", "merchant_id").distinct()
    no_customer = fact.where(F.col("customer_key").isNull()).join(ids, "payment_id")
    assert no_customer.join(bad_customers, "customer_id", "left_anti").count() == 0
    no_merchant = fact.where(F.col("merchant_key").isNull()).join(ids, "payment_id")
    assert no_merchant.join(bad_merchants, "merchant_id", "left_anti").count() == 0

    # Loading the second extract again changes no table.
    before = snapshot(spark, root)
    incremental.incremental_load(spark, root, second, AS_OF, AS_OF)
    assert snapshot(spark, root) == before


def test_a_load_touches_only_its_days(spark, odd, tmp_path):
    root = str(tmp_path / "dwh")
    first = extract(spark, odd, incremental.FIRST_EXTRACT_AT, bounded=True)
    incremental.incremental_load(spark, root, first, incremental.FIRST_EXTRACT_AT, incremental.FIRST_EXTRACT_AT)
    fact = incremental.read_warehouse(spark, root)["fact_payment"]
    one_day = fact.select("date_key").distinct().orderBy("date_key").first()[0]
    untouched = rows_of(fact.where(F.col("date_key") != one_day))
    # A later extract holding that one day only.
    day_rows = first.where(F.date_format("authorized_at", "yyyyMMdd").cast("int") == one_day)
    incremental.incremental_load(spark, root, day_rows, AS_OF, AS_OF)
    again = incremental.read_warehouse(spark, root)["fact_payment"]
    assert rows_of(again.where(F.col("date_key") != one_day)) == untouched


def test_a_load_that_stops_part_way_changes_nothing(spark, odd, tmp_path, monkeypatch):
    root = str(tmp_path / "dwh")
    first = extract(spark, odd, incremental.FIRST_EXTRACT_AT, bounded=True)
    second = extract(spark, odd, AS_OF, days=incremental.SECOND_EXTRACT_DAYS)
    incremental.incremental_load(spark, root, first, incremental.FIRST_EXTRACT_AT, incremental.FIRST_EXTRACT_AT)
    before = snapshot(spark, root)

    def stop(*_, **__):
        raise RuntimeError("stopped")

    for step in ("write_concurrently", "publish", "resolve_fact_keys"):
        with monkeypatch.context() as patched:
            patched.setattr(incremental, step, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                incremental.incremental_load(spark, root, second, AS_OF, AS_OF)
        assert snapshot(spark, root) == before

    incremental.incremental_load(spark, root, second, AS_OF, AS_OF)
    tables = incremental.read_warehouse(spark, root)
    for name, key in {**incremental.KEYED, "fact_payment": "payment_key"}.items():
        keys = [r[0] for r in tables[name].select(key).collect()]
        assert len(set(keys)) == len(keys)
    kept = {r[0] for r in tables["dim_customer"].select("customer_key").collect()}
    assert {r[0] for r in before[0]["dim_customer"]} <= kept


def test_a_lost_table_is_an_error(spark, odd, tmp_path):
    root = tmp_path / "dwh"
    first = extract(spark, odd, incremental.FIRST_EXTRACT_AT, bounded=True)
    incremental.incremental_load(spark, str(root), first, incremental.FIRST_EXTRACT_AT, incremental.FIRST_EXTRACT_AT)
    (root / "dim_customer").rename(root / "elsewhere")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        incremental.incremental_load(spark, str(root), first, AS_OF, AS_OF)
