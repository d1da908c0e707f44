"""The extract, its staging tables, kept rows and ad-hoc SQL, against plain lookups in Python."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from ledgerlake.plans import adhoc, etl, reports, warehouse
from ledgerlake.plans.inputs import AS_OF
from ledgerlake.schemas import LANDING_ATTRIBUTES, PAYMENTS
from ledgerlake.sources.tables import read_source

KEYS = {"customers": "customer_id", "merchants": "merchant_id", "payment_methods": "payment_method_id"}


def source_rows(spark, source, name):
    return [r.asDict() for r in read_source(spark, source, name).collect()]


def joined(spark, source, pays):
    sides = {t: {r[k]: r for r in source_rows(spark, source, t)} for t, k in KEYS.items()}
    out = Counter()
    for p in pays:
        found = {t: sides[t].get(p[k]) for t, k in KEYS.items()}
        if all(found.values()):
            out[tuple(p[c] for c in PAYMENTS.fieldNames()) + tuple(found[t][c] for t, c, _ in LANDING_ATTRIBUTES)] += 1
    return out


def test_payments_with_their_attributes(spark, odd):
    pays = source_rows(spark, odd, "payments")
    got = reports.denormalize_payments_job(spark, odd)
    assert got.columns == [*PAYMENTS.fieldNames(), *(name for _, _, name in LANDING_ATTRIBUTES)]
    rows = Counter(map(tuple, got.collect()))
    expected = joined(spark, odd, pays)
    assert rows == expected and len(rows) > 100


def test_recent_extract_and_its_staging_tables(spark, odd):
    recent = [p for p in source_rows(spark, odd, "payments") if p["authorized_at"] and p["authorized_at"] >= AS_OF - timedelta(days=7)]
    landed = etl.extract_payments_to_landing_job(spark, odd)
    rows = Counter(map(tuple, landed.collect()))
    assert rows == joined(spark, odd, recent) and rows
    staged = {
        "customers": etl.stage_customers_job(spark, odd),
        "merchants": etl.stage_merchants_job(spark, odd),
        "payment_methods": etl.stage_payment_methods_job(spark, odd),
    }
    for table, df in staged.items():
        sources = {r[KEYS[table]]: r for r in source_rows(spark, odd, table)}
        used = {r[KEYS[table]] for r in landed.select(KEYS[table]).collect()}
        got = [r.asDict() for r in df.collect()]
        assert sorted(r[KEYS[table]] for r in got) == sorted(used)
        assert all(r[c] == sources[r[KEYS[table]]][c] for r in got for c in r)
    payments = {tuple(r) for r in etl.stage_landing_extract_job(spark, odd).collect()}
    assert payments == {r[: len(PAYMENTS.fieldNames())] for r in rows}


def test_every_row_is_kept_or_quarantined(spark, odd, tmp_path):
    broken = {tuple(r) for r in etl.constraint_check_job(spark, odd, str(tmp_path)).collect()}
    for table in etl.QUALITY_TABLES:
        read = lambda kind, name=table: spark.read.parquet(f"{tmp_path}/{kind}/{name}")
        source = read_source(spark, odd, table)
        kept, rejected = read("passed").select(*source.columns), read("quarantine").select(*source.columns)
        assert Counter(map(tuple, source.collect())) == Counter(map(tuple, kept.unionAll(rejected).collect()))
        key = source.columns[0]
        limit, column = (3, "currency") if table == "payments" else (2, "country_code")
        long = {r[key] for r in source_rows(spark, odd, table) if r[column] is not None and len(r[column]) > limit}
        assert {i for t, i, _ in broken if t == table} == long == {r[key] for r in rejected.collect()}
        assert not long & {r[key] for r in kept.collect()}


def test_adhoc_sql_counts_every_payment_of_a_loaded_star(spark, odd, tmp_path):
    tables = warehouse.load_star_schema(spark, odd, str(tmp_path / "star"), "adhoc_test")
    fact = spark.read.parquet(tables["fact_payment"])
    got = adhoc.adhoc_star_sql_job(spark, odd, warehouse_dir=str(tmp_path / "star"))
    assert got.columns == ["segment", "method_name", "weekend", "ending", "payments"]
    segments = {r.customer_key: r.segment for r in spark.read.parquet(tables["dim_customer"]).collect()}
    methods = {r.payment_method_key: r.method_name for r in spark.read.parquet(tables["dim_payment_method"]).collect()}
    ends = {"CAPTURED": "paid", "REFUNDED": "paid", "FAILED": "failed"}
    expected = Counter(
        (
            segments.get(r.customer_key),
            methods.get(r.payment_method_key),
            r.authorized_at.weekday() >= 5 if r.authorized_at else None,
            ends.get(r.status, "open"),
        )
        for r in fact.collect()
    )
    assert {tuple(r)[:4]: r.payments for r in got.collect()} == expected
    fresh = adhoc.adhoc_star_sql_job(spark, odd)
    assert sorted(fresh.collect(), key=repr) == sorted(got.collect(), key=repr)


def test_load_figures_are_taken_by_the_writes_themselves(spark, odd, tmp_path, monkeypatch):
    plans = []

    def remember(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        df.write.mode("overwrite").parquet(path)

    monkeypatch.setattr(etl, "landing_write", remember)
    monkeypatch.setattr(etl, "staging_replace", remember)
    figures = {r.stage: r for r in etl.load_metrics_job(spark, odd, str(tmp_path)).collect()}
    # Nothing above the observed rows starts another stage, whose repeat would count rows twice.
    assert len(plans) == 3
    assert all("Exchange" not in plan.split("CollectMetrics")[0] for plan in plans)
    assert figures["source"].row_count == len(source_rows(spark, odd, "payments"))
    assert figures["landed"].row_count == spark.read.parquet(f"{tmp_path}/landing").count()
