"""The command line runs a named job over a source folder."""

from __future__ import annotations

from ledgerlake import cli


def test_every_job_is_listed():
    names = cli.jobs()
    assert "daily_merchant_metrics" in names and "incremental_star_load" in names
    assert len(names) >= 55


def test_runs_a_job_and_writes_its_result(spark, sf_0_001, tmp_path):
    out = str(tmp_path / "leaderboard")
    assert cli.main(["merchant_leaderboard", sf_0_001, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == [
        "payment_date", "merchant_id", "amount_captured", "rolling_7d_amount", "merchant_rank_by_day"
    ]
    assert 0 < written.count() <= 200
