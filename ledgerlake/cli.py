"""Command line: run one job over a source folder, for ``spark-submit`` or ``python -m``.

    python -m ledgerlake daily_merchant_metrics s3://bucket/sources --output s3://bucket/out/dm
    python -m ledgerlake merchant_leaderboard /data/sources --show 20

Without ``--output`` the first rows are printed; with it the result is written as Parquet,
replacing what was there.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import (
    adhoc,
    etl,
    gateway,
    governance,
    history,
    incremental,
    metrics,
    reports,
    warehouse,
)
from ledgerlake.session import recommended_conf

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job that takes a Spark session and a source folder, by name."""
    found: dict[str, Job] = {}
    for module in (metrics, reports, etl, warehouse, incremental, history, gateway, governance, adhoc):
        for name in dir(module):
            if name.endswith("_job"):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def session(app_name: str) -> SparkSession:
    """The caller's session if one is running, else one with the recommended settings."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: Sequence[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="ledgerlake", description="Run one payment analytics job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("source_dir", help="folder holding the source tables as <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = session(f"ledgerlake-{args.job}")
    result = registry[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0
