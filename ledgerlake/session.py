"""Session helpers: the shared work folder and the settings jobs expect.

Jobs that write intermediate or output tables put them under the folder the cluster names in
``spark.checkpoint.dir``, which on a cluster is shared storage every executor can reach. A
machine-local temporary folder would vanish with the executor that wrote it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for this application's written tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder. When neither is
    set, a session in local mode uses a folder under its SQL warehouse; on a cluster that could
    be one machine's disk, so an error asks for the setting instead.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_ledgerlake_work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, never used folder path under the work root, named after what it will hold."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"


def allow_skew_split(spark: SparkSession) -> None:
    """Lets adaptive execution split a hot partition of a join even where that costs a shuffle.

    Without the setting Spark leaves such a partition whole when a later step could have reused
    the join's partitioning.
    """
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are written for: UTC, adaptive execution with skew splitting."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }


def side_by_side(tasks: dict[str, Callable[[], object]], max_parallel: int = 8) -> dict[str, object]:
    """Runs independent pieces of Spark work (each one or more jobs) from a few threads.

    Spark schedules their jobs together on the same executors, so small jobs stop waiting on
    each other's planning and commits. Results come back by name; a failure is raised once
    all pieces have ended.
    """
    results: dict[str, object] = {}
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        for name, future in futures.items():
            results[name] = future.result()
    return results
