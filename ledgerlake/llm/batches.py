"""Arrow batches of texts small enough for Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_ROWS = 500


def map_texts(
    documents: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: object
) -> DataFrame:
    """``mapInArrow`` with at most 500 rows per batch for the whole session.

    Spark's default of 10,000 rows suits numbers; that many texts, with the copies made while
    working on them, would fill a worker's memory.
    """
    conf = documents.sparkSession.conf
    rows = int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    if rows <= 0 or rows > BATCH_ROWS:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return documents.mapInArrow(work, schema)
