"""Building small DataFrames of hand-written rows in the source tables' schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.schemas import PAYMENTS


def frame(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Rows given as dicts; missing columns are NULL."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def payment(pid: str, **kw) -> dict:
    """A made-up captured payment on 2025-03-10 unless overridden."""
    base = {
        "payment_id": pid,
        "customer_id": "cus_1",
        "merchant_id": "mch_1",
        "payment_method_id": "pm_card",
        "authorized_at": dt.datetime(2025, 3, 10, 12, 0, 0),
        "currency": "INR",
        "amount_authorized": Decimal("1.00"),
        "amount_captured": Decimal("1.00"),
        "fees_amount": Decimal("0.02"),
        "status": "CAPTURED",
        "is_refund": False,
    }
    base.update(kw)
    return base


def payments(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, PAYMENTS, rows)
