"""Event-time window metrics over a payment event stream.

Captured events are counted per tumbling window of ``authorized_at`` (aligned to the epoch,
start inclusive, end exclusive), merchant and currency. Without a watermark every late event
still updates its window, so state is kept for every window ever seen; with a watermark, events
older than it are dropped and finished windows leave the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.filters import status_filter

GROUP_KEYS = ("window", "merchant_id", "currency")

# The type stream amounts are summed in: wide enough for any total, ten decimal places.
EXACT_SUM = "decimal(38,10)"


def window_metrics(
    events: DataFrame,
    duration: str = "5 minutes",
    watermark: str | None = None,
    event_time: str = "authorized_at",
    once_per_payment: bool = False,
) -> DataFrame:
    """Captured event count and amount per window, merchant and currency.

    Works on a stream or a batch of events alike. By default every delivered event counts,
    re-deliveries included. With ``once_per_payment`` (which needs a ``watermark``) a captured
    event repeating a payment id already seen within the watermark is dropped, and the state
    kept for that is evicted as the watermark passes. Events without an event time belong to
    no window and are dropped.
    """
    captured = status_filter(events).where(F.col(event_time).isNotNull())
    if watermark is not None:
        captured = captured.withWatermark(event_time, watermark)
    if once_per_payment:
        if watermark is None:
            raise ValueError("counting once per payment needs a watermark to bound its state")
        captured = captured.dropDuplicatesWithinWatermark(["payment_id"])
    # Amounts arrive as doubles; they are summed exactly as decimals and the total turned back
    # into a double once, so a total does not depend on the order events arrived in.
    exact = F.col("amount_captured").cast(EXACT_SUM)
    return captured.groupBy(
        F.window(event_time, duration).alias("window"), "merchant_id", "currency"
    ).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(exact).cast("double").alias("amount_captured"),
    )
