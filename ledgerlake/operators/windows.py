"""Window functions over daily merchant totals.

Windows run over the grouped daily totals, never over single payments, so a window partition
holds at most one row per day (per merchant) or one row per merchant (per day), however skewed
the payments are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_amount(
    daily: DataFrame,
    n: int = 7,
    calendar: bool = False,
    amount: str = "amount_captured",
    name: str = "rolling_7d_amount",
) -> DataFrame:
    """Per merchant, the sum of ``amount`` over a trailing frame ending at each row.

    By default the frame is the row and the ``n - 1`` rows before it in date order (NULL date
    last), so days without payments are skipped and the frame may span more than ``n``
    calendar days. With ``calendar=True`` it is the ``n`` calendar days ending on the row's
    date; a row with a NULL date then sums only the merchant's NULL-date row.
    """
    if calendar:
        w = (
            Window.partitionBy("merchant_id")
            .orderBy(F.unix_date("payment_date"))
            .rangeBetween(-(n - 1), 0)
        )
    else:
        w = (
            Window.partitionBy("merchant_id")
            .orderBy(F.asc_nulls_last("payment_date"))
            .rowsBetween(-(n - 1), 0)
        )
    return daily.withColumn(name, F.sum(amount).over(w))


def merchant_rank_by_day(
    daily: DataFrame, amount: str = "amount_captured", name: str = "merchant_rank_by_day"
) -> DataFrame:
    """Rank of each merchant within its day by amount, highest first.

    Ties share a rank and leave a gap (50, 50, 20, NULL rank 1, 1, 3, 4); NULL amounts rank
    last and tie with each other.
    """
    w = Window.partitionBy("payment_date").orderBy(F.desc_nulls_last(amount))
    return daily.withColumn(name, F.rank().over(w))
