"""Money as display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The currency symbol the dashboard shows before money amounts.
RUPEE = "₹"


def format_money(c: Column | str, symbol: str = RUPEE) -> Column:
    """Symbol, a blank, then the amount with thousands separators and two decimals.

    ``format_number`` rounds half to even and groups digits by three; NULL stays NULL.
    """
    value = F.col(c) if isinstance(c, str) else c
    return F.when(value.isNotNull(), F.concat(F.lit(symbol + " "), F.format_number(value, 2)))
