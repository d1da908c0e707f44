"""Analyst SQL over the star schema.

Analysts write Spark SQL (CTEs, aliases, ordinal ``GROUP BY``) against the warehouse table
names; the tables are registered as temporary views of the session, so Catalyst plans the
text exactly like DataFrame code: filters reach the scans and aggregates run before joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.warehouse import star_frames
from ledgerlake.sources.tables import parquet_scan

STAR_TABLES = ("fact_payment", "dim_customer", "dim_merchant", "dim_payment_method", "dim_date")

# How each customer segment's payments end on working days and at weekends, by payment method.
SEGMENT_OUTCOMES = """
WITH outcome AS (
    SELECT customer_key, payment_method_key, date_key,
           CASE WHEN status IN ('CAPTURED', 'REFUNDED') THEN 'paid'
                WHEN status = 'FAILED' THEN 'failed' ELSE 'open' END AS ending
    FROM fact_payment
)
SELECT c.segment, p.method_name, d.day_of_week >= 6 AS weekend, o.ending, COUNT(*) AS payments
FROM outcome o
LEFT JOIN dim_customer c USING (customer_key)
LEFT JOIN dim_payment_method p USING (payment_method_key)
LEFT JOIN dim_date d USING (date_key)
GROUP BY 1, 2, 3, 4
"""


def adhoc_sql(spark: SparkSession, text: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Runs ``text`` with each of ``tables`` visible under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def adhoc_star_sql_job(
    spark: SparkSession, source_dir: str, text: str = SEGMENT_OUTCOMES, warehouse_dir: str | None = None
) -> DataFrame:
    """Runs analyst SQL over the star schema.

    With ``warehouse_dir`` the tables loaded there are read as they are; without it the star is
    built from the source tables first.
    """
    if warehouse_dir is None:
        return adhoc_sql(spark, text, star_frames(spark, source_dir))
    return adhoc_sql(spark, text, {name: parquet_scan(spark, f"{warehouse_dir}/{name}") for name in STAR_TABLES})
