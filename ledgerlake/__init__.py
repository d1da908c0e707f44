"""Payment analytics on Spark.

Extracts payments from source tables, loads a star schema with customer history and
repeatable merges, computes merchant metrics, reports and KPIs in batch and streaming,
queries JSON gateway callbacks, and produces role-specific views with masked personal data.
Every operator is a DataFrame or Column function built from Spark's own expressions.
"""

__version__ = "0.1.0"
