"""URL allow and block rules, looked up by short hashes of host-suffix and path-prefix pairs.

A rule names a host and the beginning of a path and fits the host's subdomains too. Every URL is
expanded into the expressions a rule could be written as, a short prefix of each expression's
SHA-256 digest is joined with those of the rules, and the full digest confirms the match. The
longest rule decides. Only expressions as long as some rule are made, so their number per URL is
bounded by the rules, not by the URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import parquet_scan, table_path

# Verdict, host and path of the bundled rules.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
# First hexadecimal digits of a digest that the join compares.
SHORT_HASH = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_table(rules: DataFrame) -> DataFrame:
    """One row per distinct host and path, blocking where rules disagree."""
    return (
        rules.filter("host is not null and path is not null and verdict is not null")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            F.concat("host", "path").alias("rule"),
            "verdict",
            F.size(F.split("host", r"\.")).alias("labels"),
            F.length("path").alias("path_length"),
            F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("digest"),
        )
        .withColumn("short", F.substring("digest", 1, SHORT_HASH))
    )


def judge_urls(
    urls: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    otherwise: str = "allow",
) -> DataFrame:
    """``host``, ``path``, the longest fitting ``rule`` and its ``verdict`` for every row.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``; rows with a null are
    ignored, and a host and path with both verdicts blocks. Of equally long rules the one with
    the longer host wins. A URL that no rule fits, a null URL and one without ``://`` get a null
    rule and ``otherwise``. Repeated rows stay repeated; other columns are ignored.
    """
    known = _rule_table(rules)
    shapes = known.agg(F.collect_set(F.struct("labels", "path_length")).alias("shapes"))
    parsed = urls.select(
        F.col(id_column).alias("id"), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path")
    )
    labels = F.size(F.split("host", r"\."))
    fitting = F.filter("shapes", lambda s: (s.labels <= labels) & (s.path_length <= F.length("path")))
    expressions = F.transform(
        fitting,
        lambda s: F.sha2(
            F.concat_ws(
                "\n",
                F.call_function("substring_index", F.col("host"), F.lit("."), -s.labels),
                F.substring("path", F.lit(1), s.path_length),
            ),
            256,
        ),
    )
    # A first null expression keeps URLs that no rule can fit, and counts repeated rows.
    expanded = parsed.withColumn("shapes", shapes.scalar()).select(
        "id", "host", "path", F.posexplode(F.concat(F.array(F.lit(None).cast("string")), expressions)).alias("n", "digest")
    )
    expanded = expanded.withColumn("short", F.substring("digest", 1, SHORT_HASH))
    hits = known.select("short", F.col("digest").alias("full"), "rule", "verdict", "labels", "path_length")
    matched = expanded.join(hits, "short", "left")
    match = F.when(
        F.col("digest") == F.col("full"), F.struct(F.length("rule").alias("length"), "labels", "rule", "verdict")
    )
    best = matched.groupBy("id", "host", "path").agg(
        F.max(match).alias("best"), F.count(F.when(F.col("n") == 0, 1)).cast("int").alias("copies")
    )
    return best.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )


def judge_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page of the ``pages`` table by its address."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(parquet_scan(spark, table_path(source_dir, "pages")), rules)
