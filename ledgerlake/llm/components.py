"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import fresh_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows stored in the shared work folder and read back: lineage ends here.

    Reading back also lets adaptive execution split a hot key in the joins that follow.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component``, once for every node of a link: the smallest node it can reach.

    Each pass points every node at its smallest neighbour and rewrites the links between the
    nodes pointed at, until none is left; the pointers are then followed backwards. Nodes should
    be hash-like numbers: then a fixed share of them goes in each pass, chains included. Null
    ends and links of a node with itself are ignored; repeated links change nothing.
    """
    spark: SparkSession = links.sparkSession
    left = written(_ordered(links.select(F.col(a).alias("a"), F.col(b).alias("b"))), "links")
    pointers = []
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        points = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).filter("to < node")
        points = written(points, "pointers")
        pointers.append(points)
        for end in ("a", "b"):
            hop = points.select(F.col("node").alias(end), "to")
            left = left.join(hop, end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
        left = written(_ordered(left), "links")
    if not pointers:
        return spark.createDataFrame([], "node long, component long")

    def follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
        end = later.select(F.col("node").alias("to"), "component")
        moved = earlier.join(end, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
        # A node that stays in the links for several passes has a pointer in each, all to one component.
        return written(moved.unionByName(later).distinct(), "components")

    last = pointers[-1].select("node", F.col("to").alias("component"))
    found = reduce(follow, reversed(pointers[:-1]), last)
    roots = found.select(F.col("component").alias("node"), "component").distinct()
    return found.unionByName(roots)


def _ordered(links: DataFrame) -> DataFrame:
    return links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
