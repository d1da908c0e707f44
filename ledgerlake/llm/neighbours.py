"""Approximate nearest neighbours with a forest of sorted hash strings.

Every tree hashes a vector to a long string of bits by random hyperplanes and keeps the strings
sorted, so that the vectors sharing a prefix with a query stand side by side. A search descends to
the longest matching prefixes, then ascends in all trees at once, one prefix length after the
other, and stops when a better neighbour would have shared one of the prefixes seen with near
certainty. Queries without close neighbours ascend to the root, where every vector is compared.

Vectors are dealt to forests by id and queries visit every forest in blocks, so a vector repeated
many times spreads over all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import parquet_scan, table_path

TREES, BITS = 8, 32
PREFIXES = (24, 16, 12, 9, 6, 4, 3, 0)
# Accepted chance that a neighbour better than the last one kept was missed.
MISSED = 0.01
FOREST_VECTORS, BLOCK_QUERIES = 8192, 4096
SEED = 11


class PrefixForest:
    """Sorted hash strings of some vectors, one array per tree.

    Vectors get one more component that makes them equally long; the angle to a query then
    orders them by inner product.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max()
        self.planes = np.random.default_rng(SEED).normal(size=(TREES * BITS, vectors.shape[1] + 1))
        rest = np.sqrt(np.maximum(0, 1 - (lengths / self.longest) ** 2))
        strings = self._strings(np.c_[vectors / self.longest, rest])
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, 1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        signs = (self.planes @ vectors.T > 0).reshape(TREES, BITS, -1)
        return (signs * (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))[None, :, None]).sum(axis=1)

    def search(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """For each query, the vectors compared that may be among its ``wanted`` nearest."""
        strings = self._strings(np.c_[queries / np.linalg.norm(queries, axis=1)[:, None], np.zeros(len(queries))])
        lengths = np.linalg.norm(queries, axis=1)
        found: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * len(queries)
        left = np.arange(len(queries))
        for prefix in PREFIXES:
            if prefix == 0:
                for rows in np.array_split(left, -(-len(left) // 256) or 1):
                    for q, scores in zip(rows, queries[rows] @ self.vectors.T, strict=True):
                        found[q] = self._best(np.arange(len(scores)), scores, wanted)[0]
                break
            low = strings[:, left] >> (BITS - prefix) << (BITS - prefix)
            first = np.stack([np.searchsorted(s, v) for s, v in zip(self.strings, low, strict=True)])
            last = np.stack([np.searchsorted(s, v + (1 << (BITS - prefix))) for s, v in zip(self.strings, low, strict=True)])
            open_ = []
            for k, q in enumerate(left):
                near = np.zeros(len(self.vectors), dtype=bool)
                for tree in range(TREES):
                    near[self.order[tree, first[tree, k] : last[tree, k]]] = True
                near = np.flatnonzero(near)
                if len(near) >= wanted:
                    found[q], least = self._best(near, self.vectors[near] @ queries[q], wanted)
                    angle = np.arccos(np.clip(least / (self.longest * lengths[q]), -1, 1))
                    if (1 - (1 - angle / np.pi) ** prefix) ** TREES <= MISSED:
                        continue
                open_.append(q)
            left = np.array(open_, dtype=np.int64)
            if not len(left):
                break
        return found

    @staticmethod
    def _best(rows: np.ndarray, scores: np.ndarray, wanted: int) -> tuple[np.ndarray, float]:
        """The rows of the highest scores, with all that tie within rounding, and the last score."""
        if len(rows) <= wanted:
            return rows, float(scores.min())
        least = np.partition(scores, -wanted)[-wanted]
        return rows[scores >= least - 1e-9 * (1 + abs(least))], float(least)


def _search_block(wanted: int):
    def search(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        vectors = flat.reshape(len(ids), -1).astype(np.float64)
        asked = table.column("asked").to_numpy(zero_copy_only=False)
        out: tuple[list, list, list] = ([], [], [])
        held, first = np.unique(ids[~asked], return_index=True)
        queries, first_query = np.unique(ids[asked], return_index=True)
        if len(held) and len(queries):
            vectors, questions = vectors[~asked][first], vectors[asked][first_query]
            for query, question, rows in zip(queries, questions, PrefixForest(vectors).search(questions, wanted + 1), strict=True):
                rows = rows[held[rows] != query]
                scores = (vectors[rows] * question).sum(axis=1)
                top = np.lexsort((held[rows], -scores))[:wanted]
                out[0].append(np.full(len(top), query))
                out[1].append(held[rows[top]])
                out[2].append(scores[top])
        joined = [np.concatenate(x) if x else np.zeros(0) for x in out]
        return pa.table(
            {"query_id": pa.array(joined[0].astype(np.int64)), "vec_id": pa.array(joined[1].astype(np.int64)), "score": pa.array(joined[2].astype(np.float64))}
        )

    return search


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, wanted: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's nearest other vectors.

    The score is the inner product in double precision; ties go to the smaller id. Rows with a
    null id, and vectors that are null, zero or hold a null or non-finite number, take no part.
    Of rows that share an id one is used. Only vectors of the same length are compared.
    """
    number = F.col(vector_column).cast("array<double>")
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), number.alias("vector"), is_query.alias("asked")).filter(
        "id is not null and vector is not null"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(vector, x -> x <> 0)"
    )
    usable = usable.withColumn("length", F.size("vector"))
    counts = usable.groupBy("length").agg(
        F.ceil(F.count("*") / FOREST_VECTORS).cast("int").alias("forests"),
        F.greatest(F.ceil(F.count_if("asked") / BLOCK_QUERIES), F.lit(1)).cast("int").alias("blocks"),
    )
    sized = usable.join(F.broadcast(counts), "length")
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    held = sized.select("length", place("forests").alias("forest"), every("blocks").alias("block"), "id", "vector", F.lit(False).alias("asked"))
    asked = sized.filter("asked").select("length", every("forests").alias("forest"), place("blocks").alias("block"), "id", "vector", "asked")
    found = (
        held.unionByName(asked)
        .groupBy("length", "forest", "block")
        .applyInArrow(_search_block(wanted), "query_id long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= wanted)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector of the ``embeddings`` table."""
    return nearest_neighbours(parquet_scan(spark, table_path(source_dir, "embeddings")), F.col("vec_id") % 20 == 0)
