"""The main text of web pages, told from a site's frame by comparing neighbouring pages.

Pages of a site share their frame, and most so those with nearly the same path. In order of host
and path a page's nearest other page is the one before or after it. The text lines of the two are
aligned by a longest common subsequence and the shared lines deleted. Where a page's own markup
names its article, that decides instead: an article may well quote a line that its neighbour has.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

from ledgerlake.llm.batches import map_texts
from ledgerlake.llm.components import written
from ledgerlake.llm.markup import page_blocks
from ledgerlake.llm.url_rules import url_host, url_path
from ledgerlake.operators.keys import sequential_ids
from ledgerlake.sources.tables import parquet_scan, table_path

# Bits of an alignment kept at once; larger ones are halved.
ALIGNMENT_BITS = 1 << 29


def _prefix_rows(a: list[int], b: list[int]) -> Iterator[int]:
    """After each line of ``b`` a number whose bit ``i`` is 0 where line ``i`` of ``a`` lengthens the match."""
    places: dict[int, int] = {}
    for i, line in enumerate(a):
        places[line] = places.get(line, 0) | (1 << i)
    every = (1 << len(a)) - 1
    row = every
    yield row
    for line in b:
        match = row & places.get(line, 0)
        row = ((row + match) | (row - match)) & every
        yield row


def _match_lengths(a: list[int], b: list[int]) -> np.ndarray:
    """The longest match of ``b`` with each beginning of ``a``."""
    for row in _prefix_rows(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(a) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.r_[0, np.cumsum(bits[: len(a)] == 0)]


def shared_lines(a: list[int], b: list[int]) -> list[int]:
    """Places in ``a`` of one longest common subsequence with ``b``."""
    common = set(a) & set(b)
    places = [i for i, line in enumerate(a) if line in common]
    return [places[i] for i in _aligned([a[i] for i in places], [line for line in b if line in common])]


def _aligned(a: list[int], b: list[int]) -> list[int]:
    if not a or not b:
        return []
    if len(b) > 1 and len(a) * len(b) > ALIGNMENT_BITS:
        half = len(b) // 2
        cut = int(np.argmax(_match_lengths(a, b[:half]) + _match_lengths(a[::-1], b[half:][::-1])[::-1]))
        return _aligned(a[:cut], b[:half]) + [cut + i for i in _aligned(a[cut:], b[half:])]
    rows = list(_prefix_rows(a, b))
    found, i, j = [], len(a) - 1, len(b)
    while i >= 0 and j:
        if rows[j] >> i & 1:
            i -= 1
        elif not rows[j - 1] >> i & 1:
            j -= 1
        else:
            found.append(i)
            i, j = i - 1, j - 1
    return found[::-1]


def own_lines(path: str, lines: list[int], neighbours: list[tuple[str, list[int]]]) -> list[int]:
    """Places of the lines that the nearest neighbour doesn't share.

    Nearness is the length of the common beginning of the paths. A neighbour that leaves nothing
    holds the same article and says nothing about the frame: the next one is tried, and without
    any all lines stay.
    """
    for _, other in sorted(neighbours, key=lambda n: -len(os.path.commonprefix([path, n[0]]))):
        kept = sorted(set(range(len(lines))).difference(shared_lines(lines, other)))
        if kept:
            return kept
    return list(range(len(lines)))


def _blocks(pages: DataFrame, id_column: str, url_column: str, html_column: str) -> DataFrame:
    """Each page with its host, path, text lines, and whether its markup names them as the article."""
    schema = StructType([pages.schema[id_column], pages.schema[url_column]])
    schema = schema.add("lines", ArrayType(StringType())).add("marked", BooleanType())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [page_blocks(html or "") for html in batch.column(2).to_pylist()]
            lines = pa.array([found for found, _ in read], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lines, pa.array([m for _, m in read])], names=schema.names)

    found = map_texts(pages.select(id_column, url_column, html_column), work, schema)
    return found.withColumns(
        {"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column)), "digest": F.xxhash64("lines", "marked")}
    )


def _own_lines_of_unmarked(blocks: DataFrame) -> DataFrame:
    """``host``, ``digest`` and ``kept`` for pages without article markup: places of their own lines.

    Copies of a page within its host count once, under their first path.
    """
    numbers = F.transform("lines", lambda line: F.xxhash64(line))
    sites = blocks.filter("host <> '' AND size(lines) > 0").select("host", "path", "digest", "marked", numbers.alias("numbers"))
    once = sites.groupBy("host", "digest").agg(F.min("path").alias("path"), *(F.first(c).alias(c) for c in ("marked", "numbers")))
    placed = sequential_ids(once, ["host", "path", "digest"], "place")
    around = placed.filter("NOT marked").select("host", "digest", "path", "numbers", "place")
    for name, step in (("before", 1), ("after", -1)):
        other = placed.select("host", (F.col("place") + step).alias("place"), F.struct("path", "numbers").alias(name))
        around = around.join(other, ["host", "place"], "left")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [
                own_lines(r["path"], r["numbers"], [(n["path"], n["numbers"]) for n in (r["before"], r["after"]) if n])
                for r in batch.select(["path", "numbers", "before", "after"]).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch["host"], batch["digest"], pa.array(kept, pa.list_(pa.int32()))], names=["host", "digest", "kept"]
            )

    return map_texts(around, work, "host string, digest long, kept array<int>")


def extract_page_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """``id``, ``url``, ``text`` and ``n_chars`` for every page: the article, one block a line.

    A page whose markup has an ``article`` or ``main`` element keeps all text of it but menus,
    forms, comments and the like. Any other page keeps the lines that its nearest neighbour on
    the same host doesn't share; without a neighbour or a host, all of them. Null or empty pages
    have an empty text. Repeated rows and null ids stay; other columns are ignored.
    """
    blocks = _blocks(pages, id_column, url_column, html_column)
    own = written(_own_lines_of_unmarked(blocks), "own-lines")
    kept = F.when(F.col("kept").isNull(), F.col("lines")).otherwise(F.transform("kept", lambda i: F.get("lines", i)))
    joined = blocks.join(own, ["host", "digest"], "left").withColumn("text", F.array_join(kept, "\n"))
    return joined.select(id_column, url_column, "text", F.length("text").cast("long").alias("n_chars"))


def extract_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_page_text(parquet_scan(spark, table_path(source_dir, "pages")))
