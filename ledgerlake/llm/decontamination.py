"""Benchmark passages inside documents, found by one automaton over all benchmark items.

Texts are normalised to lower-case words of letters, digits and non-ASCII characters. Every run
of 13 words of an item (the whole item if it is shorter) is a pattern of one Aho-Corasick
automaton whose symbols are words, so each document is read once, whatever the number of items.
Word positions lead back to offsets in the original text. A benchmark too large for one automaton
is searched for in parts, and what they find is put together per text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_texts
from ledgerlake.llm.components import written
from ledgerlake.sources.tables import parquet_scan, table_path

WINDOW_WORDS = 13
# A document counts as contaminated when at least one word in 20 lies in benchmark passages.
CONTAMINATED_ONE_IN = 20
# Benchmark words that one automaton holds, and that travel to a task at once (about 1 GB at most).
AUTOMATON_WORDS = 500_000

_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isdigit() or 97 <= b <= 122 else 32 for b in range(256)
)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
RUNS = "array<struct<start:int,end:int>>"
# Column of what other parts of the benchmark found in a text.
ELSEWHERE = "_found_elsewhere"
RESULT = "doc_id long, n_words long, n_hit long, items array<long>, spans array<struct<start:int,end:int>>"


def text_words(text: str | None) -> list[bytes]:
    """The words of a text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


@dataclass
class PassageFinder:
    """Finds every window of a group of items in a word sequence."""

    numbers: dict[bytes, int]
    automaton: ahocorasick.Automaton | None

    @classmethod
    def of(cls, items: list[tuple[int, list[bytes]]]) -> PassageFinder:
        numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[int]] = {}
        for item, words in items:
            codes = [numbers.setdefault(w, len(numbers) + 1) for w in words]
            width = min(WINDOW_WORDS, len(codes))
            for i in range(len(codes) - width + 1):
                windows.setdefault(tuple(codes[i : i + width]), set()).add(item)
        if not windows:
            return cls(numbers, None)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, held_by in windows.items():
            automaton.add_word(window, (len(window), tuple(held_by)))
        automaton.make_automaton()
        return cls(numbers, automaton)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, tuple[int, ...]]]:
        """First word, end word and items of each window that occurs."""
        if self.automaton is None or not words:
            return
        get = self.numbers.get
        for last, (width, items) in self.automaton.iter(tuple([get(w, 0) for w in words])):
            yield last + 1 - width, last + 1, items


@dataclass
class BenchmarkPart:
    """Some of the items; a worker builds their automaton once and keeps it from task to task."""

    items: list[tuple[int, list[bytes]]]

    @cached_property
    def finder(self) -> PassageFinder:
        return PassageFinder.of(self.items)

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int | None]]:
        """Runs of words that lie in passages, and the items these belong to."""
        runs: list[tuple[int, int]] = []
        found: set[int | None] = set()
        for first, end, items in self.finder.find(words):
            found.update(items)
            if runs and first <= runs[-1][1]:
                first = min(first, runs.pop()[0])
            runs.append((first, end))
        return runs, found


def benchmark_parts(benchmark: DataFrame, item_column: str = "item_id", text_column: str = "text") -> Iterator[BenchmarkPart]:
    """The benchmark in parts of bounded size, read one after the other; there is at least one.

    An item too large for a part is cut, with an overlap that leaves every window whole.
    """
    held, size = [], 0
    for item, text in benchmark.select(item_column, text_column).toLocalIterator():
        words = text_words(text)
        step = max(AUTOMATON_WORDS - WINDOW_WORDS + 1, WINDOW_WORDS)
        for at in range(0, max(1, len(words) - WINDOW_WORDS + 1), step):
            piece = words[at : at + step + WINDOW_WORDS - 1]
            if held and size + len(piece) > AUTOMATON_WORDS:
                yield BenchmarkPart(held)
                held, size = [], 0
            held.append((item, piece))
            size += len(piece)
    yield BenchmarkPart(held)


def _spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of each run of hit words in the original text."""
    edges = np.diff(np.r_[0, hit, 0].astype(np.int8))
    at = [m.span() for m in WORD.finditer(text)]
    runs = zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist(), strict=True)
    return [{"start": at[first][0], "end": at[end - 1][1]} for first, end in runs]


@dataclass
class Found:
    """What of one text lies in benchmark passages."""

    words: int
    hit: np.ndarray | None
    items: set[int | None]

    @property
    def n_hit(self) -> int:
        return 0 if self.hit is None else int(self.hit.sum())

    @property
    def contaminated(self) -> bool:
        return self.n_hit > 0 and CONTAMINATED_ONE_IN * self.n_hit >= self.words


def find_passages(texts: list[str | None], part: BenchmarkPart, elsewhere: list[dict | None]) -> list[Found]:
    """What of each text lies in passages of this part of the benchmark or was found before."""
    found = []
    for text, known in zip(texts, elsewhere, strict=True):
        words = text_words(text)
        runs, items = part.search(words)
        if known:
            runs = runs + [(r["start"], r["end"]) for r in known["runs"]]
            items.update(known["items"])
        hit = np.zeros(len(words), dtype=bool) if runs else None
        for first, end in runs:
            hit[first:end] = True
        found.append(Found(len(words), hit, items))
    return found


def _search_in_parts(documents: DataFrame, benchmark: DataFrame, text_column: str) -> tuple[DataFrame, Broadcast]:
    """The documents with what all parts of the benchmark but the first found, and that first part.

    Each part goes to the tasks by itself and returns only the texts it hits. Copies of a text
    share one result.
    """
    context = documents.sparkSession.sparkContext
    first, *others = (context.broadcast(part) for part in benchmark_parts(benchmark))
    elsewhere = f"struct<runs:{RUNS},items:array<long>>"
    if not others:
        return documents.withColumn(ELSEWHERE, F.lit(None).cast(elsewhere)), first

    def searching(part: Broadcast) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(key, *part.value.search(text_words(text))) for key, text in zip(*map(pa.Array.to_pylist, batch.columns), strict=True)]
                rows = [(key, [{"start": s, "end": e} for s, e in runs], sorted(items - {None})) for key, runs, items in rows if runs]
                types = [pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.list_(pa.int64())]
                columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
                yield pa.RecordBatch.from_arrays(columns, names=["text_key", "runs", "items"])

        keyed = documents.select(F.sha2(text_column, 256), text_column)
        return map_texts(keyed, search, f"text_key string, runs {RUNS}, items array<long>")

    hits = reduce(DataFrame.unionByName, map(searching, others)).groupBy("text_key")
    together = F.struct(*(F.flatten(F.collect_set(c)).alias(c) for c in ("runs", "items"))).alias(ELSEWHERE)
    hits = written(hits.agg(together), "benchmark-passages")
    return documents.join(hits, F.sha2(documents[text_column], 256) == hits["text_key"], "left").drop("text_key"), first


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items found and their offsets.

    Items need at least one word to be found; items with equal text are all reported, an item
    with a null id counts for hits but is not listed. A null or blank document has no words.
    Repeated rows and rows with a null id stay; other columns are ignored.
    """
    searched, first = _search_in_parts(documents.select(id_column, text_column), benchmark, text_column)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = find_passages(texts, first.value, batch.column(2).to_pylist())
            spans = [_spans(t, f.hit) if f.hit is not None else [] for t, f in zip(texts, found, strict=True)]
            columns = [
                batch.column(0).cast(pa.int64()),
                pa.array([f.words for f in found], pa.int64()),
                pa.array([f.n_hit for f in found], pa.int64()),
                pa.array([sorted(f.items - {None}) for f in found], pa.list_(pa.int64())),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_hit", "items", "spans"])

    return map_texts(searched, scan, RESULT)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The same columns, without the documents that count as contaminated; a null text never does."""
    searched, first = _search_in_parts(documents, benchmark, text_column)
    place, columns = documents.columns.index(text_column), documents.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_passages(batch.column(place).to_pylist(), first.value, batch.column(len(columns)).to_pylist())
            yield batch.select(columns).filter(pa.array([not f.contaminated for f in found], pa.bool_()))

    return map_texts(searched, keep, documents.schema)


def is_contaminated(n_words: str = "n_words", n_hit: str = "n_hit") -> str:
    """The SQL condition under which a document counts as contaminated."""
    return f"{n_hit} > 0 and {CONTAMINATED_ONE_IN} * {n_hit} >= {n_words}"


def benchmark_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document in ``documents`` comes from the ``benchmark`` table."""
    found = benchmark_passages(
        parquet_scan(spark, table_path(source_dir, "documents")), parquet_scan(spark, table_path(source_dir, "benchmark"))
    )
    listed = "concat_ws(',', array_sort(cast(items as array<string>)))"
    return found.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "cast(size(items) as long) as n_items",
        f"sha2({listed}, 256) as items_sha256",
        f"({is_contaminated()}) as contaminated",
        "items",
        "spans",
    )
