"""Periodic runs: stretches of words that repeat themselves at once, three times or more.

A word equal to the word ``lag`` places on lies on a diagonal of matches. A run of period ``q``
matches itself on diagonal ``q`` for at least 16 words and at least twice ``q``, so it holds every
``k``-gram of a length ``k`` between ``q`` and that overlap. Lengths 16, 32, 64, ... serve all
periods. Within a run the next place of such a gram is exactly one period on: only neighbouring
occurrences need comparing, and they grow with the text, not with its square.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from ledgerlake.llm.batches import map_texts
from ledgerlake.llm.shingles import mix

MIN_WORDS = 24
MIN_REPEATS = 3
# The shortest overlap of a run with itself, at period 8: max(24 - 8, 2 * 8).
SEED_WORDS = 16
BLOCK_WORDS = 1 << 19

_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)
_RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())


def _gram_numbers(values: np.ndarray, k: int) -> np.ndarray:
    """One number for the ``k`` words from each place on; doubling ``k`` combines two halves."""
    grams, width = mix(values), 1
    while width < k:
        grams = mix(grams[:-width] * _ODD + grams[width:])
        width *= 2
    return grams


def _matching(words: np.ndarray, a: int, b: int, room: int, step: int) -> int:
    """How many words from ``a`` and ``b`` on agree in a row, going forwards or backwards."""
    done, size = 0, 64
    while done < room:
        size = min(size * 2, room - done)
        reach = np.arange(done, done + size) * step
        differs = words[a + reach] != words[b + reach]
        if differs.any():
            return done + int(differs.argmax())
        done += size
    return done


def periodic_runs(words: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Start, length and smallest period of every run in the word numbers of several texts.

    ``begins`` holds the place of each text's first word, and last the number of words. No run
    crosses into another text.
    """
    sizes = np.diff(begins)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    k = SEED_WORDS
    while len(sizes) and sizes.max() >= max(MIN_WORDS, MIN_REPEATS * k // 2):
        # Seeds of this length in texts long enough for a run of its periods, text by text.
        places = np.flatnonzero(np.arange(len(words)) + k <= begins[owner + 1])
        places = places[sizes[owner[places]] >= max(MIN_WORDS, MIN_REPEATS * k // 2)]
        grams = _gram_numbers(words.astype(np.uint64), k)[places] ^ mix(owner[places].astype(np.uint64) + _ODD)
        order = np.argsort(grams, kind="stable")
        same = grams[order[1:]] == grams[order[:-1]]
        first, second = places[order[:-1][same]], places[order[1:][same]]
        lags = second - first
        wanted = (lags <= k) & ((lags > k // 2) | (k == SEED_WORDS))
        first, lags = first[wanted], lags[wanted]
        by_lag = np.lexsort((first, lags))
        first, lags = first[by_lag], lags[by_lag]
        # A seed right behind another of its diagonal lies in the same stretch.
        fresh = np.ones(len(first), dtype=bool)
        fresh[1:] = (lags[1:] != lags[:-1]) | (first[1:] != first[:-1] + 1)
        covered: dict[int, int] = {}
        for place, lag in zip(first[fresh].tolist(), lags[fresh].tolist(), strict=True):
            if place < covered.get(lag, 0):
                continue
            low, high = begins[owner[place]], begins[owner[place] + 1]
            start = place - _matching(words, place - 1, place - 1 + lag, place - low, -1)
            end = place + _matching(words, place, place + lag, high - place - lag, 1)
            covered[lag] = end
            length = end + lag - start
            if length >= max(MIN_WORDS, MIN_REPEATS * lag):
                yield int(start), int(length), lag
        k *= 2


def _blocks(texts: list[str | None]) -> Iterator[list[list[str]]]:
    """The words of each text, in groups of about half a million words; a text is never cut."""
    held, size = [], 0
    for text in texts:
        words = _WORDS.findall(text or "")
        if held and size + len(words) > BLOCK_WORDS:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        yield held


def _runs_and_rest(texts: list[str | None]) -> Iterator[tuple[list[dict[str, int]], str]]:
    for block in _blocks(texts):
        begins = np.cumsum([0] + [len(words) for words in block])
        numbers = pd.factorize(np.array([w for words in block for w in words], dtype=object))[0]
        found: list[list[tuple[int, int, int]]] = [[] for _ in block]
        dropped = np.zeros(len(numbers) + 1, dtype=np.int64)
        for start, length, period in periodic_runs(numbers, begins):
            text = int(np.searchsorted(begins, start, side="right")) - 1
            found[text].append((start - int(begins[text]), length, period))
            dropped[start + period] += 1
            dropped[start + length] -= 1
        kept = np.cumsum(dropped)[:-1] == 0
        for words, runs, low in zip(block, found, begins[:-1], strict=True):
            if runs:
                words = [w for w, keep in zip(words, kept[low : low + len(words)].tolist(), strict=True) if keep]
            runs.sort(key=lambda r: (r[0], r[2]))
            yield [dict(zip(_RUN.names, r, strict=True)) for r in runs], " ".join(words)


def collapse_repetitions(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``runs`` and ``collapsed`` for every row.

    ``runs`` holds each run's first word (from 0), length in words and period, by start, then
    period. A run is a stretch of at least 24 words and three periods that no neighbouring word
    extends; runs may overlap. ``collapsed`` is the text with each run cut down to its first
    period, its words joined by single spaces. A null or empty text has no run and an empty
    rest. Repeated rows and null ids stay; other columns are ignored.
    """
    schema = StructType([documents.schema[id_column]]).add("runs", ArrayType(_RUN)).add("collapsed", "string")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in _RUN.names]))
        for batch in batches:
            rows = list(_runs_and_rest(batch.column(1).to_pylist()))
            runs, rest = pa.array([r for r, _ in rows], runs_type), pa.array([t for _, t in rows], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), runs, rest], names=schema.names)

    return map_texts(documents.select(id_column, text_column), work, schema)


def summarise_repetitions(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the most repetitive one, and digests of all results.

    The most repetitive run has the greatest length over period (then the smallest start, then
    period); its columns are null without runs. ``exponent_milli`` is a thousand times that
    ratio, rounded down.
    """
    found = collapse_repetitions(documents)
    strongest = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct(
                (r.length / r.period).alias("ratio"), (-r.start).alias("before"), (-r.period).alias("shorter"), r.length.alias("length")
            ),
        )
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    best = found.select("doc_id", "runs", "collapsed", strongest.alias("best"))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.before")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.shorter")).alias("period"),
        F.expr("best.length * 1000 div -best.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
