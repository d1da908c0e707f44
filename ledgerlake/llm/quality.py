"""Text quality from heuristic labellers that nobody has graded.

Several simple rules each call a text good or bad, or abstain. Expectation-maximisation over all
documents estimates how often each rule is right from where the rules agree, and so how likely
each pattern of votes comes from a good text. A linear scorer over hashed character pairs learns
from those posterior labels and judges every text, also where all rules abstain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_texts
from ledgerlake.llm.shingles import word_numbers
from ledgerlake.sources.tables import parquet_scan, table_path

GOOD, BAD, ABSTAIN = 1, 0, 2
# Measure, a text is good up to this, bad from this.
LABELLERS = (
    ("upper-case share of letters", 0.08, 0.3),
    ("signs per character", 0.045, 0.08),
    ("share of words that repeat an earlier one", 0.4, 0.55),
    ("share of words equal to the one before", 0.02, 0.2),
    ("share of lines that repeat an earlier one", 0.1, 0.4),
    ("digits per character", 0.05, 0.2),
    ("signs after another sign, per character", 0.005, 0.05),
    ("signs between blanks, per character", 0.005, 0.05),
)
ROUNDS = 50
BUCKETS = 4096
SHAPES = 10 * len(LABELLERS)
# Different texts that the scorer is fitted on, at most, the first in the order of their hashes.
TRAINING_DOCUMENTS = 3000
KEEP_FROM = 0.5

_KIND = np.zeros(256, dtype=np.int64)
_KIND[65:91], _KIND[97:123], _KIND[128:] = 1, 2, 3
_KIND[48:58] = 4
_KIND[[c for c in range(33, 127) if not chr(c).isalnum()]] = 5


def measures(text: str, words: np.ndarray) -> np.ndarray:
    """What the labellers look at; ``words`` are the text's words as numbers."""
    kind = _KIND[np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)]
    kinds, sign = np.bincount(kind, minlength=6), kind == 5
    lines = [line for line in text.split("\n") if line.strip()]
    size, count = max(1, int(kinds.sum())), max(1, len(words))
    return np.array(
        [
            kinds[1] / max(1, kinds[1] + kinds[2] + kinds[3]),
            kinds[5] / size,
            1 - len(np.unique(words)) / count,
            (words[1:] == words[:-1]).sum() / count,
            1 - len(set(lines)) / max(1, len(lines)),
            kinds[4] / size,
            (sign[1:] & sign[:-1]).sum() / size,
            (sign[1:-1] & (kind[:-2] == 0) & (kind[2:] == 0)).sum() / size,
        ]
    )


def votes(values: np.ndarray) -> np.ndarray:
    """Each labeller's vote."""
    good, bad = np.array([x[1] for x in LABELLERS]), np.array([x[2] for x in LABELLERS])
    return np.where(values <= good, GOOD, np.where(values >= bad, BAD, ABSTAIN))


def features(text: str, values: np.ndarray) -> np.ndarray:
    """Hashed character pairs, weighed by root share, and the measures in steps."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8).astype(np.int64)
    pairs = np.bincount(((data[:-1] * 256 + data[1:]) * 40503 >> 4) % BUCKETS, minlength=BUCKETS)
    steps = np.zeros(SHAPES)
    steps[np.arange(len(values)) * 10 + np.minimum((values * 10).astype(int), 9)] = 0.3
    return np.r_[np.sqrt(pairs / max(1, len(data))), steps].astype(np.float32)


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The chance of a good text for each pattern of votes, by expectation-maximisation.

    Labellers are taken as independent given the text's quality. The first guess is that each is
    more often right than wrong.
    """
    good = np.where((patterns == GOOD).sum(1) >= 2 * (patterns == BAD).sum(1), 0.9, 0.1)
    for _ in range(ROUNDS):
        chance = np.log([(counts @ good + 1) / (counts.sum() + 2), (counts @ (1 - good) + 1) / (counts.sum() + 2)])
        scores = np.tile(chance, (len(patterns), 1))
        for side, weight in enumerate((counts * good, counts * (1 - good))):
            for labeller in range(patterns.shape[1]):
                said = np.bincount(patterns[:, labeller], weight, minlength=3) + [0.5, 0.5, 0.5]
                scores[:, side] += np.log(said / said.sum())[patterns[:, labeller]]
        good = 1 / (1 + np.exp(np.clip(scores[:, 1] - scores[:, 0], -500, 500)))
    return good


def fit_scorer(rows: np.ndarray, labels: np.ndarray, copies: np.ndarray, steps: int = 300, rate: float = 8.0) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last one is the constant."""
    weights = np.zeros(rows.shape[1] + 1, dtype=np.float32)
    good, bad = copies @ labels, copies @ (1 - labels)
    importance = (copies * np.where(labels >= 0.5, 0.5 / max(good, 1), 0.5 / max(bad, 1))).astype(np.float32)
    for _ in range(steps):
        wrong = (1 / (1 + np.exp(-(rows @ weights[:-1] + weights[-1]))) - labels) * importance
        weights -= rate * np.r_[wrong @ rows + 1e-5 * weights[:-1], wrong.sum()].astype(np.float32)
    return weights


def _judged(texts: list[str | None]) -> Iterator[tuple[str, np.ndarray]]:
    for text, words in zip(texts, word_numbers(texts), strict=True):
        yield text or "", measures(text or "", words)


def _vote_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = 3 ** np.arange(len(LABELLERS))
    for batch in batches:
        codes = [int(votes(values) @ places) for _, values in _judged(batch.column(0).to_pylist())]
        yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int64())], names=["votes"])


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = 3 ** np.arange(len(LABELLERS))
    for batch in batches:
        rows = [(int(votes(v) @ places), features(t, v).tobytes()) for t, v in _judged(batch.column(0).to_pylist())]
        columns = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()), batch.column(1)]
        yield pa.RecordBatch.from_arrays(columns, names=["votes", "features", "copies"])


def draw_texts(texts: DataFrame, limit: int) -> DataFrame:
    """Up to ``limit`` different texts in the order of their hashes, with their number of copies.

    Copies are counted by hash alone, and those of drawn texts removed within each task.
    """
    hashed = texts.select(F.xxhash64("text").alias("hash"), "text")
    first = F.broadcast(hashed.groupBy("hash").agg(F.count("*").alias("copies")).orderBy("hash").limit(limit))
    return hashed.join(first, "hash").groupBy("hash", "copies").agg(F.min("text").alias("text")).select("text", "copies")


def train_quality_scorer(documents: DataFrame, text_column: str = "text") -> np.ndarray | None:
    """Scorer weights from the votes over all documents; None for a table without texts."""
    texts = documents.select(F.col(text_column).alias("text")).filter("text is not null and text <> ''")
    tallied = map_texts(texts, _vote_codes, "votes long").groupBy("votes").count().orderBy("votes").collect()
    if not tallied:
        return None
    codes = np.array([r.votes for r in tallied])
    counts = np.array([r["count"] for r in tallied], dtype=float)
    patterns = codes[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    good = dict(zip(codes.tolist(), fit_label_model(patterns, counts), strict=True))
    rows = map_texts(draw_texts(texts, TRAINING_DOCUMENTS), _training_rows, "votes long, features binary, copies long").collect()
    seen = np.frombuffer(b"".join(bytes(r.features) for r in rows), dtype=np.float32).reshape(len(rows), -1)
    labels, copies = (np.array(x, dtype=np.float32) for x in ([good[r.votes] for r in rows], [r.copies for r in rows]))
    return fit_scorer(seen, labels, copies)


def score_quality(documents: DataFrame, weights: np.ndarray | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``quality`` from 0 to 1 and ``keep``.

    A null or empty text scores 0, and so does every text without a scorer. Repeated rows and
    null ids stay; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            scores = [
                1 / (1 + np.exp(-float(features(t, v) @ weights[:-1] + weights[-1]))) if t and weights is not None else 0.0
                for t, v in _judged(batch.column(1).to_pylist())
            ]
            columns = [batch.column(0).cast(pa.int64()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "quality"])

    scored = map_texts(documents.select(id_column, text_column), score, "doc_id long, quality double")
    return scored.withColumn("keep", F.col("quality") >= KEEP_FROM)


def score_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document, learned from the documents alone."""
    documents = parquet_scan(spark, table_path(source_dir, "documents"))
    return score_quality(documents, train_quality_scorer(documents))
