"""Language identification with unigram pieces, summed over every way to cut a word.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability is the sum over all its segmentations into pieces, which a forward pass computes; a
text's is the product over its words. Expectation-maximisation learns the piece probabilities
from labelled texts with the matching forward-backward pass.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_texts
from ledgerlake.llm.runs import LETTER, Memo, character_classes, layouts
from ledgerlake.llm.shingles import _BASE, mix
from ledgerlake.sources.tables import parquet_scan, table_path

UNDETERMINED = "und"
# Longer runs of letters are read in parts.
WORD_LETTERS = 32
# The model is fitted on about this many labelled documents of each language, drawn by a hash of
# their id, and on the words those hold most often.
TRAINING_DOCUMENTS, TRAINING_WORDS = 1000, 40_000
ROUNDS = 4
WORD_START = 0x2581
# A label gives way to a prediction at least this probable.
SURE = 0.99


def _piece_numbers(letters: np.ndarray) -> np.ndarray:
    """Numbers of all beginnings of rows of code points, one column per length."""
    out = np.zeros(letters.shape, dtype=np.uint64)
    total = np.zeros(len(letters), dtype=np.uint64)
    for k in range(letters.shape[1]):
        total = total * _BASE + mix(letters[:, k].astype(np.uint64) + np.uint64(7))
        out[:, k] = total
    return out


class Vocabulary:
    """The letter pieces of a public vocabulary, found by number in direct-address tables.

    Pieces that fall on a place already taken go to a further table with places of its own.
    """

    BITS = 22

    def __init__(self, pieces: list[str]):
        self.pieces = sorted({p for p in pieces if p.replace("▁", "").isalpha() or p == "▁"})
        lengths = np.array([len(p) for p in self.pieces])
        self.longest = int(lengths.max())
        grid = np.zeros((len(lengths), self.longest), dtype=np.uint32)
        for i, p in enumerate(self.pieces):
            grid[i, : len(p)] = [ord(c) for c in p]
        self.keys = _piece_numbers(grid)[np.arange(len(lengths)), lengths - 1]
        self.tables: list[np.ndarray] = []
        left = np.arange(len(lengths))
        while len(left):
            table = np.full(1 << self.BITS, -1, dtype=np.int32)
            places = self._places(self.keys[left], len(self.tables))
            table[places] = left
            self.tables.append(table)
            left = left[table[places] != left]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return cls([model.id_to_piece(i) for i in range(model.get_piece_size())])

    def _places(self, numbers: np.ndarray, table: int) -> np.ndarray:
        return (mix(numbers + np.uint64(table)) >> np.uint64(64 - self.BITS)).astype(np.int64)

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """The piece with each number, or -1."""
        found = np.full(numbers.shape, -1, dtype=np.int32)
        for k, table in enumerate(self.tables):
            piece = table[self._places(numbers, k)]
            found = np.where((piece >= 0) & (self.keys[piece] == numbers), piece, found)
        return found

    def lattice(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Word lengths, and per word, end and length the piece that stands there.

        Words begin with a start sign. The last number of the vocabulary stands for an unknown
        single letter, the one after it for no piece.
        """
        marked = ["▁" + w for w in words]
        lengths = np.array([len(w) for w in marked])
        points = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        width = int(lengths.max())
        grid = np.zeros((len(words), width + self.longest), dtype=np.uint32)
        grid[np.arange(grid.shape[1]) < lengths[:, None]] = points
        found = np.full((len(words), width + 1, self.longest + 1), len(self.pieces) + 1, dtype=np.int32)
        for start in range(width):
            piece = self.find(_piece_numbers(grid[:, start : start + min(self.longest, width - start)]))
            for k in range(piece.shape[1]):
                here = np.where(piece[:, k] >= 0, piece[:, k], len(self.pieces) + (k > 0))
                found[:, start + k + 1, k + 1] = np.where(start + k < lengths, here, len(self.pieces) + 1)
        return lengths, found


def forward(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log-probability of each beginning of each word, summed over its segmentations.

    Sums are taken relative to the beginning one letter shorter, so that long unlikely words
    don't vanish. Places behind a word's end repeat its value.
    """
    reach = np.zeros((found.shape[1], found.shape[0], weights.shape[1]))
    for end in range(1, found.shape[1]):
        total = weights[found[:, end, 1]]
        for k in range(2, min(end, found.shape[2] - 1) + 1):
            total = total + np.exp(reach[end - k] - reach[end - 1]) * weights[found[:, end, k]]
        reach[end] = reach[end - 1] + np.log(np.where(total > 0, total, 1))
    return reach


@dataclass
class LanguageModel:
    """Piece probabilities of each language (last rows: an unknown letter, and no piece)."""

    vocabulary: Vocabulary
    languages: list[str]
    weights: np.ndarray

    @cached_property
    def memo(self) -> Memo:
        """Scores of words met before, kept by a worker from task to task."""
        return Memo(self.word_scores)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        out = np.zeros((len(words), len(self.languages)))
        order = np.argsort([len(w) for w in words], kind="stable")
        for at in range(0, len(words), 4096):
            rows = order[at : at + 4096]
            lengths, found = self.vocabulary.lattice([words[i] for i in rows])
            out[rows] = forward(found, self.weights)[lengths, np.arange(len(rows))]
        return out


def fit(vocabulary: Vocabulary, words: dict[str, Counter]) -> LanguageModel:
    """Learns every language's piece probabilities from its word counts."""
    languages = sorted(words)
    n = len(vocabulary.pieces)
    weights = np.zeros((n + 2, len(languages)))
    for column, language in enumerate(languages):
        one = np.full((n + 2, 1), 1.0 / (n + 1))
        one[-1] = 0
        known = sorted(words[language], key=len)
        for _ in range(ROUNDS):
            expected = np.zeros(n + 2)
            for at in range(0, len(known), 4096):
                block = known[at : at + 4096]
                expected += _expected(vocabulary, block, np.array([words[language][w] for w in block], dtype=float), one)
            expected[-1] = 0
            smoothed = expected[:-1] + 0.01
            one[:-1, 0] = smoothed / smoothed.sum()
        weights[:, column] = one[:, 0]
    return LanguageModel(vocabulary, languages, weights)


def _expected(vocabulary: Vocabulary, words: list[str], counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often each piece is used in the words, over all segmentations by probability."""
    lengths, found = vocabulary.lattice(words)
    before = forward(found, weights)[:, :, 0]
    # How often a piece ends at each place: always at the end of a word.
    ending = np.zeros_like(before)
    ending[lengths, np.arange(len(words))] = counts
    total = np.zeros(len(weights))
    for end in range(found.shape[1] - 1, 0, -1):
        for k in range(1, min(end, found.shape[2] - 1) + 1):
            piece = found[:, end, k]
            used = np.exp(before[end - k] - before[end]) * weights[piece, 0] * ending[end]
            ending[end - k] += used
            total += np.bincount(piece, used, minlength=len(total))
    return total


def _letter_runs(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of letters, long runs in parts."""
    letter = np.r_[False, character_classes()[points] == LETTER, False].astype(np.int8)
    edges = np.diff(letter)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    parts = -(-(ends - starts) // WORD_LETTERS)
    if len(parts) and parts.max() > 1:
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, ends = np.repeat(starts, parts) + within * WORD_LETTERS, np.repeat(ends, parts)
        ends = np.minimum(ends, starts + WORD_LETTERS)
    return starts, ends


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each language in a batch of labelled texts, with their counts."""
    for batch in batches:
        counts: dict[str, Counter] = {}
        labels = batch.column("label").to_pylist()
        for points, begins, owners in layouts([(t or "").lower() for t in batch.column("text").to_pylist()]):
            starts, ends = _letter_runs(points)
            part = np.searchsorted(begins, starts, side="right") - 1
            text = points.tobytes().decode("utf-32-le", "surrogatepass")
            for s, e, k in zip(starts.tolist(), ends.tolist(), owners[part].tolist(), strict=True):
                counts.setdefault(labels[k], Counter())[text[s:e]] += 1
        rows = [(label, w, n) for label, words in counts.items() for w, n in words.items()]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("label", "word", "n"), r, strict=True)) for r in rows],
            schema=pa.schema([("label", pa.string()), ("word", pa.string()), ("n", pa.int64())]),
        )


def train_language_model(documents: DataFrame, vocabulary_path: str, label: str = "lang", text: str = "text", key: str = "doc_id") -> LanguageModel:
    """A model of the languages that label the documents, fitted on a bounded sample of them."""
    labelled = documents.select(F.col(label).alias("label"), F.col(text).alias("text"), F.col(key).alias("key"))
    labelled = labelled.filter("label is not null and text is not null")
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    words: dict[str, Counter] = {}
    if sizes:
        share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, TRAINING_DOCUMENTS / n))])
        drawn = labelled.filter((F.xxhash64("key") / F.lit(2.0**64) + 0.5) <= share[F.col("label")])
        counted = map_texts(drawn.select("label", "text"), _count_words, "label string, word string, n long")
        counted = counted.groupBy("label", "word").agg(F.sum("n").alias("n"))
        rank = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("n"), "word"))
        for row in counted.withColumn("rank", rank).filter(F.col("rank") <= TRAINING_WORDS).toLocalIterator():
            words.setdefault(row.label, Counter())[row.word] = row.n
    return fit(Vocabulary.load(vocabulary_path), words)


def predict_languages(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Language of each text and its probability; ``und`` and 0 where there are no letters."""
    total = np.zeros((len(texts), len(model.languages)))
    words = np.zeros(len(texts), dtype=np.int64)
    for points, begins, owners in layouts([(t or "").lower() for t in texts]) if model.languages else ():
        starts, ends = _letter_runs(points)
        if len(starts):
            scores = model.memo(points, starts, ends)
            owner = owners[np.searchsorted(begins, starts, side="right") - 1]
            words += np.bincount(owner, minlength=len(words))
            for k in range(total.shape[1]):
                total[:, k] += np.bincount(owner, scores[:, k], minlength=len(words))
    if not model.languages or not len(texts):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    likely = np.exp(total - total.max(axis=1, keepdims=True))
    names = [model.languages[b] if n else UNDETERMINED for b, n in zip(total.argmax(axis=1), words, strict=True)]
    return names, np.where(words > 0, 1 / likely.sum(axis=1), 0.0)


def identify_language(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the probability of that language given the text.

    A null text and one without letters get ``und`` and a score of 0, as does every text when the
    model knows no language. Repeated rows and null ids stay; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sure = predict_languages(batch.column(1).to_pylist(), shared.value)
            columns = [batch.column(0).cast(pa.int64()), pa.array(names, pa.string()), pa.array(sure)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    return map_texts(documents.select(id_column, text_column), predict, "doc_id long, lang_pred string, score double")


def keep_identified(
    documents: DataFrame, model: LanguageModel, text_column: str = "text", label_column: str = "lang"
) -> DataFrame:
    """The same columns, without documents that have no letters, and with labels checked against the texts.

    Every text's language is predicted. The prediction fills in a missing label, and replaces a
    given one where the model is sure of another language. Without a known language labels stay as
    they are. Every text with a letter stays, however unlikely its language; null texts have none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place, label = documents.columns.index(text_column), documents.columns.index(label_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, labels = batch.column(place).to_pylist(), batch.column(label).to_pylist()
            for i, (name, score) in enumerate(zip(*predict_languages(texts, shared.value), strict=True)):
                if name != UNDETERMINED and (labels[i] is None or score >= SURE):
                    labels[i] = name
            field = batch.schema.field(label)
            filled = batch.set_column(label, field, pa.array(labels, field.type))
            yield filled.filter(pa.array([_has_letter(text or "") for text in texts], pa.bool_()))

    return map_texts(documents, keep, documents.schema)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def is_held_out(key: Column) -> Column:
    """One document in five, by a checksum of its id, never trains the model."""
    return F.crc32(key.cast("string")) % 5 == 0


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def identify_documents_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The language of every document, from a model of the four fifths not held out."""
    documents = parquet_scan(spark, table_path(source_dir, "documents"))
    model = train_language_model(documents.filter(~is_held_out(F.col("doc_id"))), vocabulary_path(tokenizer_dir))
    found = identify_language(documents, model)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
