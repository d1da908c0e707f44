"""Spelling variants: words of a corpus that differ by one letter, and the usual form of each.

One error leaves one half of a word untouched. Words therefore meet by an exact half, and a suffix
index over those that met extends the match across the other half with one error. An index read
from the end serves second halves; the same over reversed words serves first halves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.batches import map_texts
from ledgerlake.llm.components import written
from ledgerlake.llm.suffix_index import SuffixIndex

MIN_LETTERS = 5
MIN_COUNT = 3
# Words indexed in one task; a half shared by more is dealt over several.
INDEX_WORDS = 100_000

_WORDS = re.compile(r"[A-Za-zÀ-ÿ]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def count_words(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``word`` and ``n`` of every run of Latin letters, A-Z in lower case; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                runs.update(_WORDS.findall(text or ""))
            words = [w.lower() if w.isascii() else w.translate(_LOWER) for w in runs]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(runs.values(), pa.int64())], names=["word", "n"])

    return map_texts(documents.select(text_column), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _exact_letters(length: Column, reverse: Column) -> Column:
    """Letters matched exactly from the end: the second half, or in a reversed word the first."""
    half = F.floor(length / 2).cast("int")
    return F.when(reverse, half).otherwise(length - half)


def near_words(words: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words one letter apart, in both directions.

    ``words`` holds distinct words of two letters or more as ``word``, with a number ``n``.
    """
    both = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("reverse"))
    both = both.withColumn("text", F.when(F.col("reverse"), F.reverse("word")).otherwise(F.col("word")))
    length = F.length("word")

    def keyed(rows: DataFrame) -> DataFrame:
        exact = _exact_letters(F.col("query_length"), F.col("reverse"))
        rows = rows.withColumn("exact", exact)
        return rows.withColumn("key", F.xxhash64("reverse", "query_length", F.expr("right(text, exact)")))

    queries = keyed(both.withColumn("query_length", length))
    indexed = keyed(both.withColumn("query_length", F.explode(F.array(length - 1, length, length + 1))))
    # A key has more than index_words words at most once in as many words: a small table.
    crowded = indexed.groupBy("key").count().filter(F.col("count") > index_words)
    crowded = F.broadcast(crowded.select("key", F.ceil(F.col("count") / index_words).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    queries = queries.join(crowded, "key", "left").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    indexed = indexed.join(crowded, "key", "left").withColumn("block", F.pmod(F.hash("word"), blocks))
    tasks = max(1, -(-6 * words.count() // index_words))
    columns = [F.pmod(F.xxhash64("key", "block"), F.lit(tasks)).alias("task"), "text", "reverse", "n"]
    together = queries.select(*columns, "exact").unionByName(indexed.select(*columns, F.lit(None).cast("int").alias("exact")))
    return together.groupBy("task").applyInArrow(_search, "word string, near string, near_n long").distinct()


def _search(table: pa.Table) -> pa.Table:
    """Searches one task's queries (rows with ``exact``) in an index of its other rows."""
    words, near, counts = [], [], []
    rows = table.to_pandas()
    for reverse, part in rows.groupby("reverse"):
        index = part[part["exact"].isna()].drop_duplicates("text")
        queries = part[part["exact"].notna()]
        if index.empty or queries.empty:
            continue
        query, word = SuffixIndex(index["text"].tolist()).one_error(queries["text"].tolist(), queries["exact"].astype(int).tolist())
        turn = slice(None, None, -1 if reverse else 1)
        words += [w[turn] for w in queries["text"].to_numpy()[query]]
        near += [w[turn] for w in index["text"].to_numpy()[word]]
        counts += index["n"].to_numpy()[word].tolist()
    return pa.table({"word": pa.array(words, pa.string()), "near": pa.array(near, pa.string()), "near_n": pa.array(counts, pa.int64())})


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends.

    Each pass doubles the steps taken. A form is twice as frequent as its word, so chains are
    short and have no cycles.
    """
    roots = written(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = written(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")


def spelling_variants(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every frequent enough word.

    ``n`` counts the word in all texts and ``n_near`` the words one letter from it. ``form`` is
    the most frequent of those (the first by code point among equals) if at least twice as
    frequent as the word, else null; ``root`` is where forms of forms end, the word itself
    without one. Words too short or rare take no part at all. Without texts there are no rows.
    """
    words = written(count_words(documents).filter((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= 2 * F.col("n")
    forms = written(
        words.join(nearest, "word", "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        ),
        "spellings",
    )
    root = F.coalesce("root", "word").alias("root")
    return forms.join(_roots(forms), "word", "left").select("word", "form", root, "n", "n_near", "form_n")
