"""Exact token counts of a byte-pair tokenizer from a compiled counting transducer.

The merges of a tokenizer are compiled into a deterministic transducer over bytes: each
transition says how many tokens more (or fewer) the text so far takes. States are made when a
text first needs them. Two facts give a transition without running merges over the word again: the
tokens of a beginning of a word are known from the states passed, and a sequence of tokens is the
tokenizer's own exactly if every two neighbours are what it makes of the two together.

Long texts are cut after white space, where the machine is back in its first state whatever came
before, so the counts of the parts add up. Long words are cut anywhere: a chunk maps the state before
it to the state behind it and the tokens between, and composing these maps gives the word's count.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.batches import map_texts
from ledgerlake.llm.runs import NUMBER, SPACE, Memo, character_classes, layouts
from ledgerlake.sources.tables import parquet_scan, table_path

TOKEN_LIMIT = 2048
# States kept at once; the transducer starts anew beyond them.
STATE_LIMIT = 250_000
# Bytes of a long word read at once, and the chunk maps kept for chunks that come again.
CHUNK, MAP_LIMIT = 4096, 1000
NEVER = 1 << 40

# The last token at each of the latest positions, and the tokens up to there less those up to the end.
State = tuple[tuple[int, int], ...]


def _byte_signs() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class CountingTransducer:
    """Number of tokens of a word, with one state per beginning of a word seen so far."""

    def __init__(self, merges: list[tuple[str, str]], suffix: str):
        signs = _byte_signs()
        self.ids: dict[tuple[bytes, bool], int] = {}
        self.parts: list[tuple[int, int, int] | None] = []

        def number(token: str) -> int:
            ended = token.endswith(suffix)
            key = bytes(signs[c] for c in (token[: -len(suffix)] if ended else token)), ended
            if key not in self.ids:
                self.ids[key] = len(self.parts)
                self.parts.append(None)
            return self.ids[key]

        for sign in signs:
            number(sign), number(sign + suffix)
        self.merged: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            a, b = number(left), number(right)
            self.merged.setdefault((a, b), rank)
            whole = number(left + right)
            if self.parts[whole] is None:
                self.parts[whole] = (a, b, rank)
        self.sizes: dict[tuple[bytes, bool], tuple[int, ...]] = {}
        for text, ended in self.ids:
            if len(text) > 2:
                self.sizes[text[-3:], ended] = tuple({*self.sizes.get((text[-3:], ended), ()), len(text)})
        self.longest = max(3, *(len(text) for text, _ in self.ids))
        self.fits: dict[tuple[int, int], bool] = {}
        self.maps: dict[tuple[bytes, State], tuple[State, int]] = {}
        self._reset()

    def _reset(self) -> None:
        self.next: dict[tuple[int, int], int] = {}
        self.count, self.last, self.ends = [0], [-1], [0]

    def _edge(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """The tokens that stand at one side of ``token`` as it grows: token, from and until rank."""
        chain, until = [], NEVER
        while True:
            parts = self.parts[token]
            chain.append((token, -1 if parts is None else parts[2], until))
            if parts is None:
                return chain
            token, until = parts[side], parts[2]

    def neighbours(self, left: int, right: int) -> bool:
        """Whether the tokenizer leaves the two tokens side by side.

        It does unless two parts that touch while they grow have a merge of their own that comes
        before either is taken up in a larger one; of equal merges the left one comes first.
        """
        if left < 0:
            return True
        starts = self._edge(right, 0)
        apart = not any(
            max(x_from, y_from) < rank < x_until and rank <= y_until
            for x, x_from, x_until in self._edge(left, 1)
            for y, y_from, y_until in starts
            if (rank := self.merged.get((x, y))) is not None
        )
        if len(self.fits) > 4 * STATE_LIMIT:
            self.fits.clear()
        self.fits[left, right] = apart
        return apart

    def _last_token(self, word: bytes, states: Sequence[int], end: int, ended: bool) -> tuple[int, int]:
        """Tokens of the first ``end`` bytes and the last of them; only one token can be it."""
        ids, last, fits = self.ids, self.last, self.fits
        for size in (*self.sizes.get((word[end - 3 : end], ended), ()), 2, 1) if end > 2 else range(end, 0, -1):
            if size <= end and (token := ids.get((word[end - size : end], ended))) is not None:
                before = states[end - size]
                known = fits.get((last[before], token))
                if known or known is None and self.neighbours(last[before], token):
                    return self.count[before] + 1, token
        raise ValueError(f"the tokenizer has no tokens for {word[:end]!r}")

    def _through_chunk(self, text: bytes, before: State) -> tuple[State, int]:
        """The state behind a chunk and the tokens it adds; ``text`` begins where ``before`` does."""
        first = len(self.count)
        states = range(first, first + len(text) + 1)
        for token, count in before:
            self.last.append(token)
            self.count.append(count)
        for end in range(len(before), len(text) + 1):
            count, token = self._last_token(text, states, end, False)
            self.last.append(token)
            self.count.append(count)
        added = self.count[-1]
        behind = tuple((self.last[s], self.count[s] - added) for s in states[-self.longest - 1 :])
        del self.last[first:], self.count[first:]
        return behind, added

    def long_word(self, word: bytes, chunk: int) -> int:
        """Tokens of a word of any length, in memory for one chunk.

        No token is longer than the positions a state remembers, so nothing else of the text before
        a chunk can matter to it.
        """
        state, tokens = ((-1, 0),), 0
        for begin in range(0, len(word), chunk):
            step = word[begin - len(state) + 1 : begin + chunk], state
            if step not in self.maps:
                if len(self.maps) >= MAP_LIMIT:
                    self.maps.clear()
                self.maps[step] = self._through_chunk(*step)
            state, added = self.maps[step]
            tokens += added
        end = word[len(word) - len(state) + 1 :]
        first = len(self.count)
        self.last += [token for token, _ in state]
        self.count += [count for _, count in state]
        tokens += self._last_token(end, range(first, first + len(state)), len(end), True)[0]
        del self.last[first:], self.count[first:]
        return tokens

    def __call__(self, word: bytes) -> int:
        if len(word) > CHUNK:
            return self.long_word(word, CHUNK)
        if len(self.count) > STATE_LIMIT:
            self._reset()
        states, state = [0], 0
        for end in range(1, len(word) + 1):
            step = state, word[end - 1]
            state = self.next.get(step, -1)
            if state < 0:
                count, last = self._last_token(word, states, end, False)
                state = self.next[step] = len(self.count)
                self.count.append(count)
                self.last.append(last)
                self.ends.append(0)
            states.append(state)
        if not self.ends[state]:
            self.ends[state] = self._last_token(word, states, len(word), True)[0]
        return self.ends[state]


def _word_starts(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words as the tokenizer cuts them: letters, single digits, signs, and endings such as 's."""
    kind = character_classes()[points]
    padded = np.r_[points, [10, 10, 10]]
    new = np.r_[True, kind[1:] != kind[:-1]] | (kind == NUMBER)
    quotes = np.flatnonzero((points == ord("'")) & new)
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
    long = pairs[0] | pairs[1] | pairs[2]
    new = np.r_[new, True, True, True]
    new[quotes[short | long] + 1] = False
    new[quotes[short] + 2] = True
    new[quotes[long] + 3] = True
    starts = np.flatnonzero(new[: len(points)])
    ends = np.r_[starts[1:], len(points)]
    word = kind[starts] != SPACE
    return starts[word], ends[word]


@lru_cache(maxsize=2)
def token_counter(definition: str) -> TokenCounter:
    """The counter of a tokenizer file's text, kept by a worker from task to task."""
    return TokenCounter(definition)


class TokenCounter:
    """Counts tokens as the tokenizer file's own library does."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["model"]["merges"]]
        self.count_word = CountingTransducer(merges, model["model"]["end_of_word_suffix"])
        special = [re.escape(t["content"]) for t in model["added_tokens"]]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.memo = Memo(lambda words: np.array([self.count_word(w.encode("utf-8", "replace")) for w in words], dtype=np.int64))

    @staticmethod
    def normalised(text: str) -> str:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def __call__(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        counts = np.zeros(len(texts), dtype=np.int64)
        parts, owner = [], []
        for k, text in enumerate(texts):
            found = self.special.split(text) if "<|" in text else [text]
            counts[k] = len(found) - 1
            parts += map(self.normalised, found)
            owner += [k] * len(found)
        owner = np.array(owner)
        for points, begins, owners in layouts(parts):
            starts, ends = _word_starts(points) if len(points) else (begins[:0], begins[:0])
            if len(starts):
                tokens = self.memo(points, starts, ends)
                whose = owner[owners[np.searchsorted(begins, starts, side="right") - 1]]
                counts += np.bincount(whose, tokens, minlength=len(counts)).astype(np.int64)
        return counts


def count_tokens(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` for every row.

    Special tokens written out in a text count as one token each; none are added. A null text
    counts as empty. Repeated rows and null ids stay; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            sizes = pa.array([len(t) if t.isascii() else len(t.encode()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), sizes, pa.array(counter(texts))], names=["doc_id", "n_bytes", "n_tokens"]
            )

    return map_texts(documents.select(id_column, text_column), count, "doc_id long, n_bytes long, n_tokens long")


def count_document_tokens_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2,048."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(parquet_scan(spark, table_path(source_dir, "documents")), path)
    return counted.withColumn("over_limit", counted.n_tokens > TOKEN_LIMIT)
