"""A suffix index over distinct words, searched for many words at once with one error.

The index is a Burrows-Wheeler transform of the words, each closed by its own end mark. All
suffixes beginning with some letters are one interval of ranks; putting a letter in front of them
gives the next interval in two binary searches. A search therefore runs from the end of a word to
its beginning: exactly at first, then allowing one inserted, deleted or replaced letter.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BLOCK_QUERIES = 20_000


def _letters(words: Sequence[str], end_mark: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in one array, and where each word begins, the total last."""
    sizes = np.fromiter((len(w) + len(end_mark) for w in words), np.int64, len(words))
    joined = "".join(w + end_mark for w in words)
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64), np.r_[0, np.cumsum(sizes)]


class SuffixIndex:
    """Finds the words that differ from a query by exactly one letter inserted, deleted or replaced."""

    def __init__(self, words: Sequence[str]):
        letters, begins = _letters(words, "\0")
        self.size, self.count = len(letters), len(words)
        self.alphabet, codes = np.unique(letters, return_inverse=True)
        order = self._suffix_order(codes, begins[1:] - 1)
        self.before = before = codes[order - 1]
        # Ranks of suffixes grouped by the letter before them: a place in this list is the rank
        # of the suffix one letter longer.
        by_letter = np.argsort(before, kind="stable")
        self.steps = before[by_letter] * self.size + by_letter
        self.word_at = np.searchsorted(begins, order, side="right") - 1

    def _suffix_order(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places in order of the text from there on, comparing twice as many letters each round."""
        ranks = codes + self.count
        ranks[ends] = np.arange(self.count)
        width = 0
        while True:
            later = np.zeros(self.size, dtype=np.int64)
            if width:
                later[:-width] = ranks[width:] + 1
            keys = ranks * (ranks.max() + 2) + later
            order = np.argsort(keys, kind="stable")
            fresh = np.r_[0, np.diff(keys[order]) != 0]
            ranks = np.empty_like(keys)
            ranks[order] = np.cumsum(fresh)
            if fresh.sum() == self.size - 1:
                return order
            width = max(1, 2 * width)

    def _extend(self, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals with one more letter in front; empty where ``letters`` holds -1."""
        low, high = (np.searchsorted(self.steps, letters * self.size + x) for x in (low, high))
        return low, np.where(letters < 0, low, high)

    def one_error(self, queries: Sequence[str], exact: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and word numbers; the last ``exact`` letters of each query have no error.

        A pair can come more than once, as one letter of a double can be deleted in two ways.
        """
        pairs = [
            self._search(queries[i : i + BLOCK_QUERIES], np.asarray(exact[i : i + BLOCK_QUERIES], dtype=np.int64), i)
            for i in range(0, len(queries), BLOCK_QUERIES)
        ]
        return tuple(np.concatenate(side) for side in zip(*pairs, strict=True)) if pairs else (np.zeros(0, np.int64),) * 2

    def _search(self, queries: Sequence[str], exact: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray]:
        points, begins = _letters(queries)
        places = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        codes = np.where(self.alphabet[places] == points, places, -1)
        query = np.arange(len(queries))
        left = np.diff(begins)
        low, high = np.zeros(len(query), np.int64), np.full(len(query), self.count)
        until = left - exact
        while (going := left > until).any():
            left[going] -= 1
            low[going], high[going] = self._extend(codes[begins[query[going]] + left[going]], low[going], high[going])

        found_query, found_word = [], []
        # Columns: query, letters left to match, interval. ``clean`` has no error yet, ``erred`` one.
        clean, erred = np.stack([query, left, low, high]), np.zeros((4, 0), np.int64)
        while clean.size or erred.size:
            clean, erred = clean[:, clean[2] < clean[3]], erred[:, erred[2] < erred[3]]
            done = erred[:, erred[1] == 0]
            first, last = self._extend(np.zeros(done.shape[1], np.int64), done[2], done[3])
            whole = first < last
            found_query.append(done[0, whole])
            found_word.append(self.word_at[self.steps[first[whole]] % self.size])
            followed = self._match(codes, begins, erred[:, erred[1] > 0])
            erred = np.concatenate([followed, *self._errors(codes, begins, clean)], axis=1)
            clean = self._match(codes, begins, clean[:, clean[1] > 0])
        return np.concatenate(found_query) + offset, np.concatenate(found_word)

    def _letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Interval and letter for each letter that stands before one of an interval's suffixes.

        Short intervals are read; for long ones every letter is tried, and may turn out absent.
        """
        letters = len(self.alphabet)
        short = np.flatnonzero(high - low < letters)
        sizes = (high - low)[short]
        rows = np.arange(sizes.sum()) + np.repeat(low[short] - np.cumsum(sizes) + sizes, sizes)
        read = np.unique(np.repeat(short, sizes) * letters + self.before[rows])
        long = np.flatnonzero(high - low >= letters)
        tried = (long[:, None] * letters + np.arange(letters)).ravel()
        owner, letter = np.divmod(np.concatenate([read, tried]), letters)
        return owner[letter > 0], letter[letter > 0]

    def _match(self, codes: np.ndarray, begins: np.ndarray, states: np.ndarray) -> np.ndarray:
        query, left, low, high = states
        return np.stack([query, left - 1, *self._extend(codes[begins[query] + left - 1], low, high)])

    def _errors(self, codes: np.ndarray, begins: np.ndarray, states: np.ndarray) -> list[np.ndarray]:
        """The states after one error at this place: a letter deleted, inserted or replaced."""
        some = states[:, states[1] > 0]
        deleted = np.stack([some[0], some[1] - 1, some[2], some[3]])
        owner, letter = self._letters_before(states[2], states[3])
        query, left = states[0, owner], states[1, owner]
        inserted = np.stack([query, left, *self._extend(letter, states[2, owner], states[3, owner])])
        other = (left > 0) & (codes[begins[query] + np.maximum(left, 1) - 1] != letter)
        replaced = inserted[:, other] - np.array([[0], [1], [0], [0]])
        return [deleted, inserted, replaced]
