"""Runs of characters (words, digits, signs) of many texts at once, numbered by their content.

Texts are laid out as one array of code points. A run's number is a polynomial hash taken from
prefix sums, so repeated runs are recognised, and worked on once, without a Python loop over them.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

from ledgerlake.llm.shingles import _BASE, _BASE_INVERSE, _powers, mix

SPACE, LETTER, NUMBER, OTHER = range(4)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CHUNK_CHARS = 1 << 19


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Space, letter, number or other, for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


@lru_cache(maxsize=4)
def _both_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, n), _powers(_BASE_INVERSE, n)


def run_numbers(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit number per run; equal runs share it wherever they stand."""
    up, down = _both_powers(1 << max(19, (len(points)).bit_length()))
    sums = np.zeros(len(points) + 1, dtype=np.uint64)
    np.cumsum(mix(points.astype(np.uint64) + np.uint64(1)) * up[: len(points)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def pieces(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """A long text in parts that end after white space, so that no run is cut."""
    at = 0
    while len(text) - at > size:
        cut = max(text.rfind(" ", at, at + size), text.rfind("\n", at, at + size)) + 1
        if not cut:
            after = [i for i in (text.find(" ", at + size), text.find("\n", at + size)) if i >= 0]
            cut = min(after) + 1 if after else len(text)
        yield text[at:cut]
        at = cut
    yield text[at:]


def layouts(texts: list[str], size: int = CHUNK_CHARS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Code points of several parts of texts, where each part begins, and whose text it is.

    A line break stands between parts.
    """
    held, owners, length = [], [], 0
    for k, text in enumerate(texts):
        for part in pieces(text, size):
            if held and length + len(part) > size:
                yield _layout(held, owners)
                held, owners, length = [], [], 0
            held.append(part)
            owners.append(k)
            length += len(part) + 1
    if held:
        yield _layout(held, owners)


def _layout(parts: list[str], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = np.frombuffer("\n".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return points, np.cumsum([0] + [len(p) + 1 for p in parts[:-1]]), np.array(owners)


class Memo:
    """Values of runs already worked out, by number; emptied when it holds too many."""

    def __init__(self, work_out: Callable[[list[str]], np.ndarray], limit: int = 400_000):
        self.work_out, self.limit = work_out, limit
        self.numbers, self.values = np.zeros(0, dtype=np.uint64), None

    def __call__(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The value of each run, in order."""
        numbers, first, place = np.unique(run_numbers(points, starts, ends), return_index=True, return_inverse=True)
        if len(self.numbers):
            at = np.minimum(np.searchsorted(self.numbers, numbers), len(self.numbers) - 1)
            new = self.numbers[at] != numbers
        else:
            at, new = np.zeros(len(numbers), dtype=np.int64), np.ones(len(numbers), dtype=bool)
        fresh = self.work_out(
            [points[s:e].tobytes().decode("utf-32-le", "surrogatepass") for s, e in zip(starts[first[new]], ends[first[new]], strict=True)]
        )
        values = np.empty((len(numbers), *fresh.shape[1:]), dtype=fresh.dtype)
        values[new] = fresh
        if not new.all():
            values[~new] = self.values[at[~new]]
        if new.any():
            if self.values is None or len(self.numbers) + len(fresh) > self.limit:
                self.numbers, self.values = numbers[new], fresh
            else:
                merged = np.concatenate([self.numbers, numbers[new]])
                order = np.argsort(merged, kind="stable")
                self.numbers, self.values = merged[order], np.concatenate([self.values, fresh])[order]
        return values[place]
