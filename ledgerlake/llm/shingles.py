"""Word shingles of whole texts as 64-bit numbers, computed on byte arrays.

A word's number is a polynomial hash of its bytes with one random 64-bit value per byte value;
a shingle's number combines those of its words in order. Prefix sums give every word of a
block at once, so no Python code runs per word and memory stays bounded by the block size,
however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 19
SEPARATORS = b"\x09\x0a\x0b\x0c\x0d\x20"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _byte_values() -> np.ndarray:
    """One random odd value per byte; A-Z share those of a-z, separators count as zero."""
    values = np.random.default_rng(20250331).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    values[list(SEPARATORS)] = 0
    return values


_VALUES = _byte_values()
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, BLOCK_BYTES + 1)
_DOWN = _powers(_BASE_INVERSE, BLOCK_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _block_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and number of each word of one block."""
    word = np.zeros(len(data) + 2, dtype=np.int8)
    word[1:-1] = _IS_WORD[data]
    edges = np.diff(word)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _UP[: len(data)], out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * _DOWN[starts])


def _long_text_words(data: np.ndarray) -> np.ndarray:
    """Word numbers of a text longer than a block, cut only between words.

    A single word longer than a block is folded piece by piece.
    """
    out, at, carried = [], 0, None
    while at < len(data):
        piece = data[at : at + BLOCK_BYTES]
        if at + len(piece) < len(data):
            gaps = np.flatnonzero(~_IS_WORD[piece])
            if len(gaps):
                piece = piece[: gaps[-1] + 1]
        _, ends, numbers = _block_words(piece)
        if carried is not None and _IS_WORD[piece[0]]:
            numbers[0] = mix(numbers[:1] + carried * _BASE)[0]
        elif carried is not None:
            out.append(np.array([carried], dtype=np.uint64))
        carried = None
        at += len(piece)
        if len(ends) and ends[-1] == len(piece) and at < len(data):
            carried, numbers = numbers[-1], numbers[:-1]
        out.append(numbers)
    if carried is not None:
        out.append(np.array([carried], dtype=np.uint64))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def word_numbers(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The numbers of every text's words, in order; none for a null or blank text."""
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    at = 0
    while at < len(encoded):
        if len(encoded[at]) >= BLOCK_BYTES:
            yield _long_text_words(np.frombuffer(encoded[at], dtype=np.uint8))
            at += 1
            continue
        end, size = at, 0
        while end < len(encoded) and size + len(encoded[end]) + 1 <= BLOCK_BYTES:
            size += len(encoded[end]) + 1
            end += 1
        end = max(end, at + 1)
        data = np.frombuffer(b" ".join(encoded[at:end]), dtype=np.uint8)
        starts, _, numbers = _block_words(data)
        bounds = np.cumsum([0] + [len(e) + 1 for e in encoded[at:end]])
        cuts = np.searchsorted(starts, bounds)
        for k in range(end - at):
            yield numbers[cuts[k] : cuts[k + 1]]
        at = end


def shingle_set(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct shingles of ``size`` words; a shorter text counts as one shingle."""
    if len(words) == 0:
        return words
    width = min(size, len(words))
    n = len(words) - width + 1
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total = total * _BASE + words[k : k + n]
    return np.unique(mix(total + np.uint64(width)))
