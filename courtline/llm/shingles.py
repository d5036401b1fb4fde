"""Hashed word shingles of texts, computed over the bytes of many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from courtline.llm.batches import text_bytes

_RANDOM = np.random.default_rng(20_240_501)
#: A random odd value for each byte, and the base of the rolling hash and its inverse modulo 2^64.
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: White space: the blank and the characters from tab to carriage return.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased (A-Z) words of all texts, and where each text's words begin."""
    data, bounds = text_bytes(texts)
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    space = _IS_SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    # Texts follow each other without a gap, so a text's first byte begins a word unless it is white space.
    begins = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[begins] = ~space[begins]
    starts = np.flatnonzero(first)
    last = ~space
    last[:-1] &= space[1:]
    ends_of_texts = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    last[ends_of_texts] = ~space[ends_of_texts]
    ends = np.flatnonzero(last) + 1
    size = 1 << int(n).bit_length()
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[_LOWER[data]] * _powers(_BASE, size)[:n], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])
    return words, np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, words_each: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words_each`` words.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    words, bounds = word_hashes(texts)
    runs = np.zeros(max(0, len(words) - words_each + 1), dtype=np.uint64)
    for place in range(words_each):
        runs += words[place: place + len(runs)] * _PLACE[place]
    runs = mix(runs)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= words_each:
            sets.append(np.unique(runs[start: end - words_each + 1]))
        elif end > start:
            sets.append(mix(np.sum(words[start:end] * _PLACE[:end - start], keepdims=True) + np.uint64(end - start)))
        else:
            sets.append(runs[:0])
    return sets
