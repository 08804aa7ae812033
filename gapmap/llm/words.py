"""Whole texts as arrays of 64-bit word hashes, computed for many texts at once.

Words are found and hashed on the UTF-8 bytes of an Arrow string column, without a Python object per
word. A word's hash depends on its bytes only, so hashes agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, which bounds the memory of a task. A longer
#: text is a slice of its own.
SLICE_BYTES = 1 << 20

#: Base of the polynomial hash (odd, so that it has an inverse modulo 2**64) and its inverse.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Marks the bytes inside any of the ranges (both ends included)."""
    marks = np.zeros(256, dtype=bool)
    for first, last in ranges:
        marks[first : last + 1] = True
    return marks


#: Bytes of words that white space separates.
UNSPACED = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of ASCII letters, digits and every character beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


@dataclass
class Words:
    """The words of consecutive texts: text i has the words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __reduce__(self):
        return type(self), ()  # workers compute their own

    def at_least(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                powers = np.full(size, base, dtype=np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))


_POWERS = _Powers()


def _hash_slice(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Hashes the words of the texts that `offsets` cuts out of `data`."""
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    after = np.zeros(len(data) + 1, dtype=bool)
    after[1:] = inside
    after[1:-1] &= first[1:] | ~inside[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(after)
    _POWERS.at_least(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * _POWERS.up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _POWERS.down[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def hash_words(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[tuple[int, Words]]:
    """Yields (index of the first text, words) for slices of the column; A-Z count as a-z.

    A null text has no words. Every text is hashed whole.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, side="right")) - 1)
        end = min(end, len(texts))
        yield at, _hash_slice(data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at], word_bytes)
        at = end


def ngrams(words: Words, n: int, short_as_one: bool = False) -> Words:
    """Hashes of every n consecutive words of each text.

    With `short_as_one`, a text of fewer than n words, but not none, gives its whole sequence as one.
    """
    counts = np.diff(words.bounds)
    full = np.maximum(counts - n + 1, 0)
    total = np.zeros(max(len(words.hashes) - n + 1, 0), dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + words.hashes[k : k + len(total)]
    total = mix(total + np.uint64(n))
    keep = np.repeat(words.bounds[:-1], full) + _counting(full)
    grams = total[keep] if len(keep) else np.zeros(0, np.uint64)
    short = np.flatnonzero((full == 0) & (counts > 0)) if short_as_one else np.zeros(0, np.int64)
    if not len(short):
        return Words(grams, np.concatenate([[0], np.cumsum(full)]))
    whole = np.zeros(len(short), dtype=np.uint64)
    for k in range(n - 1):
        has = counts[short] > k
        whole[has] = whole[has] * np.uint64(_BASE) + words.hashes[words.bounds[short[has]] + k]
    whole = mix(whole + counts[short].astype(np.uint64))
    places = np.concatenate([[0], np.cumsum(full)])[short]
    full[short] = 1
    return Words(np.insert(grams, places, whole), np.concatenate([[0], np.cumsum(full)]))


def _counting(lengths: np.ndarray) -> np.ndarray:
    """0, 1, .. up to each length in turn."""
    total = int(lengths.sum())
    return np.arange(total) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def distinct(grams: Words) -> Words:
    """Each text's distinct hashes, ascending."""
    owner = np.repeat(np.arange(len(grams)), np.diff(grams.bounds))
    order = np.lexsort((grams.hashes, owner))
    owner, hashes = owner[order], grams.hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return Words(hashes[new], np.searchsorted(owner[new], np.arange(len(grams) + 1)))
