"""Finds passages of a benchmark inside documents by multi-pattern search over words.

Every run of `window` consecutive words of a benchmark item is a pattern. A shift table over pairs of
words says how far the search may jump: a pair that no pattern holds lets it skip almost a whole
window. Where a pair ends some pattern, the patterns with that end and the same beginning are compared
word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapmap.llm.words import ALPHANUMERIC, Words, hash_words, mix

#: Benchmark text searched for at a time, in bytes. A larger benchmark is searched for in several
#: turns over each text, so that the patterns in memory stay bounded.
TURN_BYTES = 64 << 20

RESULT = "struct<n_words: long, spans: array<struct<first: int, last: int>>, items: array<string>>"


class _Patterns:
    """Patterns of one length, ready to search for."""

    def __init__(self, windows: np.ndarray, items: np.ndarray) -> None:
        """Row i of `windows` holds the word hashes of a window of item number items[i]."""
        self.length = windows.shape[1]
        self.block = min(2, self.length)
        ends = self._keys(windows[:, self.length - self.block :])[:, 0]
        bits = max(16, int(4 * windows.size).bit_length())
        self.mask = np.uint64((1 << bits) - 1)
        far = self.length - self.block + 1
        self.shift = np.full(1 << bits, min(far, 255), dtype=np.uint8)
        for back in range(far - 1, -1, -1):  # blocks nearer to the end allow shorter jumps
            at = self.length - self.block - back
            keys = self._keys(windows[:, at : at + self.block])[:, 0]
            self.shift[keys & self.mask] = min(back, 255)
        buckets = mix(ends ^ mix(self._keys(windows[:, : self.block])[:, 0]))
        order = np.argsort(buckets, kind="stable")
        self.buckets, self.windows, self.items = buckets[order], windows[order], items[order]

    def _keys(self, words: np.ndarray) -> np.ndarray:
        """Hash of every block of consecutive words, along the last axis."""
        if self.block == 1:
            return mix(words)
        return mix(words[..., :-1] * np.uint64(0x9E3779B97F4A7C15) + words[..., 1:])

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First words of all occurrences, and the item of each; several items may share a window."""
        if len(words.hashes) < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        keys = self._keys(words.hashes)
        shift = self.shift[keys & self.mask].tobytes()
        found: list[int] = []
        skip = self.length - self.block
        for first, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            at, last = first + skip, end - self.block
            while at <= last:
                jump = shift[at]
                if jump:
                    at += jump
                else:
                    found.append(at)
                    at += 1
        ends = np.array(found, dtype=np.int64)
        starts = ends - skip
        buckets = mix(keys[ends] ^ mix(keys[starts]))
        low, high = (np.searchsorted(self.buckets, buckets, side=side) for side in ("left", "right"))
        counts = high - low
        starts = np.repeat(starts, counts)
        pattern = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        same = np.ones(len(starts), dtype=bool)
        for k in range(self.length):
            same &= words.hashes[starts + k] == self.windows[pattern, k]
        return starts[same], self.items[pattern[same]]


class Benchmark:
    """The windows of benchmark items. An item of fewer words than a window, but not none, is one window."""

    def __init__(self, names: list[str], texts: list[str], window: int) -> None:
        self.names = np.array(names, dtype=object)
        by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for at, words in hash_words(pa.array(texts, pa.string()), ALPHANUMERIC):
            for i in range(len(words)):
                own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
                if len(own):
                    windows = np.lib.stride_tricks.sliding_window_view(own, min(window, len(own)))
                    by_length.setdefault(windows.shape[1], []).append((windows, np.full(len(windows), at + i)))
        self.patterns = [_Patterns(*map(np.concatenate, zip(*parts))) for parts in by_length.values()]

    def scan(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(text, merged spans of hit words, names of the items found) of the texts with occurrences."""
        starts, ends, items = [], [], []
        for patterns in self.patterns:
            at, item = patterns.search(words)
            starts.append(at)
            ends.append(at + patterns.length)
            items.append(item)
        if not sum(map(len, starts)):
            return
        start, end, item = map(np.concatenate, (starts, ends, items))
        order = np.argsort(start, kind="stable")
        start, end, item = start[order], end[order], item[order]
        text = np.searchsorted(words.bounds, start, side="right") - 1
        for part in np.split(np.arange(len(text)), np.flatnonzero(np.diff(text)) + 1):
            i = int(text[part[0]])
            spans = np.stack([start[part], end[part] - 1], axis=1) - words.bounds[i]
            yield i, merge_spans(spans), np.unique(self.names[np.unique(item[part])])


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Joins (first, last) spans that overlap or touch."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > reach[:-1] + 1]))
    return np.stack([spans[new, 0], np.maximum.reduceat(spans[:, 1], new)], axis=1)


def _search_turn(text: Column, before: Column, benchmark) -> Column:
    @F.arrow_udf(RESULT)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = earlier.to_pylist()
        for at, words in hash_words(texts, ALPHANUMERIC):
            for i, n in enumerate(np.diff(words.bounds).tolist()):
                rows[at + i] = rows[at + i] or {"n_words": n, "spans": [], "items": []}
            for i, spans, items in benchmark.value.scan(words):
                row = rows[at + i]
                spans = merge_spans(np.concatenate([spans, *([[s["first"], s["last"]]] for s in row["spans"])]))
                row["spans"] = [{"first": a, "last": b} for a, b in spans.tolist()]
                row["items"] = sorted({*row["items"], *items})
        return pa.array(rows, texts_type)

    texts_type = pa.struct(
        [("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), ("items", pa.list_(pa.string()))]
    )
    return search(text, before)


def find_benchmark_passages(text: Column, benchmark: DataFrame, window: int = 13, item_column: str = "item_id", item_text: str = "text") -> Column:
    """Per whole text a struct: its word count, the spans of words inside occurrences, and the items found.

    Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z. Spans are
    word numbers from 0, both ends included, merged and in order. Items are ids as text, distinct and
    sorted as text. A null text has no words; items without id or words are found nowhere.
    """
    items = benchmark.select(F.col(f"`{item_column}`").cast("string").alias("name"), F.col(f"`{item_text}`").alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = size // TURN_BYTES + 1
    found = F.lit(None).cast(RESULT)
    for turn in range(turns):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(turns)) == turn).distinct().collect()
        patterns = Benchmark([r["name"] for r in rows], [r["text"] for r in rows], window)
        found = _search_turn(text, found, benchmark.sparkSession.sparkContext.broadcast(patterns))
    return found


def words_hit(found: Column) -> Column:
    """How many words lie inside the spans that `find_benchmark_passages` found."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"] + 1)


def is_contaminated(found: Column) -> Column:
    """Whether benchmark passages make up a twentieth of a text's words or more."""
    return (words_hit(found) > 0) & (20 * words_hit(found) >= found["n_words"])
