"""Token ids of the pieces that texts are made of, so that each distinct piece is encoded only once.

Ids of many pieces lie in a row in one array; `bounds` says where each one's ids begin and the last one's end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Where each slice of about `size` bytes begins and how many texts it has: at least one."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + size, side="right")))
        yield at, end - at
        at = end


def take_ids(ids: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and bounds of the chosen pieces in the given order, in which a piece may come up again."""
    counts = np.diff(bounds)[which]
    taken = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(counts, out=taken[1:])
    places = np.arange(taken[-1], dtype=np.int32)  # a slice of text has far fewer than 2^31 ids
    places += np.repeat((bounds[:-1][which] - taken[:-1]).astype(np.int32), counts)
    return ids[places], taken


class PieceStore:
    """The pieces met so far with their ids, in flat arrays, which take far less memory than a dict of strings."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int) -> None:
        """`encode` gives the ids of each of some distinct pieces as consecutive 32-bit integers.

        With more than `most` pieces the store starts afresh. Each takes some 50 bytes, twice that during a search.
        """
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.pieces = pa.array([], pa.large_string())
        self.ids, self.bounds = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def find(self, pieces: pa.Array) -> np.ndarray:
        """Where each of these distinct pieces stands in the store, which learns those that it lacks."""
        if len(self.pieces) > self.most:
            self._clear()
        found = pc.index_in(pieces, value_set=self.pieces)
        unknown = found.is_null()
        numbers = found.fill_null(0).to_numpy()
        new = pieces.filter(unknown)
        if len(new):
            numbers = numbers.copy()
            numbers[unknown.to_numpy(zero_copy_only=False)] = len(self.pieces) + np.arange(len(new))
            learnt = self.encode(new.to_numpy(zero_copy_only=False).tolist())
            sizes = np.fromiter(map(len, learnt), dtype=np.int64, count=len(learnt)) // 4
            self.pieces = pa.concat_arrays([self.pieces, new])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(learnt), dtype=np.int32)])
        return numbers

    def spell(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and bounds of the pieces at these places of the store."""
        return take_ids(self.ids, self.bounds, numbers)
