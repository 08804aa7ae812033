"""Packing documents into token sequences of fixed capacity, by linear grouping.

How many pieces there are of each length is all that a packing depends on, and there are no more lengths
than the capacity. So the driver packs those counts, however many documents they stand for:

1. Long pieces are sorted by length, cut into groups of equal size and rounded up to the longest of their
   group, which leaves few sizes.
2. For these sizes a linear program, solved by column generation, finds which combinations fill sequences
   best and how often to use each.
3. The real pieces take the places of the rounded ones, all but the shortest of each combination.
4. Everything left over, and all short pieces, go where they fit best, the longest first.

The result is a list of runs: pieces of one length that fill consecutive sequences alike. Each piece finds
its place from its length and its rank among the pieces of that length, without moving anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapmap.llm.token_files import encode_slices
from gapmap.storage import run_folder, write_and_reload

#: Sizes that lengths are rounded to at most, and the share of the capacity above which a piece is long.
SIZES = 96
LONG = 1 / 4



def _best_combination(worth: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size make the most valuable sequence."""
    best, taken = np.zeros(capacity + 1), np.zeros((len(sizes), capacity + 1), dtype=np.int64)
    for i, (value, size) in enumerate(zip(worth, sizes)):
        before = best.copy()
        for n in range(1, capacity // size + 1):
            offer = before[: capacity + 1 - n * size] + n * value
            better = offer > best[n * size :] + 1e-12
            best[n * size :][better], taken[i, n * size :][better] = offer[better], n
    room, chosen = capacity, np.zeros(len(sizes))
    for i in range(len(sizes) - 1, -1, -1):
        chosen[i] = taken[i, room]
        room -= taken[i, room] * sizes[i]
    return chosen


def _combinations(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """(how many of each size, in how many sequences), covering nearly all that is wanted."""
    basis = np.diag((capacity // sizes).astype(float))
    costs = np.ones(len(sizes))
    for _ in range(40 * len(sizes)):
        worth = np.linalg.solve(basis.T, costs)
        if worth.min() < -1e-9:  # more of a size than wanted does no harm
            entering, cost = -np.eye(len(sizes))[worth.argmin()], 0.0
        else:
            entering, cost = _best_combination(worth, sizes, capacity), 1.0
            if worth @ entering <= 1 + 1e-7:
                break
        amounts, change = np.linalg.solve(basis, wanted), np.linalg.solve(basis, entering)
        steps = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, steps.argmin()], costs[steps.argmin()] = entering, cost
    amounts = np.linalg.solve(basis, wanted)
    return [(basis[:, i].astype(int), int(n + 1e-6)) for i, n in enumerate(amounts) if costs[i] and n >= 1]


class _Plan:
    """Runs of sequences that are filled alike, by the room left in them."""

    def __init__(self, counts: np.ndarray) -> None:
        self.capacity = len(counts) - 1
        self.left = counts.astype(np.int64)
        self.placed = np.zeros_like(self.left)
        self.sequences = 0
        self.rooms: list[list[tuple[int, int]]] = [[] for _ in counts]
        self.runs: list[tuple[int, int, int, int, int]] = []

    def put(self, length: int, first: int, sequences: int, each: int, offset: int) -> None:
        """Puts `each` pieces of a length into every one of some consecutive sequences."""
        self.runs.append((length, int(self.placed[length]), first, each, offset))
        self.placed[length] += sequences * each
        self.left[length] -= sequences * each

    def open(self, sequences: int) -> int:
        self.sequences += sequences
        return self.sequences - sequences

    def combine(self, sizes: np.ndarray, group_of: list[list[int]], combination: np.ndarray, times: int) -> None:
        """Fills `times` new sequences with real pieces in the place of the rounded ones."""
        runs = [(self.open(times), times, 0)]
        for size in np.repeat(np.arange(len(sizes)), combination)[:-1]:
            after, lengths = [], iter(group_of[size])
            length = next(lengths, None)
            for first, many, used in runs:
                while many and length is not None:
                    n = int(min(many, self.left[length]))
                    if n:
                        self.put(length, first, n, 1, used)
                        after.append((first, n, used + length))
                        first, many = first + n, many - n
                    else:
                        length = next(lengths, None)
                if many:
                    after.append((first, many, used))
            runs = after
        for first, many, used in runs:
            self.rooms[self.capacity - used].append((first, many))

    def fit_best(self, length: int) -> None:
        """Puts all pieces of a length where the least room remains, and the rest into new sequences."""
        for room in range(length, self.capacity + 1):
            if not self.left[length]:
                return
            waiting, self.rooms[room] = self.rooms[room], []
            for first, many in waiting:
                self._fill(length, room, first, many)
        if self.left[length]:
            many = -(-int(self.left[length]) // (self.capacity // length))
            self._fill(length, self.capacity, self.open(many), many)

    def _fill(self, length: int, room: int, first: int, many: int) -> None:
        each = room // length
        full = int(min(many, self.left[length] // each))
        for n, of in ((full, each), (int(full < many), int(min(each, self.left[length] - full * each)))):
            if n and of:
                self.put(length, first, n, of, self.capacity - room)
                self.rooms[room - of * length].append((first, n))
                first, many = first + n, many - n
        if many:
            self.rooms[room].append((first, many))


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Packs counts[n] pieces of each length n into as few sequences as it can.

    The capacity is the greatest length, len(counts) - 1. Returns rows (length, rank, sequence, each,
    offset), sorted: from that rank on, the pieces of that length fill the sequences from that one on,
    `each` at a time, starting at that offset.
    """
    plan = _Plan(counts)
    capacity = plan.capacity
    long = np.arange(capacity - 1, int(capacity * LONG), -1)
    long = long[counts[long] > 0]
    if len(long):
        ranks = np.cumsum(counts[long]) - counts[long]
        group = ranks // max(1, -(-int(counts[long].sum()) // SIZES))
        groups = [long[group == g] for g in np.unique(group)]
        sizes = np.array([g[0] for g in groups])
        wanted = np.array([counts[g].sum() for g in groups], dtype=float)
        lengths = [list(map(int, g)) for g in groups]
        for combination, times in _combinations(sizes, wanted, capacity):
            plan.combine(sizes, lengths, combination, times)
    for length in np.flatnonzero(plan.left)[::-1]:
        plan.fit_best(int(length))
    return np.array(sorted(plan.runs), dtype=np.int64).reshape(-1, 5)


def _ranks(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Each piece's number among the pieces of its length, counting on from those already seen."""
    order = np.argsort(lengths, kind="stable")
    ranked = lengths[order]
    ranks = np.empty(len(lengths), dtype=np.int64)
    ranks[order] = seen[ranked] + np.arange(len(ranked)) - np.searchsorted(ranked, ranked)
    seen += np.bincount(lengths, minlength=len(seen))
    return ranks


def write_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes every whole text, ends it with `end_id`, cuts it into pieces of `capacity` tokens, and stores them.

    Returns per piece the id, piece (from 0), start (tokens of the text before it), length and token_ids, and
    which one of its length it is (`number`) in its `block` of the table. Only the last piece of a text may be
    shorter than the capacity. A null text counts as empty; every row is encoded, repeated ones too.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    chosen = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for ids, tokens, bounds in encode_slices(batches, definition, end_id):
            sizes = np.diff(bounds)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            columns = {
                "id": ids.take(pa.array(row)),
                "piece": pa.array(piece.astype(np.int32)),
                "start": pa.array(start),
                "length": pa.array(length.astype(np.int32)),
                "token_ids": pa.ListArray.from_arrays(pa.array(np.append(bounds[row] + start, bounds[-1]), pa.int32()), pa.array(tokens)),
                "block": pa.array(np.full(len(row), block, np.int32)),
                "number": pa.array(_ranks(length, seen)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    kind = chosen.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length int, token_ids array<int>, block int, number long"
    pieces = write_and_reload(chosen.mapInArrow(cut, schema), run_folder(docs.sparkSession, "token-pieces"))
    return pieces.withColumnRenamed("id", id_column)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds sequence_id and offset: the sequence that holds each piece, and its place there.

    Sequences are filled from 0 on without gaps. `pieces` has the columns length (1 to `capacity`), block and
    number that `write_pieces` gives; others stay as they are, except that block and number are dropped.
    """
    per_block = pieces.groupBy("length", "block").agg(F.count(F.lit(1)).alias("pieces"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in per_block.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():  # one row per length
        counts[row["length"]] = row["pieces"]
    # a few runs per length, whatever the number of pieces
    runs = pieces.sparkSession.sparkContext.broadcast(plan_sequences(counts))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        lengths, firsts, sequences, each, offsets = runs.value.T
        length, rank = length.to_numpy().astype(np.int64), rank.to_numpy()
        run = np.searchsorted((lengths << 48) + firsts, (length << 48) + rank, side="right") - 1
        further = rank - firsts[run]
        found = [sequences[run] + further // each[run], offsets[run] + further % each[run] * length]
        return pa.StructArray.from_arrays([pa.array(f) for f in found], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = per_block.select("length", "block", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("_before"))
    placed = pieces.join(begins, ["length", "block"]).withColumn("_place", place("length", F.col("_before") + F.col("number")))
    return placed.select(*(F.col(f"`{c}`") for c in pieces.columns if c not in ("block", "number")), "_place.sequence_id", "_place.offset")


def join_sequences(packed: DataFrame) -> DataFrame:
    """The token sequences themselves: sequence_id and token_ids, at most the capacity of each."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(pieces, lambda p: p["token_ids"])).alias("token_ids"))
