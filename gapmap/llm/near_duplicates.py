"""Near-duplicate texts: banded MinHash candidates, sequential Bayesian pruning, exact verification.

Texts with equal shingle sets are one node. Nodes that agree in a whole band of their signatures share a
bucket. Instead of comparing all pairs of a bucket, every member is first compared with the member that
is most central, which joins most groups at once. Members still apart from the rest of their bucket then
try the most similar member of each other group. What remains apart is compared block by block, and a
block gives only the links that join groups. So the pairs handed on never outgrow the members.

A comparison reads both signatures batch by batch and gives up as soon as the posterior probability of
the wanted similarity falls under `MISS`. Pairs that last are verified on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapmap.llm.groups import connected_components, in_blocks
from gapmap.llm.words import UNSPACED, distinct, hash_words, mix, ngrams
from gapmap.storage import run_folder, write_and_reload

#: A signature is BANDS times ROWS minimum hashes. At a similarity of 0.85 two texts share no band with
#: a probability of 0.00001, at 0.8 with one of 0.0007.
BANDS, ROWS = 24, 6
#: What is kept of a minimum hash. Two that differ look equal once in 65536 times, which only adds a candidate.
SIGNATURE_TYPE = np.uint16
#: Minimum hashes compared before the next look at the posterior, and the chance of giving up wrongly.
BATCH, MISS = 16, 1e-5
#: Members of a bucket compared at a time with four times as many others, and the bytes of a shingle set
#: that count as one more member.
BLOCK, SET_BYTES = 64, 1 << 14
#: Marks the texts whose full sets a verification needs, as a set of this many bits.
MARK_BITS = 24

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """(text, sorted distinct shingle hashes), text by text."""
    for at, words in hash_words(texts, UNSPACED):
        sets = distinct(ngrams(words, n, short_as_one=True))
        for i in range(len(sets)):
            yield at + i, sets.hashes[sets.bounds[i] : sets.bounds[i + 1]]


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_SEEDS), ~np.uint64(0))
    for part in np.array_split(shingles, len(shingles) // 8192 + 1):
        np.minimum(least, (part[None, :] * _SEEDS[:, None] ^ part[None, :] >> np.uint64(31)).min(axis=1), out=least)
    return (mix(least) >> np.uint64(48)).astype(SIGNATURE_TYPE)


def _mark(node: bytes, number: int) -> int:
    """Which mark stands for a text, by its set and its place among equal sets."""
    return int.from_bytes(blake2b(node, digest_size=8, salt=(number & (1 << 63) - 1).to_bytes(8, "little")).digest()[:4], "little") >> 32 - MARK_BITS


def _batches_needed(similarity: float) -> np.ndarray:
    """Fewest agreeing hashes, after each batch, with which a pair stays in the running."""
    grid = (np.arange(2000) + 0.5) / 2000
    needed = []
    for seen in range(BATCH, BANDS * ROWS + 1, BATCH):
        for agreeing in range(seen + 1):
            log_density = agreeing * np.log(grid) + (seen - agreeing) * np.log1p(-grid)
            density = np.exp(log_density - log_density.max())
            if density[grid >= similarity].sum() / density.sum() >= MISS:
                needed.append(agreeing)
                break
    return np.array(needed)


def _promising(left: np.ndarray, right: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Which rows of two equally long lists of signatures may be as similar as wanted."""
    going, agreeing = np.arange(len(left)), np.zeros(len(left), dtype=np.int64)
    for k, least in enumerate(needed):
        part = slice(k * BATCH, (k + 1) * BATCH)
        agreeing[going] += (left[going, part] == right[going, part]).sum(axis=1)
        going = going[agreeing[going] >= least]
    return going


def _read_signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=SIGNATURE_TYPE).reshape(-1, BANDS * ROWS)


class _Comparison:
    """Everything that comparing pairs of one corpus needs."""

    def __init__(self, texts: DataFrame, nodes: DataFrame, shingle_words: int, similarity: float) -> None:
        self.texts, self.nodes, self.shingle_words, self.similarity = texts, nodes, shingle_words, similarity

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of nodes that are as similar as wanted."""
        return self.verified(self.pruned(pairs))

    def pruned(self, pairs: DataFrame) -> DataFrame:
        needed = _batches_needed(self.similarity)

        def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                going = _promising(_read_signatures(batch.column(2)), _read_signatures(batch.column(3)), needed)
                yield batch.select(["a", "b"]).take(pa.array(going))

        return self._with_both(pairs, self.nodes.select("node", "signature"), "signature").mapInArrow(prune, "a binary, b binary")

    def full_sets(self, wanted: DataFrame) -> DataFrame:
        """(node, shingles) of the wanted nodes, and of a few more, from their whole texts."""
        n = self.shingle_words
        wanted = self.nodes.join(wanted.select("node").distinct(), "node", "left_semi")
        wanted = wanted.select(F.expr("mark div 64").alias("word"), F.expr("shiftleft(1L, mark % 64)").alias("bit"))
        words = wanted.groupBy("word").agg(F.bit_or("bit").alias("bits")).collect()  # at most 2**MARK_BITS bits
        marks = np.zeros((1 << MARK_BITS) // 64, dtype=np.int64)
        marks[[w["word"] for w in words]] = [w["bits"] for w in words]
        marked = wanted.sparkSession.sparkContext.broadcast(np.unpackbits(marks.view(np.uint8), bitorder="little").astype(bool))

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                numbers = batch.column(1).to_pylist()
                found = []
                for i, shingles in _shingles(batch.column(0), n):
                    if len(shingles):
                        node = blake2b(shingles.tobytes(), digest_size=16).digest()
                        if marked.value[_mark(node, numbers[i])]:
                            found.append((node, shingles.tobytes()))
                    if found and (len(found) == 256 or i == len(numbers) - 1):
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*found)], ["node", "shingles"])
                        found = []

        return self.texts.mapInArrow(read, "node binary, shingles binary")

    def verified(self, pairs: DataFrame) -> DataFrame:
        similarity = round(100 * self.similarity)
        pairs = write_and_reload(pairs, run_folder(pairs.sparkSession, "candidates"))

        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                linked = []
                for left, right in zip(batch.column(2), batch.column(3)):
                    a, b = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (left, right))
                    places = np.minimum(np.searchsorted(a, b), len(a) - 1)
                    common = int((a[places] == b).sum())
                    linked.append(100 * common >= similarity * (len(a) + len(b) - common))
                yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

        sets = self.full_sets(pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))))
        links = self._with_both(pairs, sets, "shingles").mapInArrow(verify, "a binary, b binary")
        return write_and_reload(links.distinct(), run_folder(pairs.sparkSession, "links"))

    @staticmethod
    def _with_both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col(column).alias(f"{column}_{end}")), end)
        return pairs.select("a", "b", f"{column}_a", f"{column}_b")


def _pair(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def find_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups texts whose sets of word shingles have the given Jaccard similarity or more.

    Returns per input row the id, n_shingles, component_id (smallest id of the group) and kept (whether
    that is its own id). Words are separated by white space and A-Z count as a-z; a text of fewer words
    than a shingle is one shingle. Texts without words are grouped with nothing, nor are null ones.
    """
    spark = docs.sparkSession
    chosen = docs.select(F.col(f"`{text_column}`").alias("text"), F.coalesce(F.xxhash64(f"`{id_column}`"), F.lit(0)).alias("number"), F.col(f"`{id_column}`").alias("id"))
    kind = chosen.schema["id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(1).to_pylist()
            rows = []
            for i, shingles in _shingles(batch.column(0), shingle_words):
                node = blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None
                rows.append((len(shingles), node, _signature(shingles).tobytes() if node else None, _mark(node, numbers[i]) if node else None))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.int32()))] if rows else []
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(2), *columns], ["id", "n_shingles", "node", "signature", "mark"])

    sketches = chosen.mapInArrow(sketch, f"id {kind}, n_shingles long, node binary, signature binary, mark int")
    sketches = write_and_reload(sketches, run_folder(spark, "sketches"))
    # of equal sets any one stands for all; its mark says which text to read for the full set
    nodes = sketches.where("node is not null").groupBy("node").agg(
        F.min("id").alias("least"), F.max("mark").alias("mark"), F.first("signature").alias("signature")
    )
    nodes = write_and_reload(nodes, run_folder(spark, "distinct-sets"))
    comparison = _Comparison(chosen.select("text", "number"), nodes, shingle_words, similarity)

    def band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = _read_signatures(batch.column(1)).reshape(-1, BANDS, ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
            for k in range(ROWS):
                keys = mix(keys * np.uint64(31) + bands[:, :, k])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), BANDS)))], ["key", "node"])

    bands = nodes.select("node", "signature").mapInArrow(band_keys, "key long, node binary")
    crowded = bands.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    buckets = write_and_reload(bands.join(crowded, "key"), run_folder(spark, "buckets"))
    # the most central member of a bucket is the one whose other buckets are the fullest
    fullness = buckets.groupBy("node").agg(F.sum(F.log2("members")).alias("fullness"))
    centres = buckets.join(fullness, "node").groupBy("key").agg(F.max(F.struct("fullness", "node")).alias("centre"))
    stars = buckets.join(centres.select("key", F.col("centre.node").alias("centre")), "key").where("node != centre")
    links = comparison.links(stars.select(*_pair(F.col("node"), F.col("centre"))).distinct())
    groups = connected_components(links)

    def still_apart(groups: DataFrame) -> DataFrame:
        """Buckets whose members are not all in one group, with the largest group of each."""
        placed = buckets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).where("members > 2")
        shares = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("share"))
        mains = shares.groupBy("key").agg(F.max(F.struct("share", "component")).alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
        apart = placed.join(mains.select("key", F.col("main.component").alias("main")), "key").select("key", "node", "component", "main")
        return write_and_reload(apart, run_folder(spark, "apart"))

    signatures = nodes.select("node", "signature")
    closest = _compare_blocks(still_apart(groups).join(signatures, "node"), _closest(similarity))
    links = links.unionByName(comparison.verified(closest.distinct()))
    apart = still_apart(connected_components(links))
    if not apart.isEmpty():
        sets = comparison.full_sets(apart).dropDuplicates(["node"])
        links = links.unionByName(_compare_blocks(apart.join(signatures, "node").join(sets, "node"), _joining(similarity)))
    groups = connected_components(links)

    labelled = nodes.select("node", "least").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    labelled = labelled.join(smallest, "component").select("node", "component_id")
    found = sketches.select("id", "n_shingles", "node").join(labelled, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    found = found.select("id", "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", id_column)


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The rows of `docs` without near duplicates: of each group the row with the smallest id stays.

    Rows with equal id and text count as one; texts without words all stay. `options` are those of
    `find_near_duplicates`.
    """
    key = F.struct(F.col(f"`{id_column}`").alias("id"), F.xxhash64(f"`{text_column}`").alias("text"))
    keyed = docs.withColumn("_copy", key)
    kept = find_near_duplicates(keyed, id_column="_copy", text_column=text_column, **options).where("kept")
    return keyed.join(kept.select("_copy"), "_copy", "left_semi").dropDuplicates(["_copy"]).drop("_copy")


def _compare_blocks(members: DataFrame, compare: Callable[[pa.Array, pa.Array], list[tuple[bytes, bytes]]]) -> DataFrame:
    """Pairs that `compare` finds between members outside their bucket's main group and all others."""
    columns = [c for c in ("node", "component", "signature", "shingles") if c in members.columns]
    weight = 1 + F.length("shingles") / SET_BYTES if "shingles" in columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for strays, others in zip(batch.column(0), batch.column(1)):
                pairs = [sorted(pair) for pair in compare(strays.values, others.values)]
                if pairs:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*pairs)], ["a", "b"])

    strays = in_blocks(members.where("component != main"), ["key"], "node", columns, BLOCK, weight).withColumnRenamed("members", "strays")
    blocks = strays.join(in_blocks(members, ["key"], "node", columns, 4 * BLOCK, weight), "key")
    return blocks.select("strays", "members").mapInArrow(run, "a binary, b binary")


def _promising_pairs(strays: pa.Array, others: pa.Array, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(stray, other, agreeing hashes) of pairs from different groups that may be as similar as wanted."""
    parts, own = zip(*((np.array(side.field(1).to_pylist(), dtype=object), _read_signatures(side.field(2))) for side in (strays, others)))
    i, j = np.nonzero(parts[0][:, None] != parts[1])
    found = _promising(own[0][i], own[1][j], needed)
    i, j = i[found], j[found]
    return i, j, (own[0][i] == own[1][j]).sum(axis=1)


def _closest(similarity: float):
    """Finds the most promising member of each other group for every stray."""
    needed = _batches_needed(similarity)

    def compare(strays: pa.Array, others: pa.Array) -> list[tuple[bytes, bytes]]:
        names, other_names, groups = strays.field(0).to_pylist(), others.field(0).to_pylist(), others.field(1).to_pylist()
        i, j, agreeing = _promising_pairs(strays, others, needed)
        best: dict[tuple[int, bytes], int] = {}
        for k in np.argsort(agreeing, kind="stable"):
            best[i[k], groups[j[k]]] = j[k]
        return [(names[a], other_names[b]) for (a, _), b in best.items()]

    return compare


def _joining(similarity: float):
    """Finds links between full shingle sets, but only those that join groups not yet joined by another."""
    needed, percent = _batches_needed(similarity), round(100 * similarity)

    def compare(strays: pa.Array, others: pa.Array) -> list[tuple[bytes, bytes]]:
        i, j, _ = _promising_pairs(strays, others, needed)
        if not len(i):
            return []
        (rows, i), (columns, j) = np.unique(i, return_inverse=True), np.unique(j, return_inverse=True)
        sides = [side.take(pa.array(chosen)) for side, chosen in ((strays, rows), (others, columns))]
        sets = [[np.frombuffer(s, dtype=np.uint64) for s in side.field(3).to_pylist()] for side in sides]
        common, (a, b) = _common(*sets), (np.array([len(s) for s in side]) for side in sets)
        linked = 100 * common >= percent * (a[:, None] + b - common)
        names, groups = zip(*((side.field(0).to_pylist(), side.field(1).to_pylist()) for side in sides))
        joined: dict[bytes, bytes] = {}

        def group(of: bytes) -> bytes:
            while of in joined:
                of = joined[of]
            return of

        links = []
        for x, y in zip(*(side[linked[i, j]] for side in (i, j))):
            one, other = group(groups[0][x]), group(groups[1][y])
            if one != other:
                joined[one] = other
                links.append((names[0][x], names[1][y]))
        return links

    return compare


def _common(left: list[np.ndarray], right: list[np.ndarray], width: int = 1 << 14) -> np.ndarray:
    """How many elements each set on the left shares with each one on the right."""
    known = np.intersect1d(np.concatenate(left), np.concatenate(right))
    common = np.zeros((len(left), len(right)), dtype=np.int64)
    for first in range(0, len(known), width):
        part = known[first : first + width]
        marks = []
        for side in (left, right):
            held = np.zeros((len(side), len(part)), dtype=np.float32)
            for row, elements in enumerate(side):
                elements = elements[np.searchsorted(elements, part[0]) : np.searchsorted(elements, part[-1], side="right")]
                places = np.searchsorted(part, elements)
                held[row, places[part[places] == elements]] = 1
            marks.append(held)
        common += (marks[0] @ marks[1].T).astype(np.int64)
    return common
