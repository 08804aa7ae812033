"""Near-duplicate vectors through an inverted multi-index.

Vectors are cut in half and each half has a codebook of its own, so that a few centroids per half give
a fine grid of cells. A vector lives in one cell and looks for neighbours in the cells around it, in
order of how near they can come to it, until the chance that a neighbour lies further on is small. The
neighbours found are then checked by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapmap.llm.groups import connected_components, in_blocks
from gapmap.storage import run_folder, write_and_reload

#: Distinct vectors that the codebooks are fitted on at most.
SAMPLE_ROWS = 10_000
#: Vectors compared at a time with as many others.
BLOCK = 512
#: How many standard deviations of a neighbour's offset, along the line between two centroids, the
#: search covers. The recall measured against brute force is over 0.999.
REACH = 4.0

_PLACED = "label long, cell int, home boolean, node binary, copies long, vector binary"


def _identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names each usable vector by its label and values; the others get no name."""
    for batch in batches:
        nodes, vectors = [], []
        for label, vector in zip(batch.column(1).to_pylist(), batch.column(2)):
            values = None
            if label is not None and vector.is_valid and not vector.values.null_count:
                values = vector.values.to_numpy().astype(np.float64) + 0.0  # one zero only
            usable = values is not None and len(values) and np.isfinite(values).all() and values.any()
            data = values.tobytes() if usable else None
            vectors.append(data)
            nodes.append(blake2b(data, digest_size=16, salt=int(label).to_bytes(8, "little", signed=True)).digest() if usable else None)
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(nodes, pa.binary()), pa.array(vectors, pa.binary())], ["id", "label", "node", "vector"])


def _unit(data: list[bytes]) -> np.ndarray:
    vectors = np.frombuffer(b"".join(data), dtype=np.float64).reshape(len(data), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Centroids by k-means from evenly spread starting points."""
    points = np.unique(points, axis=0)
    centroids = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)]
    for _ in range(12):
        nearest = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(counts, sums / np.maximum(counts, 1), centroids)
    return np.unique(centroids, axis=0)


def _distances(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each point, and how far the point is from the region of every centroid."""
    squares = (points**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * points @ centroids.T
    nearest = squares.argmin(axis=1)
    apart = np.linalg.norm(centroids[nearest][:, None] - centroids[None], axis=2)
    nearer = squares[np.arange(len(points)), nearest][:, None]
    return nearest, np.divide(squares - nearer, 2 * apart, out=np.zeros_like(squares), where=apart > 0)


def _cells(vectors: np.ndarray, codebooks: list[np.ndarray], reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Home cell of each vector; and (vector, cell) of all cells within reach, nearest first."""
    half = codebooks[0].shape[1]
    (first, near_first), (second, near_second) = (_distances(part, book) for part, book in zip((vectors[:, :half], vectors[:, half:]), codebooks))
    away = (near_first[:, :, None] ** 2 + near_second[:, None, :] ** 2).reshape(len(vectors), -1)
    row, cell = np.nonzero(away <= reach**2)
    order = np.lexsort((away[row, cell], row))
    return first * len(codebooks[1]) + second, row[order], cell[order]


def _linked_groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Connected groups of a block of links between rows and columns, as one number per row and column."""
    rows, columns = np.arange(linked.shape[0]), np.full(linked.shape[1], linked.shape[0])
    while True:
        columns = np.minimum(columns, np.where(linked, rows[:, None], linked.shape[0]).min(axis=0, initial=linked.shape[0]))
        spread = np.minimum(rows, np.where(linked, columns, linked.shape[0]).min(axis=1, initial=linked.shape[0]))
        if (spread == rows).all():
            return rows, columns
        rows = spread


def link_vectors(table: DataFrame, cosine: float, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Links vectors of equal label whose cosine is at least `cosine`; one row per input row.

    Returns the id, n_links (other rows linked directly), component_id (smallest id reachable by links,
    its own included) and kept (whether that is its own id). Vectors that are null, zero or hold null or
    non-finite components, and those without label, link with nothing. Equal vectors are compared once.
    """
    spark = table.sparkSession
    chosen = table.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{label_column}`").cast("long").alias("label"), F.col(f"`{vector_column}`").alias("vector"))
    kind = chosen.schema["id"].dataType.simpleString()
    rows = write_and_reload(chosen.mapInArrow(_identify, f"id {kind}, label long, node binary, vector binary"), run_folder(spark, "vectors"))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("least"), F.first("vector").alias("vector")
    )
    nodes = write_and_reload(nodes, run_folder(spark, "distinct-vectors"))
    sizes = nodes.groupBy(F.length("vector").alias("size")).agg(F.count(F.lit(1)).alias("rows")).collect()  # a row per dimension
    links = [_link_equal_sizes(nodes.where(F.length("vector") == s["size"]), s["size"] // 8, s["rows"], cosine) for s in sizes]
    found = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if links:
        pairs = links[0]
        for more in links[1:]:
            pairs = pairs.unionByName(more)
        pairs = write_and_reload(pairs, run_folder(spark, "vector-links"))
        counts = pairs.groupBy("node").agg(F.sum("links").alias("links"))
        groups = connected_components(pairs.select(F.col("node").alias("a"), F.col("root").alias("b")))
        labelled = nodes.select("node", "copies", "least").join(counts, "node", "left").join(groups, "node", "left")
        labelled = labelled.withColumn("component", F.coalesce("component", "node"))
        smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
        labelled = labelled.join(smallest, "component").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
        found = rows.join(labelled, "node", "left").select(
            "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
        )
    return found.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", id_column)


def _link_equal_sizes(nodes: DataFrame, dimensions: int, rows: int, cosine: float) -> DataFrame:
    """(node, root, links): the copies each vector links with, and a vector of the same linked group."""
    sample = [bytes(r["vector"]) for r in nodes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE_ROWS).select("vector").collect()]
    half = max(1, dimensions // 2)
    points = _unit(sample)
    size = int(min(512, max(1, math.sqrt(rows) / 12)))
    codebooks = [_codebook(points[:, :half], size), _codebook(points[:, half:], size) if dimensions > 1 else np.zeros((1, 0))]
    # a neighbour is off by this much along any one direction, on average over directions
    reach = REACH * math.sqrt(max(0.0, 2 - 2 * cosine) / dimensions) + 1e-6

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, len(b), BLOCK)):
            home, row, cell = _cells(_unit(batch.column(3).to_pylist()), codebooks, reach)
            row, cell = np.concatenate([np.arange(len(home)), row]), np.concatenate([home, cell]).astype(np.int32)
            at_home = np.arange(len(row)) < len(home)
            label, node, copies, vector = (c.take(pa.array(row)) for c in batch.columns)
            yield pa.RecordBatch.from_arrays([label, pa.array(cell), pa.array(at_home), node, copies, vector], [c.split()[0] for c in _PLACED.split(", ")])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seekers, homes in zip(batch.column(0), batch.column(1)):
                (names, _, left), (others, copies, right) = ([side.values.field(i).to_pylist() for i in range(3)] for side in (seekers, homes))
                linked = _unit(left) @ _unit(right).T >= cosine
                linked &= np.array(names, dtype=object)[:, None] != np.array(others, dtype=object)
                counts = linked @ np.array(copies)
                group, other_group = _linked_groups(linked)
                some, other_some = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                out = [(names[i], names[group[i]], int(counts[i])) for i in some] + [(others[i], names[other_group[i]], 0) for i in other_some]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.binary(), pa.int64()))], ["node", "root", "links"])

    placed = nodes.select("label", "node", "copies", "vector").mapInArrow(place, _PLACED)
    placed = write_and_reload(placed, run_folder(nodes.sparkSession, "vector-cells"))
    sides = [in_blocks(placed.where(F.col("home") == home), ["label", "cell"], "node", ["node", "copies", "vector"], BLOCK) for home in (False, True)]
    pairs = sides[0].withColumnRenamed("members", "seekers").join(sides[1], ["label", "cell"]).select("seekers", "members")
    return pairs.mapInArrow(compare, "node binary, root binary, links long")
