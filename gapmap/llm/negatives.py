"""Hard negatives for contrastive training, mined with exact scores.

Vectors are turned into whole numbers, so that scores are exact on every machine. A matrix product in single
precision is fast but exact only for small numbers; therefore the vectors are reduced modulo a few small
primes, multiplied once per prime, and the signed scores put together again by the Chinese remainder theorem.

Seekers meet all rows block by block. A block gives each seeker its best few rows within the window of
scores that it asks for, and only those are compared between blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapmap.storage import run_folder, write_and_reload

#: The greatest primes of which 64 products of remainders still add up exactly in single precision.
PRIMES = (1021, 1019, 1013, 1009, 997, 991)
PRODUCTS = 64
#: Squared length from which on a vector of whole numbers is too long for exact scores.
TOO_LONG = 2.0**55

#: Rows and seekers in a block, and how many seekers are scored at a time.
ROWS, SEEKERS, AT_ONCE = 8192, 1024, 128

_LOWEST, _HIGHEST = -(1 << 62), 1 << 62


def _near_zero(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -prime / 2 and prime / 2."""
    remainders = values % prime
    return remainders - prime * (remainders > prime // 2)


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two matrices of whole numbers, whose rows are not `TOO_LONG`."""
    longest = [float((side.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for side in (left, right)]
    reach = 2 * np.sqrt(longest[0] * longest[1]) + 2
    scores, modulus = np.zeros((len(left), len(right)), dtype=np.int64), 1
    for prime in PRIMES:
        a, b = (_near_zero(side, prime).astype(np.float32) for side in (left, right))
        sums = np.zeros(scores.shape, dtype=np.int64)
        for k in range(0, left.shape[1], PRODUCTS):
            sums += (a[:, k : k + PRODUCTS] @ b[:, k : k + PRODUCTS].T).astype(np.int64)
        digit = (sums - scores) % prime * pow(modulus, -1, prime)
        scores += _near_zero(digit, prime) * modulus
        modulus *= prime
        if modulus > reach:
            break
    return scores


def _best(scores: np.ndarray, fits: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the n highest fitting scores of each row; of equal ones the first."""
    if scores.shape[1] > n:
        masked = np.where(fits, scores, _LOWEST - 1)
        fits = fits & (masked >= np.partition(masked, -n, axis=1)[:, -n :].min(axis=1, keepdims=True))
    row, column = np.nonzero(fits)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    few = np.arange(len(row)) - np.searchsorted(row, row) < n
    return row[few], column[few]


def _to_whole_numbers(scale: int):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = []
            for vector in batch.column(2):
                whole = None
                if vector.is_valid and len(vector) and not vector.values.null_count:
                    scaled = np.floor(scale * vector.values.to_numpy(zero_copy_only=False).astype(np.float64))
                    if (scaled**2).sum() < TOO_LONG:  # also false for NaN
                        whole = scaled.astype(np.int32).tobytes()
                data.append(whole)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], batch.column(3), pa.array(data, pa.binary())], ["id", "label", "anchor", "data"])

    return convert


def _matrix(data: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(data.to_pylist()), dtype=np.int32).reshape(len(data), -1).astype(np.int64)


def _best_rows(seekers: DataFrame, rows: DataFrame, same_label: bool, n: int) -> DataFrame:
    """The n rows of highest score for each seeker, of its own label or of all others: seeker, rank, id and score.

    A seeker (a struct) asks for scores from `low` to `high` and is never given its own id.
    """
    kind = rows.schema["id"].dataType.simpleString()
    seeker_kind = seekers.schema["seeker"].dataType.simpleString()
    blocks = -(-rows.count() // ROWS) or 1
    groups = -(-seekers.count() // SEEKERS) or 1
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    packed = rows.groupBy(F.length("data").alias("size"), block.alias("block")).agg(F.sort_array(F.collect_list(F.struct("id", "label", "data"))).alias("rows"))
    asking = seekers.groupBy(F.length("data").alias("size"), F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group")).agg(
        F.sort_array(F.collect_list(F.struct("id", "label", "data", "low", "high", "seeker"))).alias("seekers")
    )
    # every group of seekers visits every block of rows
    visits = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(packed, ["size", "block"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, given in zip(batch.column(0), batch.column(1)):
                asked, (ids, labels, data) = asked.values, given.values.flatten()
                names, labels, vectors = ids.to_numpy(zero_copy_only=False), labels.to_numpy(), _matrix(data)
                for part in (asked.slice(i, AT_ONCE) for i in range(0, len(asked), AT_ONCE)):
                    own, label, data, low, high, seeker = part.flatten()
                    own = own.to_numpy(zero_copy_only=False)
                    _, first, which = np.unique(own, return_index=True, return_inverse=True)
                    scores = exact_scores(_matrix(data.take(pa.array(first))), vectors)[which]
                    fits = (scores >= low.to_numpy()[:, None]) & (scores <= high.to_numpy()[:, None]) & (own[:, None] != names)
                    fits &= (label.to_numpy()[:, None] == labels) == same_label
                    row, column = _best(scores, fits, n)
                    yield pa.RecordBatch.from_arrays([seeker.take(pa.array(row)), ids.take(pa.array(column)), pa.array(scores[row, column])], ["seeker", "id", "score"])

    found = visits.select("seekers", "rows").mapInArrow(compare, f"seeker {seeker_kind}, id {kind}, score long")
    ranked = Window.partitionBy("seeker").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= n)


def mine_hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Rows of other labels that are nearly as close to an anchor as its positives are.

    A component x counts as floor(scale * x), and a score is an inner product. An anchor's positives are the
    rows of its label with the highest scores. For each of them the negatives are the highest scores of other
    labels from percent[0] to percent[1] percent of the positive's. Equal scores go by id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows take no
    part if their id, label or vector is null, or if the vector is empty, `TOO_LONG` or holds a null or
    non-finite component. Of rows with equal ids, the least by label and values counts. Only vectors of equal
    size are compared.
    """
    spark = table.sparkSession
    chosen = table.select(
        F.col(f"`{id_column}`").alias("id"),
        F.col(f"`{label_column}`").cast("long").alias("label"),
        F.col(f"`{vector_column}`").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).where("id is not null and label is not null")
    kind = chosen.schema["id"].dataType.simpleString()
    usable = chosen.mapInArrow(_to_whole_numbers(scale), f"id {kind}, label long, anchor boolean, data binary").where("data is not null")
    rows = usable.groupBy("id").agg(F.min(F.struct("label", "data", "anchor")).alias("row")).select("id", "row.*")
    rows = write_and_reload(rows, run_folder(spark, "whole-vectors"))

    anchors = rows.where("anchor").withColumns({"low": F.lit(_LOWEST), "high": F.lit(_HIGHEST), "seeker": F.struct("id")})
    closest = _best_rows(anchors, rows, True, positives)
    closest = closest.select(F.col("seeker.id").alias("id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    closest = write_and_reload(closest, run_folder(spark, "positives"))

    bounds = [F.expr(f"-((-{percent[0]} * positive_score - pmod(-{percent[0]} * positive_score, 100)) div 100)"), F.expr(f"({percent[1]} * positive_score - pmod({percent[1]} * positive_score, 100)) div 100")]
    seekers = rows.where("anchor").join(closest, "id").withColumns({"low": bounds[0], "high": bounds[1], "seeker": F.struct("id", "positive_id", "positive_score")})
    found = _best_rows(seekers, rows, False, negatives)
    return found.select(
        F.col("seeker.id").alias("anchor_id"),
        "seeker.positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "seeker.positive_score",
        F.col("score").alias("negative_score"),
    )
