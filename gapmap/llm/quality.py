"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

A text's features are its words and word pairs and the runs of marks between words and pairs of those,
each as its share of the text. A word that repeats the one before it counts as a repetition instead of
as itself. Features are hashed into a fixed number of weights, so a score is a sparse dot product: the
mean weight of what the text contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapmap.llm.words import ALPHANUMERIC, UNSPACED, Words, hash_words, mix, ngrams

#: Labelled rows the model learns from at most: those whose hashed ids come first.
TRAINING_ROWS = 12_000
WEIGHT_BITS = 18
BIAS = 1 << WEIGHT_BITS

#: Follow-the-regularised-leader: learning rate, its smoothing, and both penalties.
ALPHA, BETA, L1, L2 = 2.0, 0.05, 1e-3, 1e-3
EPOCHS = 3

_REPEATED = np.uint64(0x5EED)


def _feature_sets(texts: pa.Array) -> Iterator[tuple[int, list[Words]]]:
    """Per slice of texts the weight numbers of their n-grams, one set for each kind of feature."""
    for (at, words), (_, marks) in zip(hash_words(texts, ALPHANUMERIC), hash_words(texts, UNSPACED & ~ALPHANUMERIC)):
        again = np.zeros(len(words.hashes), dtype=bool)
        again[1:] = words.hashes[1:] == words.hashes[:-1]
        again[words.bounds[:-1][words.bounds[:-1] < len(again)]] = False
        words = Words(np.where(again, _REPEATED, words.hashes), words.bounds)
        kinds = [words, ngrams(words, 2), marks, ngrams(marks, 2)]
        shift = np.uint64(64 - WEIGHT_BITS)
        yield at, [Words((mix(k.hashes + np.uint64(i)) >> shift).astype(np.int64), k.bounds) for i, k in enumerate(kinds)]


def _score(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    scores = np.full(len(texts), weights[BIAS], dtype=np.float64)
    for at, kinds in _feature_sets(texts):
        for kind in kinds:
            sums = np.concatenate([[0.0], np.cumsum(weights[kind.hashes])])
            counts = np.diff(kind.bounds)
            scores[at : at + len(kind)] += np.diff(sums[kind.bounds]) / np.maximum(counts, 1)
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def _rows_to_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        numbers, values = [], []
        for _, kinds in _feature_sets(batch.column(2)):
            for i in range(len(kinds[0])):
                own = [k.hashes[k.bounds[i] : k.bounds[i + 1]] for k in kinds]
                shares = np.concatenate([np.full(len(k), 1 / max(len(k), 1)) for k in own])
                number, inverse = np.unique(np.concatenate(own), return_inverse=True)
                numbers.append(np.append(number, BIAS).astype(np.int32))
                values.append(np.append(np.bincount(inverse, shares, len(number)), 1.0).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(numbers, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))],
            ["place", "label", "numbers", "shares"],
        )


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        lists = [[v.values.to_numpy() for v in batch.column(c)] for c in (2, 3)]
        rows.extend(zip(batch.column(1).to_pylist(), *lists))
    z, n = np.zeros(BIAS + 1), np.zeros(BIAS + 1)

    def weights(at) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for label, at, share in rows:
            w = weights(at)
            step = (1 / (1 + np.exp(-np.clip(w @ share, -30, 30))) - label) * share
            squares = step * step
            z[at] += step - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / ALPHA * w
            n[at] += squares
    yield pa.RecordBatch.from_arrays([pa.array([weights(slice(None)).astype(np.float32).tobytes()])], ["weights"])


def train_quality(docs: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id", text_column: str = "text"):
    """Learns from labelled texts (1 good, 0 bad) and hands the weights to all workers.

    Rows without id or label and ids with contradicting labels are left out. At most TRAINING_ROWS ids
    are used. Without any usable row every score is 0.5.
    """
    key, label = F.col(f"`{id_column}`"), F.col(f"`{label_column}`").cast("int")
    agreed = labels.where(key.isNotNull()).groupBy(key.alias("id")).agg(F.min(label).alias("label"), F.max(label).alias("most"))
    chosen = agreed.where(F.col("label") == F.col("most")).select("id", "label", F.xxhash64("id").alias("place")).orderBy("place", "id").limit(TRAINING_ROWS)
    texts = docs.select(key.alias("id"), F.col(f"`{text_column}`").alias("text"))
    # the chosen ids are bounded, so that the texts need no shuffle to meet them
    known = texts.join(F.broadcast(chosen), "id").select("place", "label", "text")
    features = known.mapInArrow(_rows_to_features, "place long, label int, numbers array<int>, shares array<float>")
    ordered = features.repartition(1).sortWithinPartitions("place", "numbers")
    trained = ordered.mapInArrow(_train, "weights binary").first()
    weights = np.frombuffer(trained["weights"], dtype=np.float32) if trained else np.zeros(BIAS + 1, np.float32)
    return docs.sparkSession.sparkContext.broadcast(weights)


def quality_score(text: Column, weights) -> Column:
    """Probability (0 to 1) that each whole text is good; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_score(weights.value, texts))

    return score(text)
