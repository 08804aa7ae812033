"""Hard negatives against a brute-force search; exact scores against Python's whole numbers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapmap.llm import negatives


@pytest.mark.parametrize("greatest, size", [(1, 1), (300, 64), (10**7, 130), (2 * 10**7, 64)])
def test_scores_are_exact(greatest, size):
    numbers = np.random.default_rng(size)
    left, right = (numbers.integers(-greatest, greatest + 1, (n, size)) for n in (7, 9))
    assert (negatives.exact_scores(left, right) == left.astype(object) @ right.T.astype(object)).all()


@pytest.mark.parametrize("rows_in_a_block", [negatives.ROWS, 50])
def test_negatives_equal_brute_force(spark, monkeypatch, rows_in_a_block):
    monkeypatch.setattr(negatives, "ROWS", rows_in_a_block)
    monkeypatch.setattr(negatives, "SEEKERS", 40)
    numbers = np.random.default_rng(4)
    centres = numbers.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + numbers.normal(size=8) * 0.3).round(1).tolist(), i % 6 if i % 5 else (i + 1) % 6, 0) for i in range(300)]
    rows += [(400 + i, rows[10][1], i % 2, 0) for i in range(9)]  # ties
    rows += [(500, None, 1, 0), (510, [1.0] * 8, None, 0), (520, [float("nan")] * 8, 1, 0), (530, [None] * 8, 1, 0), (540, [], 1, 0), (550, [1e300] * 8, 1, 0)]
    rows += [(None, [1.0] * 8, 1, 0), (560, [1.0, 2.0], 1, 0), rows[20]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, rank int").repartition(3)
    got = negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()

    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, _ in rows if i is not None and i < 500}
    want = []
    for anchor in (i for i in whole if i % 10 == 0):
        vector, label = whole[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (v, other) in whole.items() if i != anchor)
        for minus, positive, _ in [r for r in ranked if r[2] == label][:3]:
            near = [r for r in ranked if r[2] != label and -80 * minus <= -100 * r[0] <= -100 * minus][:4]
            want += [(anchor, positive, k + 1, i, -minus, -score) for k, (score, i, _) in enumerate(near)]
    assert want and sorted(map(tuple, got)) == sorted(want)


def test_no_vectors(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).count() == 0
