"""Hexagonal cells against published ids and their own geometric laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapmap.functions.h3 import PENTAGONS, hex_cell, hex_geometry_struct
from tests.compare import cells_of, neighbours_of

#: Poles, the date line, three cities and points close to pentagons.
KNOWN = [
    (90.0, 0.0, "860326237ffffff"),
    (-90.0, 0.0, "86f29380fffffff"),
    (0.0, 180.0, "867eb5727ffffff"),
    (51.5, -0.12, "86194ad17ffffff"),
    (-33.86, 151.2, "86be0e35fffffff"),
    (3.139, 101.6869, "866505097ffffff"),
    (64.6836, 5.7797, "860835a5fffffff"),
    (-50.387, 36.602, "86d600d6fffffff"),
    (-4.376, 174.968, "867e35a77ffffff"),
]


def parent(cell: str, resolution: int) -> str:
    below = (1 << 3 * (15 - resolution)) - 1
    return format(int(cell, 16) & ~(15 << 52) | resolution << 52 | below, "x")


def test_published_ids(spark):
    (cell,) = cells_of(spark, [(37.3615593, -122.0553238)])
    assert parent(cell, 5) == "85283473fffffff"
    assert cell == parent("87283472bffffff", 6)


def test_known_cells_worldwide(spark):
    assert cells_of(spark, [(lat, lng) for lat, lng, _ in KNOWN]) == [cell for _, _, cell in KNOWN]


def test_points_without_a_cell(spark):
    assert cells_of(spark, [(None, 1.0), (1.0, None), (float("nan"), 1.0), (1.0, float("inf"))]) == [None] * 4


def test_texts_that_are_no_cells_have_no_geometry(spark):
    texts = [None, "", "zz", "85283473fffffff", "86ffffffffffff", "86fffffffffffff", "860800" + "f" * 9]
    df = spark.createDataFrame([(t,) for t in texts], "cell string")
    assert df.where(hex_geometry_struct(F.col("cell")).isNotNull()).count() == 0


@pytest.fixture(scope="module")
def shapes(spark):
    """Random cells worldwide and all pentagons, with their geometry."""
    rng = np.random.default_rng(3)
    points = zip(np.degrees(np.arcsin(rng.uniform(-1, 1, 500))).tolist(), rng.uniform(-180, 180, 500).tolist())
    pentagons = [format(1 << 59 | 6 << 52 | base << 45 | (1 << 27) - 1, "x") for base in PENTAGONS]
    cells = sorted({*cells_of(spark, list(points)), *pentagons})
    df = spark.createDataFrame([(c,) for c in cells], "h3_cell string")
    return df.select("h3_cell", hex_geometry_struct(F.col("h3_cell")).alias("g")).select("h3_cell", "g.*").cache(), set(pentagons)


def test_centres_lie_in_their_cells(shapes):
    df, _ = shapes
    assert df.where(~hex_cell(F.col("center_lat"), F.col("center_lng")).eqNullSafe(F.col("h3_cell"))).count() == 0


def test_outlines_surround_their_cells(shapes):
    df, pentagons = shapes
    sides = dict(df.select("h3_cell", F.size("boundary")).collect())
    assert sides == {cell: 5 if cell in pentagons else 6 for cell in sides}
    corners = df.where("abs(center_lat) < 80 and abs(center_lng) < 175").select("h3_cell", "center_lat", "center_lng", F.explode("boundary").alias("at"))
    for share, inside in ((0.9, True), (1.1, False)):  # just within and just beyond each corner
        lat, lng = (F.col(f"center_{c}") * (1 - share) + F.col(f"at.{c}") * share for c in ("lat", "lng"))
        assert corners.where((hex_cell(lat, lng) == F.col("h3_cell")) != inside).count() == 0


def test_neighbours_are_mutual(spark, shapes):
    df, pentagons = shapes
    beside = neighbours_of(spark, [r.h3_cell for r in df.select("h3_cell").collect()])
    assert all(len(near) == (5 if cell in pentagons else 6) and cell not in near for cell, near in beside.items())
    back = neighbours_of(spark, sorted(set().union(*beside.values())))
    assert all(cell in back[other] for cell, near in beside.items() for other in near)
