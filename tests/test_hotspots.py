"""Gi* scores against the formula, worked out unit by unit."""

import math

import pytest

from gapmap.operators.hotspots import significant_hotspots
from gapmap.plans.jobs import filtered
from tests.compare import neighbours_of


def test_scores_equal_the_formula(spark, odd_dir):
    rows = filtered(spark, odd_dir).persist()
    got = {(r.h3_cell, r.booking_hour): (r.bookings, r.z_score) for r in significant_hotspots(rows).collect()}
    sums = {}
    for r in rows.collect():
        sums[r.h3_cell, r.booking_hour] = sums.get((r.h3_cell, r.booking_hour), 0) + r.total_bookings
    cells = sorted({cell for cell, _ in sums})
    units = {(cell, hour): sums.get((cell, hour), 0) for cell in cells for hour in range(24)}
    n = len(units)
    mean = sum(units.values()) / n
    deviation = math.sqrt(sum((b - mean) ** 2 for b in units.values()) / n)
    beside = neighbours_of(spark, cells)
    assert set(got) == set(units)
    for (cell, hour), bookings in units.items():
        near = [units[c, h % 24] for c in {cell, *beside[cell]} if (c, 0) in units for h in (hour - 1, hour, hour + 1)]
        k = len(near)
        score = (sum(near) - k * mean) / (deviation * math.sqrt((n * k - k * k) / (n - 1)))
        assert got[cell, hour] == (bookings, pytest.approx(score, abs=1e-9))


def test_equal_units_have_no_score(spark):
    even = spark.createDataFrame([("866526a47ffffff", h, 3) for h in range(24)], "h3_cell string, booking_hour long, total_bookings long")
    assert {(r.bookings, r.z_score) for r in significant_hotspots(even).collect()} == {(3, None)}
    assert significant_hotspots(even.limit(0)).count() == 0
