"""Map layers and cell statistics against brute force over collected rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapmap.operators import aggregates as A
from gapmap.plans import jobs


@pytest.fixture(scope="module")
def view(spark, odd_dir):
    return jobs.filtered(spark, odd_dir).cache()


def test_cell_top_gap(view):
    pdf = view.toPandas()
    got = A.top_gap_per(view, "h3_cell", "density").toPandas().set_index("h3_cell")
    for cell, g in pdf.groupby("h3_cell"):
        t = g.groupby("status").total_bookings.sum()
        best = min(t.index, key=lambda s: (-t[s], s))
        assert got.top_status[cell] == best and got.top_bookings[cell] == t[best] and got.density[cell] == t.sum()


def _bfs_regions(hot, beside):
    label = {}
    for start in sorted(hot):
        if start in label:
            continue
        comp, stack = {start}, [start]
        while stack:
            c = stack.pop()
            for t in beside[c]:
                if t in hot and t not in comp:
                    comp.add(t)
                    stack.append(t)
        for c in comp:
            label[c] = min(comp)
    return label


def test_peak_hour_per_cell(view):
    pdf = view.toPandas()
    got = A.peak_hour_per_cell(view).toPandas().set_index("h3_cell")
    assert set(got.index) == set(pdf.h3_cell)
    for cell, g in pdf.groupby("h3_cell"):
        per = g.groupby("booking_hour").total_bookings.sum()
        best = min(per.index, key=lambda h: (-per[h], h))
        assert (got.peak_hour[cell], got.peak_bookings[cell], got.cell_bookings[cell]) == (best, per[best], per.sum())
