"""Nearest landmarks and street hotspots against plain distances between all pairs."""

import numpy as np
import pytest

from gapmap.operators.nearest import nearest_landmarks
from gapmap.operators.streets import street_hotspots
from gapmap.plans import jobs

RADIUS = 6371008.8
LANDMARKS = "landmark_id long, name string, lat double, lng double"


def metres(a, b):
    """Distances between all places of two (n, 2) arrays of degrees."""
    (lat, lng), (other_lat, other_lng) = np.radians(a).T[:, :, None], np.radians(b).T[:, None, :]
    half = np.sin((lat - other_lat) / 2) ** 2 + np.cos(lat) * np.cos(other_lat) * np.sin((lng - other_lng) / 2) ** 2
    return 2 * RADIUS * np.arcsin(np.sqrt(np.minimum(half, 1)))


@pytest.fixture(scope="module")
def points(spark, odd_dir):
    return jobs.points_with_bookings(spark, odd_dir).persist()


def test_nearest_landmark_of_every_point(spark, odd_dir, points):
    landmarks = jobs.read_table(spark, odd_dir, "landmarks")
    marks = landmarks.orderBy("landmark_id").collect()
    got = nearest_landmarks(points, landmarks).collect()
    assert sorted((r.lat, r.lng, r.bookings) for r in got) == sorted(map(tuple, points.collect()))
    far = metres([(r.lat, r.lng) for r in got], [(m.lat, m.lng) for m in marks])
    for r, row in zip(got, far):
        first = marks[int(np.argmax(row <= row.min() + 0.001))]
        assert (r.landmark_id, r.name) == (first.landmark_id, first.name) and abs(r.distance_m - row.min()) < 0.01


def test_far_and_equally_near_landmarks(spark):
    marks = [(9, "pole", 90.0, 0.0), (4, "twin b", 0.0, 179.9), (3, "twin a", 0.0, 179.9), (1, "nowhere", 91.0, 0.0), (2, "no number", float("nan"), 0.0)]
    marks = spark.createDataFrame(marks, LANDMARKS)
    # one beside the twins across the date line, one near the pole, one as far from both as can be
    points = spark.createDataFrame([(0.0, -179.9, 5), (89.99, -120.0, 0), (-60.0, 0.0, -1)], "lat double, lng double, bookings long")
    got = {r.lat: (r.landmark_id, round(r.distance_m)) for r in nearest_landmarks(points, marks).collect()}
    assert got == {0.0: (3, 22239), 89.99: (9, 1112), -60.0: (3, round(metres([(-60, 0)], [(0, 179.9)])[0, 0]))}
    none = nearest_landmarks(points, marks.where("landmark_id < 3")).collect()
    assert len(none) == 3 and all(tuple(r)[3:] == (None, None, None) for r in none)


def test_street_hotspots_equal_a_plain_search(points):
    view = points.where("bookings > 0")
    places = view.orderBy("lat", "lng").collect()
    at, weight = np.array([(p.lat, p.lng) for p in places]), np.array([p.bookings for p in places])
    near = np.concatenate([(metres(part, at) <= 100) @ weight for part in np.array_split(at, len(at) // 500 + 1)])
    busy = np.flatnonzero(near * 1000 >= weight.sum())
    linked = metres(at[busy], at[busy]) <= 100
    want, left = {}, set(range(len(busy)))
    while left:
        place, edge = set(), {left.pop()}
        while edge:
            place |= edge
            edge = set(np.flatnonzero(linked[list(edge)].any(axis=0)).tolist()) - place
        left -= place
        own = busy[sorted(place)]
        centre = own[np.argmax(weight[own])]  # in order of lat and lng
        want |= {tuple(at[i]): (weight[i], near[i], *at[centre], weight[own].sum()) for i in own}
    got = {(r.lat, r.lng): tuple(r)[2:] for r in street_hotspots(view).collect()}
    assert len(set(v[2:4] for v in got.values())) > 1 and got == want


def test_no_points(points, spark):
    assert street_hotspots(points.limit(0)).count() == 0
    assert nearest_landmarks(points.limit(0), spark.createDataFrame([], LANDMARKS)).count() == 0
