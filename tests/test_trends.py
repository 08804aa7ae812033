"""Weekly trend, forecast and waiting points against plain computations and the laws they keep."""

import datetime as dt
import re
import statistics

import pytest
from pyspark.sql import functions as F

from gapmap.functions.columns import DAY_NAMES
from gapmap.operators import trends
from gapmap.operators.waiting import waiting_points
from gapmap.plans import jobs


@pytest.fixture(scope="module")
def lines(spark, odd_dir):
    return trends.dated_lines(jobs.raw_export(spark, odd_dir)).persist()


def test_forecast_beats_the_week_before_and_ignores_the_test_days(lines):
    got = {(r.h3_cell, r.booking_hour): (r.forecast, r.actual) for r in trends.backtest(lines).collect()}
    latest = lines.agg(F.max("date")).first()[0]
    begin = latest - dt.timedelta(days=6)
    actual, plain, cells = {}, {}, set()
    for r in lines.collect():
        of = actual if r.date >= begin else plain if r.date >= begin - dt.timedelta(days=7) else {}
        of[r.h3_cell, r.booking_hour] = of.get((r.h3_cell, r.booking_hour), 0) + r.total_bookings
        if r.date < begin:
            cells.add(r.h3_cell)
    assert set(got) == {(cell, hour) for cell in cells for hour in range(24)}
    assert all(seen == actual.get(unit, 0) for unit, (_, seen) in got.items())
    assert sum((f - a) ** 2 for f, a in got.values()) <= sum((plain.get(unit, 0) - a) ** 2 for unit, (_, a) in got.items())
    changed = lines.withColumn("total_bookings", F.when(F.col("date") >= F.lit(begin), 99).otherwise(F.col("total_bookings")))
    again = {(r.h3_cell, r.booking_hour): r.forecast for r in trends.backtest(changed).collect()}
    assert again == {unit: forecast for unit, (forecast, _) in got.items()}


def test_no_lines(lines):
    assert trends.weekly_cell_trend(lines.limit(0)).count() == trends.backtest(lines.limit(0)).count() == trends.unusual_days(lines.limit(0)).count() == 0


def test_waiting_points(spark, odd_dir):
    view = jobs.filtered(spark, odd_dir, cells=False).persist()
    places = waiting_points(view).collect()
    points = [tuple(r) for r in view.groupBy("lat", "lng").agg(F.sum("total_bookings").alias("n")).where("n > 0").collect()]
    total = sum(n for *_, n in points)
    assert [p.place for p in places] == list(range(1, 11)) and sum(p.bookings for p in places) == total
    assert [p.bookings for p in places] == sorted((p.bookings for p in places), reverse=True)
    spread, own = 0.0, {p.place: [] for p in places}
    for lat, lng, n in points:
        far, place = min(((lat - p.lat) ** 2 + (lng - p.lng) ** 2, p.place) for p in places)
        own[place].append((lat, lng, n))
        spread += n * far
    for p in places:
        weight = sum(n for *_, n in own[p.place])
        assert abs(sum(lat * n for lat, _, n in own[p.place]) / weight - p.lat) < 0.0005
        assert abs(sum(lng * n for _, lng, n in own[p.place]) / weight - p.lng) < 0.0005
    middle = [sum(p[axis] * p[2] for p in points) / total for axis in (0, 1)]
    assert spread <= sum(n * ((lat - middle[0]) ** 2 + (lng - middle[1]) ** 2) for lat, lng, n in points) / 5


def test_few_pickup_points_are_waiting_points(spark):
    view = spark.createDataFrame([(3.1, 101.5, 4), (3.2, 101.6, 9), (3.1, 101.5, 2), (3.3, 101.7, 0)], "lat double, lng double, total_bookings long")
    assert [tuple(r) for r in waiting_points(view).collect()] == [(1, 3.2, 101.6, 9, 1), (2, 3.1, 101.5, 6, 1)]


def test_unusual_days_equal_plain_medians(lines):
    sums = {}
    for r in lines.collect():
        sums[r.h3_cell, r.date] = sums.get((r.h3_cell, r.date), 0) + r.total_bookings
    days = sorted({day for _, day in sums})
    got = {(r.h3_cell, r.day): tuple(r)[2:] for r in trends.unusual_days(lines).collect()}
    assert len(days) > 28 and set(got) == {(cell, day) for cell, _ in sums for day in days}
    for cell in {cell for cell, _ in sums}:
        bookings = [sums.get((cell, day), 0) for day in days]
        for n, day in enumerate(days):
            usual = spread = score = None
            if n >= 28:
                usual = statistics.median(bookings[n - 28 : n])
                spread = statistics.median(abs(b - usual) for b in bookings[n - 28 : n])
                score = (bookings[n] - usual) / spread if spread else None
            assert got[cell, day] == (bookings[n], usual, spread, score)


def test_lines_are_not_read_before_they_are_used(spark, odd_dir):
    unread = jobs.raw_export(spark, odd_dir).withColumn("Location", F.raise_error(F.lit("read too early")).cast("string"))
    trends.dated_lines(unread, "numeric")


def test_weekly_trend_of_hourly_sums(lines):
    got, want = (trends.weekly_cell_trend(part).collect() for part in (trends.hourly_sums(lines), lines))
    assert sorted(got, key=str) == sorted(want, key=str) and got


def test_unusual_days_of_hourly_sums(lines):
    got, want = (trends.unusual_days(part).collect() for part in (trends.hourly_sums(lines), lines))
    assert sorted(got, key=str) == sorted(want, key=str) and got


def test_forecast_of_hourly_sums(lines):
    got, want = (trends.backtest(part).collect() for part in (trends.hourly_sums(lines), lines))
    assert sorted(got, key=str) == sorted(want, key=str) and got


def test_settling_sorts_small_parts(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("gapmap.operators.cleaning.LINES_PER_PART", 50)
    raw = jobs.raw_export(spark, odd_dir)
    plan = trends.figure_settling(raw, "numeric")._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\(row_id#\d+L, {-(-raw.count() // 50)}\)", plan)
