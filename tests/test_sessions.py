"""Session replay against a plain replay in Python, click by click."""

import math

import pytest

from gapmap.functions import columns as C
from gapmap.operators.sessions import replay_sessions
from gapmap.plans.jobs import cleaned, read_table
from tests.compare import cells_of


def replay(probes, requests, bookings, cells):
    """The answers, by keeping each session's filter and selected cell up to date."""
    events = [(r.session_id, r.requested_at, 0, r.request_id, r) for r in requests]
    events += [(p.session_id, p.probed_at, 1, p.probe_id, p) for p in {p.probe_id: p for p in probes}.values()]
    shown, now = {}, None
    for session, _, is_click, _, event in sorted(events, key=lambda e: e[:4]):
        if now is None or now["session"] != session:
            now = {"session": session, "request": None, "cell": None}
        if not is_click:
            now |= {"request": event, "cell": None}
            continue
        r = now["request"]
        statuses, days, hours = (set(r.statuses), set(r.days), set(r.hours)) if r else (set(), set(), set())
        key = (frozenset(statuses), frozenset(days), frozenset(hours), r.airport if r else "All")
        if key not in shown:
            per_cell = {}
            for b in bookings:
                if b.status not in (statuses or C.UNMET_STATUSES) or b.day_name not in (days or C.DAY_NAMES):
                    continue
                if b.booking_hour in (hours or range(24)) and key[3] in ("All", b.airport_tag):
                    per_cell[b.h3_cell] = per_cell.get(b.h3_cell, 0) + b.total_bookings
            shown[key] = per_cell
        if all(x is not None and math.isfinite(x) and x != 0 for x in (event.lat, event.lng)):
            cell = cells[event.lat, event.lng]
            now["cell"] = cell if cell in shown[key] else None
        total = shown[key][now["cell"]] if now["cell"] else sum(shown[key].values())
        yield event.probe_id, session, r.request_id if r else None, now["cell"], total


@pytest.fixture(scope="module")
def bookings(spark, odd_dir):
    return cleaned(spark, odd_dir).persist()


def compare(spark, probes, requests, bookings):
    got = sorted(map(tuple, replay_sessions(probes, requests, bookings).collect()))
    probes = probes.collect()
    points = list({(p.lat, p.lng) for p in probes if p.lat is not None and p.lng is not None})
    cells = dict(zip(points, cells_of(spark, points)))
    assert got == sorted(replay(probes, requests.collect(), bookings.collect(), cells))
    return got


def test_replay_of_given_sessions(spark, odd_dir, bookings):
    got = compare(spark, read_table(spark, odd_dir, "map_probes").limit(900), read_table(spark, odd_dir, "filter_requests"), bookings)
    assert len({row[3] for row in got}) > 5


def test_ties_ignored_clicks_and_clearing(spark, odd_dir, bookings):
    """A made-up session: equal times, clicks without usable coordinates, and clicks in empty cells."""
    spot = bookings.groupBy("lat", "lng").count().orderBy("count", ascending=False).first()
    here, nowhere = (spot.lat, spot.lng), (-40.0, 12.0)
    clicks = [here, (None, 1.0), (0.0, 101.0), nowhere, (float("nan"), 1.0), here, here, (3.0, None), here]
    minutes = [1, 2, 3, 4, 5, 6, 8, 9, 10]
    probes = [(i, 1, f"2026-01-01 00:{m:02}:00", *at) for i, (m, at) in enumerate(zip(minutes, clicks))]
    probes += [probes[0], (50, 2, "2026-01-01 00:01:00", None, None)]
    requests = [(7, 1, "2026-01-01 00:06:00", [], [], [5], "No"), (8, 1, "2026-01-01 00:06:00", ["NO_TAKER"], [], [], "All"), (9, 1, "2026-01-01 00:09:00", [], ["Funday"], [], "All")]
    probes = spark.createDataFrame(probes, "probe_id long, session_id long, at string, lat double, lng double").selectExpr("probe_id", "session_id", "cast(at as timestamp_ntz) probed_at", "lat", "lng")
    requests = spark.createDataFrame(requests, "request_id long, session_id long, at string, statuses array<string>, days array<string>, hours array<int>, airport string")
    requests = requests.selectExpr("request_id", "session_id", "cast(at as timestamp_ntz) requested_at", "statuses", "days", "hours", "airport")
    got = {row[0]: row[2:4] for row in compare(spark, probes, requests, bookings)}
    cell = got[0][1]
    assert cell and got[2] == (None, cell) and got[4] == (None, None)  # ignored clicks leave the selection
    assert got[5] == (8, cell) and got[7] == (9, None)  # the later request of a moment; a new one clears
