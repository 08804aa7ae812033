"""Cleaning rules and the opening view on hand-made export lines.

The export lines are made up for the test; the expected values follow from
the cleaning rules.
"""

import pytest
from pyspark.sql import functions as F

from gapmap.functions import columns as C
from gapmap.operators import aggregates as A
from gapmap.operators import cleaning as CL
from gapmap.operators.filtering import default_filter, filter_bookings
from gapmap.sources.export import ExportSchemaError

HEADER = ("row_id", "export_file", "Location", "TotalBookings", "bookinghour", "dayofweek", "item_status", "AIRPORT_TAG")
LINES = [
    (1, "f", "3.1579101.7116", "5", "8", "1", "NO_TAKER", "No"),
    (2, "f", " 3.1579101.7116 ", "2.9", "8.7", "7", " NO_TAKER ", " Yes "),
    (3, "f", "2.7456101.7099", None, None, "9", "NO_DRIVER_AVAILABLE", "Yes"),
    (4, "f", "3.101100.5", "abc", "23", "2", "CANCELLED_BY_DRIVER", "yes"),
    (5, "f", "3.1338101.6861", "7", "12", "3", "CANCELLED_BY_PASSENGER", "No"),
    (6, "f", "3.1338101.6861", "4", "24", "3", "NO_TAKER", "No"),
    (7, "f", "3.1579102.7116", "3", "8", "1", "NO_TAKER", "No"),
    (8, "f", "-3.1579101.7116", "3", "8", "1", "NO_TAKER", "No"),
    (9, "f", "3.1579,101.7116", "3", "8", "1", "NO_TAKER", "No"),
    (10, "f", None, "3", "8", "1", "NO_TAKER", "No"),
    (11, "f", "3.1579101.7116", "9", "8", "1", "COMPLETED", "No"),
    (12, "f", "3.1579101.7116", "9", "8", "1", "no_taker", "No"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(LINES, ", ".join(f"{c} {'bigint' if c == 'row_id' else 'string'}" for c in HEADER))


def test_cleaned_rows(raw):
    out = {r["row_id"]: r for r in CL.clean_bookings(raw).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6]
    assert (out[2]["lat"], out[2]["lng"]) == (3.1579, 101.7116)
    assert (out[2]["total_bookings"], out[2]["booking_hour"], out[2]["day_name"]) == (2, 8, "Sunday")
    assert (out[2]["status"], out[2]["airport_tag"]) == ("NO_TAKER", "Yes")
    assert (out[3]["total_bookings"], out[3]["booking_hour"], out[3]["day_name"]) == (1, 0, "Monday")
    assert (out[4]["total_bookings"], out[4]["airport_tag"], out[4]["lng"]) == (1, "yes", 100.5)
    assert out[6]["booking_hour"] == 24
    assert all(r["h3_cell"].startswith("86") for r in out.values())


def test_quarantine_partitions_the_export(raw):
    q = {r["row_id"]: r["reason"] for r in CL.quarantine(raw).collect()}
    assert q == {7: "location", 8: "location", 9: "location", 10: "location", 11: "status", 12: "status"}


def test_opening_view_kpis_and_breakdown(raw):
    view = default_filter(CL.clean_bookings(raw))
    assert sorted(r["row_id"] for r in view.collect()) == [1, 2, 3, 4, 5]
    k = A.kpis(view).first()
    assert (k["total_bookings"], k["total_label"], k["top_status"], k["top_gap"]) == (
        16, "16", "CANCELLED_BY_PASSENGER", "Cancelled by Pax"
    )
    rows = [tuple(r) for r in A.status_breakdown(view).collect()]
    assert rows == [
        ("Cancelled by Pax", 7, 1, 43.8),
        ("No Taker", 7, 2, 43.8),
        ("Cancelled by Driver", 1, 1, 6.2),
        ("No Driver Available", 1, 1, 6.2),
    ]


def test_airport_modes_are_case_sensitive(raw):
    clean = CL.clean_bookings(raw)
    totals = {r["airport_mode"]: (r["total_bookings"], r["rows"]) for r in A.airport_mode_totals(default_filter(clean)).collect()}
    assert totals == {"All": (16, 5), "Yes": (3, 2), "No": (12, 2)}
    assert filter_bookings(clean, airport="Yes").count() == 2


def test_empty_filter_keeps_columns(raw):
    none = filter_bookings(CL.clean_bookings(raw), days=("Funday",))
    assert tuple(A.kpis(none).first()) == (0, "0", C.NO_VALUE, C.NO_VALUE)
    assert A.status_breakdown(none).count() == 0
    assert A.status_breakdown(none).columns == ["status_label", "bookings", "locations", "share_pct"]


def test_text_weekdays_and_missing_airport_column(spark):
    lines = [(i, "f", "3.1579101.7116", "1", "8", d, "NO_TAKER") for i, d in enumerate([" monday ", "SUNDAY", "mon", "1", "Tues day"])]
    raw = spark.createDataFrame(lines, "row_id bigint, export_file string, Location string, TotalBookings string, "
                                "bookinghour string, dayofweek string, item_status string")
    assert CL.weekday_mode(raw) == CL.TEXT
    out = {r["row_id"]: r for r in CL.clean_bookings(raw).collect()}
    assert [out[i]["day_name"] for i in range(5)] == ["Monday", "Sunday", "Mon", "1", "Tues day"]
    assert {r["airport_tag"] for r in out.values()} == {"No"}
    assert default_filter(CL.clean_bookings(raw)).count() == 2


def test_numbers(spark):
    raws = ["2.9", "2.0", "1e1", "-1", "0", "inf", "NaN", "1,204", "abc", " 07 ", "8.5", "n/a", None, "99999999999999999999", "+3", ".5"]
    df = spark.createDataFrame([(r,) for r in raws], "t string")
    got = [r[0] for r in df.select(C.whole_number(F.col("t"), 1)).collect()]
    assert got == [2, 2, 10, -1, 0, 1, 1, 1, 1, 7, 8, 1, 1, 1, 3, 0]
    days = [r[0] for r in df.select(C.weekday_from_number(F.col("t"))).collect()]
    assert days[:5] == ["Tuesday", "Tuesday", "Monday", "Monday", "Monday"]


def test_locations(spark):
    cases = {
        "3.1579101.7116": (3.1579, 101.7116),
        " 3.184101.601 ": (3.184, 101.601),
        " 3.1427101.6983\t": (3.1427, 101.6983),
        "3.1579102.7116": (None, None),
        "3.1579 101.7116": (None, None),
        "31579101.7116": (None, None),
        "３.1579101.7116": (None, None),
        "unknown": (None, None),
        "NULL": (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    lat, lng = C.split_location(F.col("t"))
    got = {r[0]: (r[1], r[2]) for r in df.select("t", lat, lng).collect()}
    assert got == cases


def test_status_strip_keeps_zero_width_space(spark):
    df = spark.createDataFrame([(" NO_TAKER\t",), ("NO_TAKER​",), ("no_taker",)], "t string")
    got = [tuple(r) for r in df.select(C.status_code(F.col("t")), C.is_unmet(C.status_code(F.col("t")))).collect()]
    assert got == [("NO_TAKER", True), ("NO_TAKER​", False), ("no_taker", False)]


def test_colours_and_opacity(spark):
    norms = [0.0, 0.25, 0.33, 0.5, 0.66, 1.0]
    df = spark.createDataFrame([(n,) for n in norms], "n double")
    got = [tuple(r) for r in df.select(C.density_colour(F.col("n")), C.fill_opacity(F.col("n"))).collect()]
    assert [g[0] for g in got] == ["#3b82f6", "#1aab9d", "#10b981", "#85ab44", "#f59e0b", "#ef4444"]
    assert [g[1] for g in got] == pytest.approx([0.08, 0.1625, 0.2145, 0.325, 0.429, 0.65])


def test_share_ties_to_even(spark):
    df = spark.createDataFrame([(1, 16), (625, 10000), (0, 0)], "p bigint, w bigint")
    assert [r[0] for r in df.select(C.share_pct(F.col("p"), F.col("w"))).collect()] == [6.2, 6.2, None]


def test_missing_required_column_is_refused(spark):
    df = spark.createDataFrame([(1, "3.1101.1")], "row_id bigint, Location string")
    with pytest.raises(ExportSchemaError):
        CL.clean_bookings(df)


def test_weekday_decision_follows_the_input(spark, tmp_path):
    # made-up exports: the same path rewritten with a text weekday must be decided again
    schema = "row_id bigint, dayofweek string"
    path = str(tmp_path / "export")
    spark.createDataFrame([(1, "1"), (2, "7")], schema).write.parquet(path)
    assert CL.weekday_mode(spark.read.parquet(path)) == CL.NUMERIC
    assert CL.weekday_mode(spark.read.parquet(path)) == CL.NUMERIC
    spark.createDataFrame([(3, "monday")], schema).write.mode("append").parquet(path)
    assert CL.weekday_mode(spark.read.parquet(path)) == CL.TEXT
    assert CL.weekday_mode(spark.read.parquet(path).where("row_id < 3")) == CL.NUMERIC
