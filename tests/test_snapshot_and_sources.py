"""Snapshots, source fallback, CSV scans and export file reports."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from gapmap.operators import cleaning as CL
from gapmap.operators import files as FILES
from gapmap.plans.jobs import raw_export
from gapmap.sources import export as SRC
from tests.compare import assert_same


def _lines(spark, rows):
    return spark.createDataFrame(
        rows,
        "row_id bigint, export_file string, exported_at timestamp_ntz, Location string, TotalBookings string, "
        "bookinghour string, dayofweek string, item_status string, Airport_Tag string",
    )


def test_fallback_and_load_error(spark, small_dir, tmp_path):
    good = os.path.join(small_dir, "demand_export.parquet")
    missing = str(tmp_path / "nowhere.parquet")
    assert SRC.load_first_readable(spark, [missing, good]).count() == spark.read.parquet(good).count()
    with pytest.raises(SRC.ExportLoadError, match="could not be loaded"):
        SRC.load_first_readable(spark, [missing, str(tmp_path / "also-missing")])


def test_csv_scan_round_trip(spark, tmp_path):
    # made-up CSV export lines, including missing-value words and padded text
    path = tmp_path / "demand_20260101_07.csv"
    path.write_text(
        "row_id,export_file,exported_at,Location,TotalBookings,bookinghour,dayofweek,item_status,Airport_Tag\n"
        '1,f,2026-01-01 08:00:00," 3.1579101.7116 ",NA,8,1,NO_TAKER, Yes \n'
        "2,f,2026-01-01 08:00:00,N/A,3,8,1,NO_TAKER,\n"
    )
    raw = SRC.read_export(spark, str(path))
    assert all(t == "string" for _c, t in raw.dtypes)
    scanned = SRC.scan_with_nulls(raw).collect()
    assert scanned[0]["total_bookings"] is None and scanned[1]["location"] is None
    assert scanned[0]["airport_tag"] == " Yes "
    clean = CL.clean_bookings(raw.withColumn("row_id", F.col("row_id").cast("bigint"))).collect()
    assert [(r["row_id"], r["total_bookings"], r["airport_tag"]) for r in clean] == [(1, 1, "Yes")]


def test_schema_report_and_refusal(spark):
    named = spark.createDataFrame([], "Location string, TotalBookings string, bookinghour string, dayofweek string, item_status string")
    broken = spark.createDataFrame([], "location string, TotalBookings string")
    rep = {(r["table_name"], r["role"]): (r["present"], r["source_column"]) for r in SRC.schema_report(spark, {"n": named, "b": broken}).collect()}
    assert rep[("n", "airport_tag")] == (False, None)
    assert rep[("b", "Location")] == (False, None)
    with pytest.raises(SRC.ExportSchemaError):
        SRC.require_columns(broken)


def test_late_file_slots(spark):
    names = [
        ("demand_20260105_07.csv", dt.datetime(2026, 1, 5, 8, 30)),
        ("demand_legacy_20260105_07_corr.csv", dt.datetime(2026, 1, 8, 7, 0, 0, 500)),
        ("demand_20260105_07.csv", dt.datetime(2026, 1, 5, 7, 59)),
        ("notes.txt", dt.datetime(2026, 1, 5)),
        ("demand_20261340_07.csv", dt.datetime(2026, 1, 5)),
    ]
    df = spark.createDataFrame(names, "export_file string, exported_at timestamp_ntz")
    got = {r["export_file"]: r for r in FILES.late_file_report([df]).collect()}
    assert got["demand_20260105_07.csv"]["delay_minutes"] == 90 and got["demand_20260105_07.csv"]["is_late"]
    assert got["demand_20260105_07.csv"]["rows"] == 2
    assert got["demand_legacy_20260105_07_corr.csv"]["delay_minutes"] == 3 * 24 * 60
    assert got["notes.txt"]["slot"] is None and got["notes.txt"]["is_late"] is None
    assert got["demand_20261340_07.csv"]["slot"] is None


def test_late_file_impact(spark, small_dir):
    raw = raw_export(spark, small_dir)
    got = FILES.late_file_impact(raw).toPandas().set_index("export_file")
    report = FILES.late_file_report([raw]).toPandas().set_index("export_file")
    audit = FILES.export_file_audit(raw).toPandas().set_index("export_file")
    late = report[report.is_late.fillna(False).astype(bool)].index
    assert set(got.index) == set(late)
    for f in late:
        assert got.bookings_kept[f] == audit.bookings_kept[f] and got.delay_minutes[f] == report.delay_minutes[f]


def test_csv_field_with_pasted_json_note(spark, tmp_path):
    # made-up export line whose location holds a pasted JSON note with commas, quotes and a line break
    path = tmp_path / "demand_20260102_09.csv"
    note = '{""pickup"":{""lat"":3.1344,""lng"":101.7529},""note"":""driver reassigned,\nagain""}'
    path.write_text(
        "row_id,export_file,exported_at,Location,TotalBookings,bookinghour,dayofweek,item_status,Airport_Tag\n"
        f'7,f,2026-01-02 09:10:00,"{note}",2,9,5,NO_TAKER,No\n'
        "8,f,2026-01-02 09:10:00,3.1344101.7529,2,9,5,NO_TAKER,No\n"
    )
    raw = SRC.read_export(spark, str(path)).withColumn("row_id", F.col("row_id").cast("bigint"))
    rows = {r["row_id"]: r for r in raw.collect()}
    assert rows[7]["Location"].startswith('{"pickup"') and "reassigned,\nagain" in rows[7]["Location"]
    assert rows[7]["TotalBookings"] == "2"
    assert [r["reason"] for r in CL.quarantine(raw).collect()] == ["location"]
    assert [r["row_id"] for r in CL.clean_bookings(raw).collect()] == [8]


def test_fallback_job_uses_the_second_folder(spark, small_dir, tmp_path):
    from gapmap.plans import jobs

    got = jobs.source_fallback_load(spark, str(tmp_path / "no-export-here"), fallback_dir=small_dir)
    assert got.count() == jobs.cleaned(spark, small_dir).count()
    with pytest.raises(SRC.ExportLoadError):
        jobs.source_fallback_load(spark, str(tmp_path / "a"), fallback_dir=str(tmp_path / "b"))


def test_damaged_csv_copy_is_passed_over(spark, small_dir, tmp_path):
    from gapmap.plans import jobs

    raw = raw_export(spark, small_dir).limit(3000).coalesce(1)
    first, second = str(tmp_path / "first.csv"), str(tmp_path / "second.csv")
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    for path in (first, second):
        raw.write.options(**options).csv(path, compression="gzip")
    assert {r["copy_used"] for r in jobs.clean_csv_export(spark, first, second).select("copy_used").collect()} == {"first"}
    part = next((tmp_path / "first.csv").glob("part-*"))
    part.write_bytes(part.read_bytes()[: part.stat().st_size // 2])  # cut off midway on purpose
    (tmp_path / "first.csv" / f".{part.name}.crc").unlink()
    got = jobs.clean_csv_export(spark, first, second)
    assert {r["copy_used"] for r in got.select("copy_used").collect()} == {"second"}
    assert_same(got.drop("copy_used").toPandas(), CL.clean_bookings(raw).toPandas())


def test_counts_are_exact_up_to_the_bigint_limit(spark):
    from gapmap.functions import columns as C

    texts = ["9223372036854775807", "9223372036854775808", "9007199254740993", "2.9", "-1.5", "1e1", "abc"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(C.whole_number(F.col("t"), 1).alias("n")).collect()
    assert [r["n"] for r in got] == [9223372036854775807, 1, 9007199254740993, 2, -1, 10, 1]
