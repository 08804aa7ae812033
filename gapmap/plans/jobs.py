"""Jobs over a folder of exported tables.

Each job takes a SparkSession and the folder that holds the tables
(`demand_export`, `demand_export_named`, `map_probes`, `filter_requests`,
`landmarks`, as Parquet) and returns a DataFrame.  Jobs that must persist
their result write it under the session's shared checkpoint folder and
return the written table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapmap.functions import columns as C
from gapmap.functions.h3 import with_hex_cell
from gapmap.operators import aggregates as A
from gapmap.operators import cells as CELLS
from gapmap.operators import cleaning as CL
from gapmap.operators import drilldown as DD
from gapmap.operators import files as FILES
from gapmap.operators import hotspots as HOT
from gapmap.operators import nearest as NEAR
from gapmap.operators import regions as REG
from gapmap.operators import requests as REQ
from gapmap.operators import sessions as SES
from gapmap.operators import streets as ST
from gapmap.operators import trends as TR
from gapmap.operators import waiting as WAIT
from gapmap.operators.filtering import default_filter, filter_bookings
from gapmap.sources import export as SRC
from gapmap.sources.snapshot import CleanSnapshot, LineHistory, LineSnapshot, SharedSnapshot
from gapmap.storage import lasting_root, read_table, run_folder, settled, table_path, write_and_reload

EXPORT = "demand_export"
EXPORT_NAMED = "demand_export_named"


def raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly booking export, every raw column as text."""
    return read_table(spark, data_dir, EXPORT)


def cleaned(spark: SparkSession, data_dir: str, cells: bool = True) -> DataFrame:
    """The hourly export cleaned: unmet-demand lines only, typed, with their H3 cell if wanted."""
    return CL.clean_bookings(raw_export(spark, data_dir), cells=cells)


def filtered(spark: SparkSession, data_dir: str, cells: bool = True) -> DataFrame:
    """The dashboard's opening view of the cleaned export."""
    return default_filter(cleaned(spark, data_dir, cells))


# --- raw column rules, one row per raw line -------------------------------


def split_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line's packed pickup text split into latitude and longitude (nulls when malformed)."""
    raw = raw_export(spark, data_dir)
    lat, lng = C.split_location(F.col("Location"))
    return raw.select("row_id", F.col("Location").alias("location"), lat.alias("lat"), lng.alias("lng"))


def coerce_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw booking count as an integer; 1 when it is not a plain number."""
    raw = raw_export(spark, data_dir)
    return raw.select(
        "row_id", F.col("TotalBookings").alias("raw"), C.whole_number(F.col("TotalBookings"), 1).alias("total_bookings")
    )


def coerce_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw booking hour as an integer; 0 when it is not a plain number, no range check."""
    raw = raw_export(spark, data_dir)
    return raw.select(
        "row_id", F.col("bookinghour").alias("raw"), C.whole_number(F.col("bookinghour"), 0).alias("booking_hour")
    )


def weekday_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw weekday read as an ISO number; other numbers give Monday, text gives null."""
    raw = raw_export(spark, data_dir)
    return raw.select(
        "row_id", F.col("dayofweek").alias("raw"), C.weekday_from_number(F.col("dayofweek")).alias("day_name")
    )


def weekday_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekday of the older export trimmed and capitalised, abbreviations and digits kept."""
    raw = read_table(spark, data_dir, EXPORT_NAMED)
    return raw.select(
        "row_id", F.col("dayofweek").alias("raw"), C.weekday_from_text(F.col("dayofweek")).alias("day_name")
    )


def weekday_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export table: the weekday reading, its rows and rows with a valid day name."""
    parts = []
    for name in (EXPORT, EXPORT_NAMED):
        raw = read_table(spark, data_dir, name)
        mode = CL.weekday_mode(raw)
        day = CL.day_name_column(F.col("dayofweek"), mode)
        parts.append(
            raw.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(day.isin(*C.DAY_NAMES), F.lit(1))).alias("rows_valid_day"),
            ).select(F.lit(name).alias("table_name"), F.lit(mode).alias("mode"), "rows", "rows_valid_day")
        )
    return parts[0].unionByName(parts[1])


def normalise_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trimmed outcome code and whether it counts as unmet demand (case-sensitive)."""
    raw = raw_export(spark, data_dir)
    status = C.status_code(F.col("item_status"))
    return raw.select(
        "row_id", F.col("item_status").alias("raw"), status.alias("status"), C.is_unmet(status).alias("is_unmet")
    )


def airport_tag_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport flag of every line of both exports; 'No' where an export has no such column."""
    parts = []
    for name in (EXPORT, EXPORT_NAMED):
        raw = read_table(spark, data_dir, name)
        parts.append(raw.select(F.lit(name).alias("table_name"), "row_id", CL.airport_tag_column(raw).alias("airport_tag")))
    return parts[0].unionByName(parts[1])


def csv_scan_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with the missing-value words as nulls."""
    return SRC.scan_with_nulls(raw_export(spark, data_dir))


def export_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which column fills each required or optional role in each export."""
    exports = {name: read_table(spark, data_dir, name) for name in (EXPORT, EXPORT_NAMED)}
    return SRC.schema_report(spark, exports)


# --- cleaned tables ---------------------------------------------------------


def clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the hourly export and write the cleaned table."""
    return write_and_reload(cleaned(spark, data_dir), run_folder(spark, "clean_bookings"))


def clean_bookings_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the older export format (weekday names, no airport column) and write it."""
    df = CL.clean_bookings(read_table(spark, data_dir, EXPORT_NAMED))
    return write_and_reload(df, run_folder(spark, "clean_bookings_named"))


def combined_clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both formats cleaned, each with its own weekday reading, into one written table."""
    parts = [
        CL.clean_bookings(read_table(spark, data_dir, name)).select(F.lit(name).alias("source"), "*")
        for name in (EXPORT, EXPORT_NAMED)
    ]
    return write_and_reload(parts[0].unionByName(parts[1]), run_folder(spark, "combined_clean_bookings"))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dropped export line with the reason, written to the quarantine table."""
    return write_and_reload(CL.quarantine(raw_export(spark, data_dir)), run_folder(spark, "quarantine"))


def source_fallback_load(spark: SparkSession, data_dir: str, fallback_dir: str | None = None) -> DataFrame:
    """Clean the export of the data folder, or of the fallback folder when it can't be read to its end."""
    locations = [table_path(folder, EXPORT) for folder in (data_dir, fallback_dir) if folder]
    return SRC.load_first_readable(
        spark, locations, load=lambda raw: write_and_reload(CL.clean_bookings(raw), run_folder(spark, "loaded"))
    )


def clean_csv_export(spark: SparkSession, first: str, second: str) -> DataFrame:
    """Clean a delivered CSV export, or its second copy when the first is missing or damaged.

    `copy_used` tells which one the rows come from; they are never mixed.
    """
    def load(raw: DataFrame, copy: str) -> DataFrame:
        typed = raw.withColumn("row_id", F.col("row_id").cast("bigint"))
        return write_and_reload(CL.clean_bookings(typed).withColumn("copy_used", F.lit(copy)), run_folder(spark, "csv-export"))

    try:
        return SRC.load_first_readable(spark, [first], "csv", lambda raw: load(raw, "first"))
    except SRC.ExportLoadError:
        return SRC.load_first_readable(spark, [second], "csv", lambda raw: load(raw, "second"))


def snapshot_folder(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where the snapshot of a data folder lives: the same for every call and session."""
    return os.path.join(lasting_root(spark), "gapmap", f"{name}-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}")


def snapshot_refresh(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Serve cleaned bookings from the stored snapshot, rebuilt once it is an hour old."""
    snap = CleanSnapshot(spark, folder or snapshot_folder(spark, "snapshot", data_dir))
    return snap.get(lambda: cleaned(spark, data_dir))


def upsert_snapshot(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the export into the stored snapshot and return the current version of every line."""
    snap = LineSnapshot(spark, folder or snapshot_folder(spark, "line-snapshot", data_dir))
    return snap.merge(raw_export(spark, data_dir))


def shared_snapshot(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load both exports into one stored snapshot from three sessions at once; return every line's current version."""
    folder = folder or snapshot_folder(spark, "shared-lines", data_dir)
    day_modes = {EXPORT: CL.NUMERIC, EXPORT_NAMED: CL.TEXT}
    correction = F.col("export_file").endswith("_corr.csv")

    def load(source: str, wanted: Column) -> None:
        session = spark.newSession()
        SharedSnapshot(session, folder, day_modes).load(read_table(session, data_dir, source).where(wanted), source)

    with ThreadPoolExecutor() as sessions:
        loads = [sessions.submit(load, *part) for part in ((EXPORT, ~correction), (EXPORT, correction), (EXPORT_NAMED, F.lit(True)))]
    for done in loads:
        done.result()
    return SharedSnapshot(spark, folder, day_modes).served()


def booking_line_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Add the export's files to the stored history and return every line version with the time it held."""
    history = LineHistory(spark, folder or snapshot_folder(spark, "line-history", data_dir))
    return write_and_reload(history.merge(raw_export(spark, data_dir)), run_folder(spark, "line-history"))


# --- filtered views and aggregates ------------------------------------------


def filter_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """The opening view: the four statuses, the seven day names, hours 0-23, every airport flag."""
    return filtered(spark, data_dir)


def filter_bookings_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evening no-airport trips on Friday and Saturday that had no taker or were cancelled by the driver."""
    return filter_bookings(
        cleaned(spark, data_dir),
        statuses=("NO_TAKER", "CANCELLED_BY_DRIVER"),
        days=("Friday", "Saturday"),
        hours=(17, 18, 19, 20),
        airport="No",
    )


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, lines and share per failure status in the opening view, largest first."""
    return A.status_breakdown(filtered(spark, data_dir, cells=False))


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline total, its label and the failure status losing the most bookings."""
    return A.kpis(filtered(spark, data_dir, cells=False))


NO_MATCH_DAYS = ("Funday",)


def kpis_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures for a filter that matches nothing (a weekday that does not exist).

    The refresh also builds the heat layer and the breakdown for the same
    filter; both are empty tables that keep their columns.
    """
    from gapmap.plans.dashboard import refresh

    return refresh(spark, raw_export(spark, data_dir), days=NO_MATCH_DAYS).kpis


def breakdown_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status breakdown within each weekday."""
    return A.status_breakdown(filtered(spark, data_dir, cells=False), by=("day_name",))


def breakdown_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status breakdown within each hour of the day."""
    return A.status_breakdown(filtered(spark, data_dir, cells=False), by=("booking_hour",))


def top_gap_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failure status losing the most bookings in each hour, to schedule supply by hour."""
    return A.top_gap_per(filtered(spark, data_dir, cells=False), "booking_hour", "hour_bookings").drop("color")


def hour_day_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmet bookings per weekday (rows) and hour (columns h00..h23) for a time heatmap."""
    return A.hour_day_matrix(filtered(spark, data_dir, cells=False))


def airport_mode_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals under airport modes All, Yes and No (case-sensitive flags make Yes + No < All)."""
    return A.airport_mode_totals(filtered(spark, data_dir, cells=False))


def demand_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregated cleaned bookings, written as a table partitioned by status."""
    cube = A.demand_cube(cleaned(spark, data_dir))
    return write_and_reload(cube, run_folder(spark, "demand_cube"), partition_by=("status",)).select(
        "h3_cell", "status", "day_name", "booking_hour", "airport_tag", "bookings", "rows"
    )


def status_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels and colours for every outcome code in the export."""
    raw = raw_export(spark, data_dir)
    status = C.status_code(F.col("item_status"))
    counts = raw.select(status.alias("status")).where(F.col("status").isNotNull()).groupBy("status").count()
    return counts.select(
        "status",
        F.col("count").alias("rows"),
        C.short_label(F.col("status")).alias("short_label"),
        C.long_label(F.col("status")).alias("long_label"),
        C.status_colour(F.col("status")).alias("color"),
    )


# --- cells and the map --------------------------------------------------------


def hex_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsed pickup points with their cell and raw row count."""
    raw = raw_export(spark, data_dir)
    lat, lng = C.split_location(F.col("Location"))
    points = raw.select(lat.alias("lat"), lng.alias("lng")).where(F.col("lat").isNotNull())
    counted = points.groupBy("lat", "lng").agg(F.count(F.lit(1)).alias("rows"))
    return with_hex_cell(counted).select("lat", "lng", "h3_cell", "rows")


def cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed bookings and lines per occupied H3 cell of the opening view."""
    return CELLS.cell_density(filtered(spark, data_dir))


def cell_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell: density scaled to the busiest cell, colour, opacity and label."""
    return CELLS.cell_style(CELLS.cell_density(filtered(spark, data_dir)))


def hex_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and outline of every occupied cell."""
    return CELLS.hex_geometry(CELLS.cell_density(filtered(spark, data_dir)).select("h3_cell"))


def heat_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete map layer of the opening view."""
    return CELLS.heat_layer(filtered(spark, data_dir))


def landmark_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landmark with the unmet bookings of the cell it stands in."""
    density = CELLS.cell_density(filtered(spark, data_dir))
    return CELLS.landmark_layer(read_table(spark, data_dir, "landmarks"), density)


def hottest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cells losing the most bookings, ranked, with their share."""
    return CELLS.hottest_cells(CELLS.cell_density(filtered(spark, data_dir)))


def cell_top_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell, the failure status losing the most bookings there, to colour the map by cause."""
    return A.top_gap_per(filtered(spark, data_dir), "h3_cell", "density")


def peak_hour_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occupied cell, the hour of day that loses the most bookings, to schedule supply per area."""
    return A.peak_hour_per_cell(filtered(spark, data_dir))


def day_hour_top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each weekday and hour, the three cells losing the most bookings, for time-aware dispatch."""
    return CELLS.top_cells_per_slot(filtered(spark, data_dir))


def distinct_locations_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and exact distinct pickup points per cell."""
    return CELLS.distinct_points_per_cell(filtered(spark, data_dir))


def approx_distinct_locations_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and a HyperLogLog estimate of distinct pickup points per cell."""
    return CELLS.approx_distinct_points_per_cell(filtered(spark, data_dir))


def approx_location_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of per-point unmet bookings, showing how concentrated demand is."""
    return CELLS.point_total_quantiles(filtered(spark, data_dir, cells=False))


def unmet_rate_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell, the share of all booked demand that went unmet."""
    classified = CL.classify_export(raw_export(spark, data_dir), day_mode=CL.NUMERIC)
    return CELLS.unmet_rate_by_cell(classified)


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of adjacent hot cells (scaled density at least 0.25) with size and bookings."""
    styled = CELLS.cell_style(CELLS.cell_density(filtered(spark, data_dir)))
    return REG.hotspot_regions(styled)


def significant_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occupied cell and hour, how far the unmet bookings around it exceed what is usual (Gi* score)."""
    return HOT.significant_hotspots(filtered(spark, data_dir))


def driver_waiting_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten places for idle drivers to wait, as near to the unmet bookings as possible."""
    return WAIT.waiting_points(filtered(spark, data_dir, cells=False))


def points_with_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pickup points on the globe with their summed bookings of the opening view."""
    view = filtered(spark, data_dir, cells=False).where("lat <= 90")
    return view.groupBy("lat", "lng").agg(F.sum("total_bookings").alias("bookings"))


def nearest_landmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landmark nearest to every pickup point with unmet demand, so that reports can name places people know."""
    return NEAR.nearest_landmarks(points_with_bookings(spark, data_dir), read_table(spark, data_dir, "landmarks"))


def street_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup points where bookings crowd within 100 metres, grouped into places small enough to send a driver to."""
    return ST.street_hotspots(points_with_bookings(spark, data_dir).where("bookings > 0"))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell and day, how far unmet bookings depart from the last four weeks, to notice incidents."""
    return TR.unusual_days(settled(TR.hourly_sums(TR.dated_lines(raw_export(spark, data_dir)))))


def daily_figure_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's unmet bookings changed as late files and corrections came in."""
    return TR.figure_settling(raw_export(spark, data_dir))


def weekly_cell_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmet bookings per cell and week with corrections applied, and the change from week to week."""
    return TR.weekly_cell_trend(settled(TR.hourly_sums(TR.dated_lines(raw_export(spark, data_dir)))))


def forecast_unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the coming week's forecast per cell and hour; return that of the last known week beside what came true."""
    lines = settled(TR.hourly_sums(TR.dated_lines(raw_export(spark, data_dir))))
    latest = lines.agg(F.max("date")).first()[0]
    if latest:
        coming = TR.forecast_week(lines, latest + dt.timedelta(days=1))
        write_and_reload(coming, run_folder(spark, "forecast"))
    return TR.backtest(lines)


# --- clicks and requests --------------------------------------------------------


def probe_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct map click's cell and whether it holds any bookings of the opening view."""
    return DD.probe_cells(read_table(spark, data_dir, "map_probes"), filtered(spark, data_dir))


def cell_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status breakdown inside every occupied cell, shares of the cell total."""
    return DD.cell_status_breakdown(filtered(spark, data_dir))


def drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each click in an occupied cell, that cell's status breakdown."""
    return DD.drill_down(read_table(spark, data_dir, "map_probes"), filtered(spark, data_dir))


def breakdown_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status breakdown of every submitted filter, in one batch."""
    return REQ.breakdown_by_request(read_table(spark, data_dir, "filter_requests"), cleaned(spark, data_dir, cells=False))


def kpis_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of every submitted filter, in one batch."""
    return REQ.kpis_by_request(read_table(spark, data_dir, "filter_requests"), cleaned(spark, data_dir, cells=False))


def cell_density_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cell density, scaled value and colour of every submitted filter, in one batch."""
    return REQ.cell_density_by_request(read_table(spark, data_dir, "filter_requests"), cleaned(spark, data_dir))


def drill_down_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request with a map point, its cell's breakdown, or the whole filtered breakdown."""
    return REQ.drill_down_by_request(read_table(spark, data_dir, "filter_requests"), cleaned(spark, data_dir))


def session_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each map click showed under the filter that its session had set at that moment."""
    probes, requests = (read_table(spark, data_dir, name) for name in ("map_probes", "filter_requests"))
    return SES.replay_sessions(probes, requests, cleaned(spark, data_dir))


# --- export files -----------------------------------------------------------------


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: the hour it covers, when it was written, its delay and whether it is late."""
    raws = [read_table(spark, data_dir, name) for name in (EXPORT, EXPORT_NAMED)]
    return FILES.late_file_report(raws)


def late_file_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmet bookings carried by files of either export written more than an hour after the hour they cover."""
    named = FILES.late_file_impact(read_table(spark, data_dir, EXPORT_NAMED), CL.TEXT)
    return FILES.late_file_impact(raw_export(spark, data_dir)).unionByName(named)


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines read, repeated, kept and rejected by reason, and bookings kept."""
    return FILES.export_file_audit(raw_export(spark, data_dir))


# --- the dashboard ------------------------------------------------------------------


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status breakdown of the opening view; see `gapmap.plans.dashboard` for all three outputs."""
    from gapmap.plans.dashboard import refresh

    return refresh(spark, raw_export(spark, data_dir)).breakdown
