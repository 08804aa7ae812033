"""Replaying dashboard sessions: what each map click showed when it was made.

Requests and clicks of a session form one sequence in time.  Two running windows
over it find the request in force at each click and the last click since then that
counted.  Which cells hold bookings under which filter is looked up afterwards, once per
distinct pair of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapmap.functions.h3 import with_hex_cell
from gapmap.operators.drilldown import distinct_probes
from gapmap.operators.requests import coarse_cube, filter_cube, setting_status_totals, totals_in_cells, with_setting
from gapmap.storage import settled


def clicks_in_context(probes: DataFrame, requests: DataFrame) -> DataFrame:
    """Per distinct click the request in force (null before the first) and the cell last clicked under it.

    A click counts if both coordinates are finite and neither is exactly 0.
    """
    clicks = distinct_probes(probes)
    counts = F.abs("lat") + F.abs("lng") < float("inf")  # NaN is greater
    counts &= (F.col("lat") != 0) & (F.col("lng") != 0)
    clicks = with_hex_cell(clicks.select("session_id", F.col("probed_at").alias("at"), "probe_id", *(F.when(counts, F.col(c)).alias(c) for c in ("lat", "lng"))))
    asked = requests.select("session_id", F.col("requested_at").alias("at"), "request_id")
    # of one moment, requests come first
    together = asked.unionByName(clicks.select("session_id", "at", "probe_id", "h3_cell"), allowMissingColumns=True)
    order = [F.col("at"), F.col("probe_id").asc_nulls_first(), F.col("request_id")]
    so_far = Window.partitionBy("session_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = together.withColumns(
        {"in_force": F.last("request_id", ignorenulls=True).over(so_far), "epoch": F.count("request_id").over(so_far)}
    )
    since = Window.partitionBy("session_id", "epoch").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    selected = placed.withColumn("clicked", F.last("h3_cell", ignorenulls=True).over(since))
    return selected.where("probe_id is not null").select("probe_id", "session_id", F.col("in_force").alias("request_id"), F.col("clicked").alias("h3_cell"))


def replay_sessions(probes: DataFrame, requests: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per distinct click: probe_id, session_id, request_id, h3_cell and shown_bookings.

    A click selects its cell if rows of the filter in force lie there and clears the
    selection otherwise; so does each new request.  Clicks without usable
    coordinates leave it.  shown_bookings are those of the selected cell, or of all
    filtered rows where none is selected.
    """
    clicks = settled(clicks_in_context(probes, requests))
    opening = F.struct(
        F.array().cast("array<string>").alias("statuses"), F.array().cast("array<string>").alias("days"), F.array().cast("array<int>").alias("hours"), F.lit("All").alias("airport")
    )
    settings = with_setting(requests).select("request_id", "setting")
    clicks = clicks.join(settings, "request_id", "left").withColumn("setting", F.coalesce("setting", opening))
    cube = settled(filter_cube(clean, True))
    pairs = clicks.where("h3_cell is not null").select("setting", "h3_cell").distinct()
    in_cell = totals_in_cells(pairs, cube).select("setting", "h3_cell", F.col("bookings").alias("cell_bookings"))
    overall = setting_status_totals(clicks.select("setting").distinct(), coarse_cube(cube)).groupBy("setting").agg(F.sum("bookings").alias("all_bookings"))
    shown = clicks.join(in_cell, ["setting", "h3_cell"], "left").join(overall, "setting", "left")
    return shown.select(
        "probe_id",
        "session_id",
        "request_id",
        F.when(F.col("cell_bookings").isNotNull(), F.col("h3_cell")).alias("h3_cell"),
        F.coalesce("cell_bookings", "all_bookings", F.lit(0)).alias("shown_bookings"),
    )
