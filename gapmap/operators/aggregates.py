"""Aggregates behind the headline figures, breakdowns and time views.

Each aggregate groups on a small key (status, weekday, hour, cell), so Spark
combines partial sums map-side and shuffles only those; a pickup point or
cell holding a large share of the rows never reaches one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapmap.functions import columns as C


def status_totals(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summed bookings and row count per (by..., status)."""
    return df.groupBy(*by, "status").agg(
        F.sum("total_bookings").alias("bookings"),
        F.count(F.lit(1)).alias("locations"),
    )


def breakdown_from_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Shares of the group total per status, from `status_totals` rows.

    Without `by` the window spans the whole input, which is at most one row
    per status after aggregation.
    """
    group_total = F.sum("bookings").over(Window.partitionBy(*by))
    return totals.withColumn("group_total", group_total).select(
        *by,
        "status",
        C.long_label(F.col("status")).alias("status_label"),
        "bookings",
        "locations",
        C.share_pct(F.col("bookings"), F.col("group_total")).alias("share_pct"),
        F.col("group_total"),
    )


def status_breakdown(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per status: bookings, rows ('locations') and share of the total, largest first.

    With `by`, shares are within each group.  Statuses without rows are
    absent; no rows in, no rows out.
    """
    return ordered_breakdown(status_totals(df, by), by)


def ordered_breakdown(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The breakdown of `status_totals` rows, as `status_breakdown` gives it."""
    out = breakdown_from_totals(totals, by)
    cols = [*by, "status_label", "bookings", "locations", "share_pct"]
    if not by:
        return out.orderBy(F.desc("bookings"), F.asc("status")).select(*cols)
    return out.select(*cols)


def top_status():
    """Aggregate picking the status with the largest bookings, ties to the first code."""
    return F.min_by(F.col("status"), F.struct(-F.col("bookings"), F.col("status")))


def kpis_from_totals(totals: DataFrame) -> DataFrame:
    agg = totals.agg(
        F.coalesce(F.sum("bookings"), F.lit(0).cast("bigint")).alias("total_bookings"),
        top_status().alias("top"),
    )
    return agg.select(
        "total_bookings",
        C.thousands_label(F.col("total_bookings")).alias("total_label"),
        F.coalesce(F.col("top"), F.lit(C.NO_VALUE)).alias("top_status"),
        F.coalesce(C.long_label(F.col("top")), F.lit(C.NO_VALUE)).alias("top_gap"),
    )


def kpis(df: DataFrame) -> DataFrame:
    """One row: total bookings, its label, the top failure status and its label."""
    return kpis_from_totals(status_totals(df))


def top_gap_per(df: DataFrame, key: str, total_name: str) -> DataFrame:
    """Per value of `key`: top status, its long label and colour, its bookings, and the key's total."""
    totals = status_totals(df, (key,))
    best = totals.groupBy(key).agg(
        F.min_by(F.struct("status", "bookings"), F.struct(-F.col("bookings"), F.col("status"))).alias("top"),
        F.sum("bookings").alias(total_name),
    )
    return best.select(
        key,
        F.col("top.status").alias("top_status"),
        C.long_label(F.col("top.status")).alias("top_gap"),
        C.status_colour(F.col("top.status")).alias("color"),
        F.col("top.bookings").alias("top_bookings"),
        F.col(total_name),
    )


def hour_day_matrix(df: DataFrame) -> DataFrame:
    """Seven rows, Monday to Sunday, with bookings per hour h00..h23 and their total."""
    spark = df.sparkSession
    hours = list(range(24))
    pivot = df.groupBy("day_name").pivot("booking_hour", hours).agg(F.sum("total_bookings"))
    days = spark.createDataFrame([(i, d) for i, d in enumerate(C.DAY_NAMES)], "day_order int, day_name string")
    full = F.broadcast(days).join(pivot, "day_name", "left")
    hour_cols = [F.coalesce(F.col(str(h)), F.lit(0).cast("bigint")).alias(f"h{h:02d}") for h in hours]
    out = full.select("day_order", "day_name", *hour_cols)
    out = out.withColumn("total", sum((F.col(f"h{h:02d}") for h in hours[1:]), F.col("h00")))
    return out.orderBy("day_order").drop("day_order")


def demand_cube(df: DataFrame) -> DataFrame:
    """Bookings and rows per (h3_cell, status, day_name, booking_hour, airport_tag)."""
    return df.groupBy("h3_cell", "status", "day_name", "booking_hour", "airport_tag").agg(
        F.sum("total_bookings").alias("bookings"),
        F.count(F.lit(1)).alias("rows"),
    )


def airport_mode_totals(df: DataFrame) -> DataFrame:
    """Bookings and rows under airport modes All, Yes and No, in one pass."""
    one = df.agg(
        *[
            agg
            for mode, cond in (("All", F.lit(True)), ("Yes", F.col("airport_tag") == "Yes"), ("No", F.col("airport_tag") == "No"))
            for agg in (
                F.coalesce(F.sum(F.when(cond, F.col("total_bookings"))), F.lit(0).cast("bigint")).alias(f"b_{mode}"),
                F.count(F.when(cond, F.lit(1))).alias(f"r_{mode}"),
            )
        ]
    )
    return one.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("airport_mode"), F.col(f"b_{m}").alias("total_bookings"), F.col(f"r_{m}").alias("rows"))
                    for m in ("All", "Yes", "No")
                ]
            )
        ).alias("t")
    ).select("t.*")


def peak_hour_per_cell(df: DataFrame) -> DataFrame:
    """Per cell: the hour of day losing the most bookings (ties to the earlier hour), its bookings and the cell's total."""
    per_hour = df.groupBy("h3_cell", "booking_hour").agg(F.sum("total_bookings").alias("bookings"))
    best = per_hour.groupBy("h3_cell").agg(
        F.min_by(F.struct("booking_hour", "bookings"), F.struct(-F.col("bookings"), F.col("booking_hour"))).alias("top"),
        F.sum("bookings").alias("cell_bookings"),
    )
    return best.select(
        "h3_cell",
        F.col("top.booking_hour").alias("peak_hour"),
        F.col("top.bookings").alias("peak_bookings"),
        "cell_bookings",
    )
