"""Street-level places where unmet bookings crowd together, across the borders of map cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapmap.functions.sphere import CELL, distance_m, in_cells_around, with_grid_cell
from gapmap.operators.regions import connected_labels
from gapmap.storage import settled

REACH_M = 100.0
#: A point is busy when one in so many of all bookings lies within reach of it.
ONE_IN = 1000


def street_hotspots(points: DataFrame, reach_m: float = REACH_M, one_in: int = ONE_IN) -> DataFrame:
    """The busy ones of points with distinct (lat, lng) and positive `bookings`, grouped into places.

    nearby_bookings sums the bookings within reach, the point's own included.  Busy points within reach of
    each other share a place, also through others between them.  The place is named after its point with
    the most bookings (ties: smallest lat, then lng).

    Distances are computed only around cells that hold enough bookings for a busy point, of which there
    are at most 27 times `one_in` however many points there are.
    """
    points = settled(with_grid_cell(points.select("lat", "lng", "bookings"), reach_m))
    least = -(-(points.agg(F.sum("bookings")).first()[0] or 0) // one_in)
    held = in_cells_around(points.groupBy(*CELL).agg(F.sum("bookings").alias("held")))
    rich = held.groupBy(*CELL).agg(F.sum("held").alias("held")).where(F.col("held") >= least).select(*CELL)

    def within_reach(some: DataFrame, others: DataFrame) -> DataFrame:
        others = others.select(*CELL, *(F.col(c).alias(f"other_{c}") for c in ("lat", "lng", "bookings")))
        return in_cells_around(some).join(others, list(CELL)).where(distance_m("lat", "lng", "other_lat", "other_lng") <= reach_m)

    nearby = within_reach(points.join(rich, list(CELL), "left_semi"), points)
    nearby = nearby.groupBy("lat", "lng", "bookings").agg(F.sum("other_bookings").alias("nearby_bookings"))
    busy = settled(with_grid_cell(nearby.where(F.col("nearby_bookings") >= least), reach_m))

    point = F.struct("lat", "lng")
    links = within_reach(busy, busy).select(point.alias("src"), F.struct(F.col("other_lat").alias("lat"), F.col("other_lng").alias("lng")).alias("dst"))
    labels = connected_labels(busy.select(point.alias("h3_cell")), links).select("h3_cell.*", F.col("region_id").alias("place"))
    members = busy.join(labels, ["lat", "lng"])
    places = members.groupBy("place").agg(
        F.max_by(point, F.struct("bookings", -F.col("lat"), -F.col("lng"))).alias("centre"), F.sum("bookings").alias("place_bookings")
    )
    return members.join(places, "place").select(
        "lat", "lng", "bookings", "nearby_bookings", F.col("centre.lat").alias("place_lat"), F.col("centre.lng").alias("place_lng"), "place_bookings"
    )
