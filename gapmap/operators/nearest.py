"""The landmark nearest to every point, however far away it is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapmap.functions.sphere import CELL, distance_m, in_cells_around, with_grid_cell
from gapmap.storage import settled

#: How far the search reaches, turn by turn, in metres.  The last reach exceeds the globe's diameter.
REACHES_M = (2e3, 16e3, 128e3, 1024e3, 16384e3)
#: Landmarks at most this much farther than the nearest count as equally near.
TIE_M = 0.001


def nearest_landmarks(points: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Adds landmark_id, name and distance_m of the nearest landmark to points with distinct (lat, lng).

    Of equally near landmarks the smallest id wins.  Landmarks without a valid position take no part; the
    three columns are null if none has one.  A point meets only the landmarks within reach; those that find
    none there go on to the next reach, so no turn compares all points with all landmarks.
    """
    marks = landmarks.where("lat between -90 and 90 and lng between -180 and 180").select(
        "landmark_id", "name", F.col("lat").alias("mark_lat"), F.col("lng").alias("mark_lng")
    )
    left, found = points, []
    for reach in REACHES_M:
        near = in_cells_around(with_grid_cell(marks, reach, "mark_lat", "mark_lng"))
        met = with_grid_cell(left, reach).join(near, list(CELL), "left")
        met = met.withColumn("distance_m", distance_m("lat", "lng", "mark_lat", "mark_lng"))
        met = met.withColumn("_least", F.min("distance_m").over(Window.partitionBy("lat", "lng")))
        tied = met.where(F.col("_least").isNull() | (F.col("distance_m") <= F.col("_least") + TIE_M))
        best = F.min(F.struct("landmark_id", "name", "distance_m")).alias("best")
        tried = settled(tied.groupBy(*points.columns, "_least").agg(best))
        # a landmark beyond the reach may have a nearer one outside the cells searched
        sure = F.lit(reach == REACHES_M[-1]) | F.coalesce(F.col("_least") <= reach - TIE_M, F.lit(False))
        found.append(tried.where(sure).select(*points.columns, "best.*"))
        left = tried.where(~sure).select(*points.columns)
        if left.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)
