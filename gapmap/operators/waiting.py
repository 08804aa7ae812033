"""Where idle drivers should wait: weighted clusters of pickup points."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapmap.storage import settled

PLACES = 10
#: Starting points tried until every place has pickup points of its own.
SEEDS = range(20)


def waiting_points(filtered: DataFrame, places: int = PLACES) -> DataFrame:
    """`places` points that lie as near as possible to the unmet bookings, most bookings first.

    Pickup points weigh as much as their summed bookings; those without a positive sum take no part.  Each
    belongs to the nearest waiting point in degrees.  With no more pickup points than places, each is one.
    """
    points = filtered.groupBy("lat", "lng").agg(F.sum("total_bookings").alias("weight")).where("weight > 0")
    points = settled(points.select("lat", "lng", "weight", array_to_vector(F.array("lat", "lng")).alias("at")))
    if points.count() <= places:
        found = points.select("lat", "lng", F.col("weight").alias("bookings"), F.lit(1).cast("long").alias("pickup_points"))
    else:
        for seed in SEEDS:
            model = KMeans(k=places, featuresCol="at", weightCol="weight", predictionCol="nearest", maxIter=200, tol=1e-6, seed=seed).fit(points)
            share = F.col("weight") / F.sum("weight").over(Window.partitionBy("nearest"))
            nearest = model.transform(points).withColumn("share", share)
            found = settled(
                nearest.groupBy("nearest").agg(
                    F.sum(F.col("lat") * F.col("share")).alias("lat"), F.sum(F.col("lng") * F.col("share")).alias("lng"),
                    F.sum("weight").alias("bookings"), F.count(F.lit(1)).alias("pickup_points"),
                )
            )
            if found.count() == places:
                break
    order = Window.orderBy(F.desc("bookings"), "lat", "lng")  # over the few places
    return found.select(F.row_number().over(order).alias("place"), "lat", "lng", "bookings", "pickup_points")
