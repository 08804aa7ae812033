"""Hotspots that chance does not explain: the Getis-Ord Gi* statistic over map cells and hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapmap.operators.regions import neighbours
from gapmap.storage import settled

HOURS = 24


def significant_hotspots(filtered: DataFrame) -> DataFrame:
    """One row per occupied cell and hour of the day: its bookings and z_score.

    The surroundings of such a unit are its cell and the occupied cells beside it, in
    its hour, the one before and the one after.  The score tells by how many
    standard deviations their bookings exceed what as many units hold on average.  It
    is null where all units hold the same.
    """
    sums = settled(filtered.groupBy("h3_cell", "booking_hour").agg(F.sum("total_bookings").alias("bookings")))
    cells = settled(sums.select("h3_cell").distinct())
    exact = F.col("bookings").cast("decimal(19,0)")
    stats = sums.agg(F.sum(exact).alias("total"), F.sum(exact * exact).alias("squares")).first()
    n = HOURS * cells.count()
    total, squares = int(stats["total"] or 0), int(stats["squares"] or 0)
    mean, deviation = total / max(n, 1), max(n * squares - total * total, 0) ** 0.5 / max(n, 1)

    # each unit's bookings count in three hours, then in its own cell and those beside it
    three = F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda d: (F.col("booking_hour") + d + HOURS) % HOURS)
    around = sums.select("h3_cell", F.explode(three).alias("hour"), "bookings").groupBy("h3_cell", "hour").agg(F.sum("bookings").alias("near"))
    beside = neighbours(cells).join(cells.select(F.col("h3_cell").alias("dst")), "dst").select("src", "dst")
    links = settled(beside.unionByName(cells.select(F.col("h3_cell").alias("src"), F.col("h3_cell").alias("dst"))))
    near = links.join(around.withColumnRenamed("h3_cell", "src"), "src").groupBy(F.col("dst").alias("h3_cell"), F.col("hour").alias("booking_hour"))
    near = near.agg(F.sum("near").alias("near"))
    sizes = links.groupBy(F.col("dst").alias("h3_cell")).agg((3 * F.count(F.lit(1))).alias("k"))

    units = sizes.withColumn("booking_hour", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOURS - 1).cast("long"))))
    units = units.join(sums, ["h3_cell", "booking_hour"], "left").join(near, ["h3_cell", "booking_hour"], "left")
    k, t = F.col("k"), F.coalesce("near", F.lit(0))
    score = (t - k * F.lit(mean)) / (F.lit(deviation) * F.sqrt((k * F.lit(n) - k * k) / F.lit(float(max(n - 1, 1)))))
    return units.select(
        "h3_cell",
        "booking_hour",
        F.coalesce("bookings", F.lit(0)).alias("bookings"),
        (score if deviation else F.lit(None).cast("double")).alias("z_score"),
    )
