"""Connected hotspot regions of adjacent hot cells.

Hot cells are linked to the hot cells they share an edge with, and each
connected group is labelled by its smallest cell id.  Labels spread by
repeated joins over the link table, each round taking the smallest label
seen among a cell and its neighbours and then the label of that label
(pointer jumping, which stays inside the group and roughly halves the
remaining distance), until no label changes.  Every round's labels are
checkpointed to the shared checkpoint folder, which keeps the plan short and
lets a lost executor recompute one round rather than all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapmap.functions.h3 import hex_neighbor_centers, with_hex_cell
from gapmap.storage import shared_root

HOT_NORM = 0.25


def neighbours(cells: DataFrame) -> DataFrame:
    """(src, dst) of each cell and the cells that share an edge with it, whether listed or not."""
    beside = cells.select(F.col("h3_cell").alias("src"), F.inline(hex_neighbor_centers(F.col("h3_cell"))))
    return with_hex_cell(beside, name="dst").select("src", "dst")


def hot_links(hot: DataFrame) -> DataFrame:
    """(src, dst) pairs of hot cells that share an edge, both directions."""
    nbrs = neighbours(hot)
    linked = nbrs.join(hot.select(F.col("h3_cell").alias("dst")), "dst")
    return linked.select("src", "dst").unionByName(linked.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_labels(cells: DataFrame, links: DataFrame) -> DataFrame:
    """(h3_cell, region_id): the smallest cell id of each cell's connected group."""
    shared_root(cells.sparkSession)
    labels = cells.select("h3_cell", F.col("h3_cell").alias("region_id")).checkpoint()
    links = links.checkpoint()
    while True:
        offered = links.join(labels.withColumnRenamed("h3_cell", "src"), "src").select(
            F.col("dst").alias("h3_cell"), "region_id"
        )
        relaxed = labels.unionByName(offered).groupBy("h3_cell").agg(F.min("region_id").alias("region_id"))
        hop = relaxed.select(F.col("h3_cell").alias("region_id"), F.col("region_id").alias("next_id"))
        updated = (
            relaxed.join(hop, "region_id", "left")
            .select("h3_cell", F.least(F.col("region_id"), F.coalesce(F.col("next_id"), F.col("region_id"))).alias("region_id"))
            .checkpoint()
        )
        changed = (
            updated.join(labels.withColumnRenamed("region_id", "old"), "h3_cell")
            .where(F.col("region_id") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            return labels


def hotspot_regions(styled: DataFrame, hot_norm: float = HOT_NORM) -> DataFrame:
    """Per hot cell (norm >= hot_norm): its region id, the region's cell count and bookings."""
    hot = styled.where(F.col("norm") >= F.lit(hot_norm)).select("h3_cell", "density")
    labels = connected_labels(hot.select("h3_cell"), hot_links(hot.select("h3_cell")))
    with_density = labels.join(hot, "h3_cell")
    regions = with_density.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("region_cells"), F.sum("density").alias("region_bookings")
    )
    return with_density.join(regions, "region_id").select("h3_cell", "region_id", "region_cells", "region_bookings")
