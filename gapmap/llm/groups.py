"""Groups of linked rows: connected components, and comparing the members of large groups in blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapmap.storage import run_folder, write_and_reload


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b), whose component is its smallest node.

    Each turn ties every node to the smallest node it knows of, first among larger neighbours and then
    among smaller ones, until all point at their component. The links of each turn are written to the
    shared folder, so that a lost executor costs one turn at most.
    """
    spark = links.sparkSession
    ends = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = write_and_reload(ends.where("high > low").distinct(), run_folder(spark, "links"))
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            break
        before = state
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        outer = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        outer = outer.distinct()
        inner_least = outer.groupBy("high").agg(F.min("low").alias("least"))
        joined = outer.join(inner_least, "high")
        inner = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            inner_least.select("high", F.col("least").alias("low"))
        )
        edges = write_and_reload(inner.where("high > low").distinct(), run_folder(spark, "links"))
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def in_blocks(rows: DataFrame, keys: list[str], node: str, columns: list[str], size: int, weight: Column | None = None) -> DataFrame:
    """Packs the rows of each key into blocks of about `size`: keys and `members`, an array of structs.

    Rows may weigh more than 1.

    However many rows share a key, a block stays small; comparing blocks with each other then covers a
    group without ever gathering it in one task.
    """
    counts = rows.groupBy(*keys).agg(F.sum(F.lit(1) if weight is None else weight).alias("_count"))
    block = F.pmod(F.xxhash64(node), F.ceil(F.col("_count") / size))
    packed = rows.join(counts, keys).groupBy(*keys, block.alias("_block"))
    return packed.agg(F.collect_list(F.struct(*columns)).alias("members")).drop("_block")
