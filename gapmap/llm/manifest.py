"""A Merkle manifest of a table of documents: proof of every document's content and place.

Each document is a leaf, a SHA-256 digest of its values. The leaves of a group stand in order; every
`ARITY` consecutive nodes become one parent until a single node, the group's subroot, remains. The
subroots form one more tree, whose root stands for the whole table. Digests are lower-case hex text, and a
parent is the digest of its children in a row.

The leaves are cut into aligned blocks of a few levels each. A block keeps every level as one string, in
which nodes have a fixed width: parents are digests of substrings, and the siblings of a node are what
flanks it. The blocks' own digests are the leaves of the next round, so a group of any size takes a few
rounds, and no task ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapmap.storage import run_folder, write_and_reload

#: Nodes under a parent, and levels in a block.
ARITY, LEVELS = 3, 5
#: Characters of a digest.
WIDTH = 64

_PATH = "array<struct<before: binary, after: binary>>"


def document_leaf(*values: Column | str) -> Column:
    """Digest of a document's values: each as `-` if null, else its length in UTF-8 bytes, a colon and its text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def siblings_digest(path: Column) -> Column:
    """Digest of all siblings on the way from a leaf to the root, left to right and level by level."""
    beside = F.aggregate(path, F.lit(b""), lambda known, step: F.concat(known, step["before"], step["after"]))
    return F.sha2(beside, 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to; it is the manifest's root only if nothing has changed."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node.cast("binary"), step["after"]), 256))


def _digits(level: Column, first: Column, count: Column | int) -> Column:
    """`count` digests of a level, from number `first` on."""
    return F.substring(level, (first * WIDTH + 1).cast("int"), (F.lit(count) * WIDTH).cast("int"))


def _levels(members: Column, only_block: Column) -> Column:
    """A block's levels, its leaves first. A block that is a whole tree ends where one node remains."""
    leaves = F.array_join(F.transform(members, lambda m: m["digest"]), "").cast("binary")

    def parents(levels: Column) -> Column:
        below = F.element_at(levels, -1)
        last = F.ceil(F.length(below) / (ARITY * WIDTH)) - 1
        above = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: F.sha2(_digits(below, i * ARITY, ARITY), 256))
        grown = F.concat(levels, F.array(F.array_join(above, "").cast("binary")))
        return F.when(only_block & (F.length(below) == WIDTH), levels).otherwise(grown)

    return F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array(leaves), lambda levels, _: parents(levels))


def _path(levels: Column, number: Column) -> Column:
    """What flanks a leaf, and then its ancestors, on each level of its block but the last."""

    def flanks(level: Column, height: Column) -> Column:
        at = F.floor(number / F.pow(F.lit(ARITY), height)).cast("long")
        run = at - at % ARITY
        return F.struct(_digits(level, run, at - run).alias("before"), _digits(level, at + 1, run + ARITY - 1 - at).alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), flanks)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds `number`: each row's place in its group, from 0. Groups may be as large as the table."""
    spread = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    spread = spread.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()})
    spread = write_and_reload(spread, run_folder(rows.sparkSession, "ordered-leaves"))
    parts = spread.groupBy("group", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"))
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select("group", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return spread.join(begins, ["group", "part"]).select(*rows.columns, (F.col("place") + F.col("shift")).alias("number"))


def _trees(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Builds the tree of every group over nodes (group, number, digest, row), numbered from 0 without gaps.

    Returns (group, root), and (group, digest, row, path) per node.
    """
    spark, size = nodes.sparkSession, ARITY**LEVELS
    rounds = []
    while True:
        last = nodes.groupBy("group").agg(F.max("number").alias("last"))
        members = F.array_sort(F.collect_list(F.struct("number", "digest", "row")))
        blocks = nodes.groupBy("group", F.expr(f"number div {size}").alias("block")).agg(members.alias("members"))
        blocks = blocks.join(last, "group").withColumn("levels", _levels(F.col("members"), F.col("last") < size))
        rows = F.transform("members", lambda m: m["row"]).alias("rows")
        blocks = write_and_reload(blocks.select("group", "block", "last", "levels", rows), run_folder(spark, "tree-levels"))
        rounds.append(blocks)
        top = F.element_at("levels", -1).cast("string")
        if blocks.where(F.col("last") >= size).isEmpty():
            break
        nodes = blocks.select("group", F.col("block").alias("number"), top.alias("digest"), F.col("block").alias("row"))
    roots = rounds[-1].select("group", top.alias("root"))
    further = None
    for blocks in reversed(rounds):
        if further is None:
            blocks = blocks.withColumn("further", F.array().cast(_PATH))
        else:
            blocks = blocks.join(further.select("group", F.col("row").alias("block"), F.col("path").alias("further")), ["group", "block"])
        nodes = F.transform(
            "rows",
            lambda row, i: F.struct(
                _digits(F.col("levels")[0], i, 1).cast("string").alias("digest"),
                row.alias("row"),
                F.concat(_path(F.col("levels"), i), F.col("further")).alias("path"),
            ),
        )
        further = blocks.select("group", F.inline(nodes))
    return roots, further


def build_manifest(docs: DataFrame, columns: Sequence[str], group_column: str = "source", id_column: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: its id, the columns to `keep`, leaf, subroot, root and path.

    `columns` are the values that a leaf covers, in order. Leaves stand in ascending order of id within their
    group, nulls first, and rows of equal id in the order of their digests; groups stand in ascending order of
    their UTF-8 bytes, the null one first. `path` holds what stands before and after the document's node on
    each level up to the root, for `siblings_digest` and `folded_root`. An empty table has an empty manifest.

    To check documents later, join them to the stored manifest by id and compare `folded_root` of their
    present leaf with the root.
    """
    kept = F.struct(*(F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate([id_column, *keep])))
    leaves = docs.select(
        F.struct(F.col(f"`{group_column}`").alias("name")).alias("group"),
        F.col(f"`{id_column}`").alias("id"),
        document_leaf(*(F.col(f"`{c}`") for c in columns)).alias("digest"),
        kept.alias("row"),
    )
    subroots, documents = _trees(_numbered(leaves, "id", "digest").drop("id"))
    one_tree = subroots.select(F.lit(0).alias("group"), F.col("root").alias("digest"), F.col("group").alias("row"))
    roots, groups = _trees(_numbered(one_tree, "row"))
    groups = groups.join(roots, "group").select(F.col("row").alias("group"), F.col("digest").alias("subroot"), "root", F.col("path").alias("_upper"))
    return documents.join(groups, "group").select(
        *(F.col(f"row._{i}").alias(c) for i, c in enumerate([id_column, *keep])),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.concat("path", "_upper").alias("path"),
    )
