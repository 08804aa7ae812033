"""Where jobs read their tables and write their outputs.

Jobs write under the shared folder the cluster names in
`spark.checkpoint.dir`, one fresh sub-folder per run, so a rerun never
overwrites or deletes earlier output.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Whether Spark deletes a query's shuffle files as soon as the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    On a local master with none configured, a private folder is made and
    set; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
        root = tempfile.mkdtemp(prefix="gapmap-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def lasting_root(spark: SparkSession) -> str:
    """The shared folder itself, which later sessions find again.

    Spark gives each session a folder of its own below it, named at random.
    """
    own = shared_root(spark)
    return spark.conf.get("spark.checkpoint.dir", None) or os.path.dirname(own.rstrip("/"))


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job `name` under the shared root."""
    return os.path.join(shared_root(spark), "gapmap", f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries run inside leave no shuffle files on the executors' disks.

    Spark otherwise keeps them until the driver collects garbage, so a job of many steps would hold
    those of all its steps at once.
    """
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def write_and_reload(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `df` as Parquet at `path` and return the written table.

    Reading the written files back cuts the lineage, so later actions do not
    recompute the job.  Nothing reads the job's shuffles again either, so they
    are freed at once.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with freed_shuffles(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def settled(df: DataFrame) -> DataFrame:
    """`df` written to the shared checkpoint folder, for a small table read by several actions.

    The plan that produced it runs once; later actions read the written
    copy, which also survives the loss of the executors that computed it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()
