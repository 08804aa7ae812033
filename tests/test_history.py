"""Line history: versions, validity intervals, and the laws that tie it to the snapshot."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from gapmap.plans import jobs

SNAPSHOT_COLUMNS = ["row_id", "export_file", "total_bookings", "booking_hour", "day_name", "status", "airport_tag", "h3_cell"]


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    """The lines that have several versions, and some that have one."""
    lines = jobs.raw_export(spark, odd_dir)
    several = lines.groupBy("row_id").agg(F.countDistinct("export_file").alias("n")).where("n > 1 or row_id % 40 = 0")
    return lines.join(several.select("row_id"), "row_id").persist()


def test_stored_tables_outlive_the_session(spark, small_dir):
    """A second session has its own checkpoint folder, and still finds what the first one stored."""
    first = jobs.snapshot_refresh(spark, small_dir)
    own = spark.sparkContext.getCheckpointDir()
    try:
        spark.sparkContext.setCheckpointDir(own.rstrip("/").rsplit("/", 1)[0])
        assert spark.sparkContext.getCheckpointDir() != own
        assert set(jobs.snapshot_refresh(spark, small_dir).inputFiles()) == set(first.inputFiles())
    finally:
        assert first.count() == jobs.cleaned(spark, small_dir).count()
