"""Structured Streaming jobs over the export feed and map clicks.

Every job reads its source as a file stream, records progress in a
checkpoint folder and can be stopped and restarted at any point: a restart
resumes after the last committed micro-batch.  Each micro-batch writes a
folder named after its batch id and attempt; a batch replayed after a
failure is skipped when an earlier attempt completed, and readers take only
completed folders, so nothing is written twice and nothing is deleted.

Aggregating jobs keep their running totals in the streaming state store
with no watermark, because late export files must still count; the state is
one row per cell, status or hour window, which grows with the map and the
calendar, not with the number of lines.  Their current answer is the output
of the latest committed batch.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gapmap.functions.h3 import with_hex_cell
from gapmap.operators.aggregates import kpis_from_totals
from gapmap.operators.cleaning import NUMERIC, classify_export, kept_rows, rejected_rows
from gapmap.operators.drilldown import CELL_BREAKDOWN_COLUMNS
from gapmap.operators.filtering import filter_condition

INGEST_KEEP = ("row_id", "export_file", "exported_at")


def file_stream(
    spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows of Parquet files appearing under `source` (a folder or a glob), as a stream.

    Files are taken oldest first; `max_files_per_trigger` bounds the size
    of one micro-batch.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _completed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id -> folder of its completed attempt (one with a _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    done = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            batch_id = int(name.split("=", 1)[1].split("-", 1)[0])
            done.setdefault(batch_id, status.getPath().toString())
    return done


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output unless an earlier attempt already completed it."""
    if batch_id in _completed_batches(df.sparkSession, root):
        return
    df.write.parquet(os.path.join(root, f"batch={batch_id}-{uuid.uuid4().hex[:8]}"))


def _run(writer, available_now: bool) -> StreamingQuery:
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
    return q


def ingest(
    stream: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    day_mode: str = NUMERIC,
    available_now: bool = True,
) -> StreamingQuery:
    """Append cleaned lines to `table` and rejected lines to `quarantine`.

    The weekday reading is fixed for the stream (numeric for the hourly
    export) so it cannot change between batches.  Each of the two outputs
    reads its batch anew: typing the lines twice costs about as much as
    storing them once, and no memory that grows with the batch.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_export(batch, day_mode=day_mode, keep=INGEST_KEEP)
        _write_batch(kept_rows(classified, keep=INGEST_KEEP), table, batch_id)
        _write_batch(rejected_rows(classified), quarantine, batch_id)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def _clean_filtered(stream: DataFrame, day_mode: str, cells: bool = True) -> DataFrame:
    classified = classify_export(stream, day_mode=day_mode, keep=("row_id",))
    return kept_rows(classified, cells=cells).where(filter_condition())


def _complete_totals(agg: DataFrame, out: str, checkpoint: str, finish, available_now: bool) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(finish(batch), out, batch_id)

    writer = agg.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def cell_density_stream(
    stream: DataFrame, out: str, checkpoint: str, day_mode: str = NUMERIC, available_now: bool = True
) -> StreamingQuery:
    """Keep per-cell density and rows of the opening view current in `out`."""
    agg = _clean_filtered(stream, day_mode).groupBy("h3_cell").agg(
        F.sum("total_bookings").alias("density"), F.count(F.lit(1)).alias("rows")
    )
    return _complete_totals(agg, out, checkpoint, lambda b: b, available_now)


def kpis_stream(
    stream: DataFrame, out: str, checkpoint: str, day_mode: str = NUMERIC, available_now: bool = True
) -> StreamingQuery:
    """Keep the headline total and top failure status current in `out`; they need no map cells."""
    agg = _clean_filtered(stream, day_mode, cells=False).groupBy("status").agg(F.sum("total_bookings").alias("bookings"))
    return _complete_totals(agg, out, checkpoint, kpis_from_totals, available_now)


def export_hour_totals_stream(
    stream: DataFrame, out: str, checkpoint: str, day_mode: str = NUMERIC, available_now: bool = True
) -> StreamingQuery:
    """Per one-hour window of exported_at: lines read, lines kept and bookings kept."""
    classified = classify_export(stream, day_mode=day_mode, keep=("exported_at",))
    kept = F.col("reject_reason").isNull()
    agg = classified.groupBy(F.window("exported_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(kept, F.lit(1))).alias("rows_kept"),
        F.coalesce(F.sum(F.when(kept, F.col("total_bookings"))), F.lit(0).cast("bigint")).alias("bookings_kept"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(F.col("w.start").alias("window_start"), "rows_read", "rows_kept", "bookings_kept")

    return _complete_totals(agg, out, checkpoint, finish, available_now)


def probe_drill_down_stream(
    probes: DataFrame, cell_breakdown: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Answer each click with its cell's status breakdown, appending to `out`.

    A click logged twice is answered once: click ids already seen are kept
    in the state store.  The file sink commits each batch exactly once.  The
    per-cell breakdown is settled once, so micro-batches read it instead of
    recomputing the bookings behind it.
    """
    from gapmap.storage import settled

    cell_breakdown = settled(cell_breakdown)
    located = with_hex_cell(probes.dropDuplicates(["probe_id"]))
    answers = located.where(F.col("h3_cell").isNotNull()).join(cell_breakdown, "h3_cell").select(
        "probe_id", *CELL_BREAKDOWN_COLUMNS
    )
    writer = answers.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _run(writer.outputMode("append"), available_now)


def latest_answer(spark: SparkSession, out: str) -> DataFrame:
    """The answer written by the latest completed batch of an aggregating job."""
    done = _completed_batches(spark, out)
    return spark.read.parquet(done[max(done)])


def appended_output(spark: SparkSession, out: str, schema=None) -> DataFrame:
    """Every row appended by a batch-folder job (ingest) so far, one completed attempt per batch."""
    done = _completed_batches(spark, out)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*[done[b] for b in sorted(done)])
