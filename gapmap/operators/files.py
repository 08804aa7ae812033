"""Reports on delivered export files: lateness and per-file validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapmap.operators.cleaning import NUMERIC, classify_export

# File names end in _YYYYMMDD_HH.csv, optionally _YYYYMMDD_HH_corr.csv for corrections.
FILE_SLOT_PATTERN = r"_([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})(_corr)?\.csv$"
LATE_AFTER_MINUTES = 60
_MICROS_PER_MINUTE = 60_000_000


def file_slot(name: Column) -> Column:
    """The hour a file name covers, as timestamp_ntz; null for other names."""
    parts = [F.regexp_extract(name, FILE_SLOT_PATTERN, g) for g in (1, 2, 3, 4)]
    ok = name.rlike(FILE_SLOT_PATTERN)
    year, month, day, hour = [p.cast("int") for p in parts]
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, F.lit(0), F.lit(0)))


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from start to end, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(_MICROS_PER_MINUTE)).cast("bigint")


def late_file_report(raws: Sequence[DataFrame]) -> DataFrame:
    """One row per export file across the exports: slot, write time, delay, lateness, rows."""
    lines = None
    for raw in raws:
        part = raw.select("export_file", "exported_at")
        lines = part if lines is None else lines.unionByName(part)
    per_file = lines.groupBy("export_file").agg(
        F.max("exported_at").alias("exported_at"), F.count(F.lit(1)).alias("rows")
    )
    slot = file_slot(F.col("export_file"))
    delay = minutes_between(F.col("slot"), F.col("exported_at"))
    return (
        per_file.withColumn("slot", slot)
        .withColumn("delay_minutes", delay)
        .select(
            "export_file",
            "slot",
            "exported_at",
            "delay_minutes",
            (F.col("delay_minutes") > LATE_AFTER_MINUTES).alias("is_late"),
            "rows",
        )
    )


def export_file_audit(raw: DataFrame, day_mode: str = NUMERIC) -> DataFrame:
    """Per export file: lines read, distinct line ids, lines kept and rejected by reason, bookings kept."""
    classified = classify_export(raw, day_mode=day_mode, keep=("row_id", "export_file", "exported_at"))
    reason = F.col("reject_reason")
    return classified.groupBy("export_file").agg(
        F.max("exported_at").alias("exported_at"),
        F.count(F.lit(1)).alias("rows_read"),
        F.countDistinct("row_id").alias("distinct_row_ids"),
        F.count(F.when(reason.isNull(), F.lit(1))).alias("rows_kept"),
        F.count(F.when(reason == "location", F.lit(1))).alias("rows_bad_location"),
        F.count(F.when(reason == "status", F.lit(1))).alias("rows_bad_status"),
        F.coalesce(F.sum(F.when(reason.isNull(), F.col("total_bookings"))), F.lit(0).cast("bigint")).alias(
            "bookings_kept"
        ),
    )


def late_file_impact(raw: DataFrame, day_mode: str = NUMERIC) -> DataFrame:
    """Per late export file: its delay and the unmet bookings it adds after its hour was published.

    A file is late when it was written more than an hour after the hour it
    covers; its kept lines change figures that an hourly dashboard already
    showed.
    """
    late = late_file_report([raw]).where(F.col("is_late"))
    audit = export_file_audit(raw, day_mode).select("export_file", "rows_kept", "bookings_kept")
    return late.join(audit, "export_file").select(
        "export_file", "slot", "exported_at", "delay_minutes", "rows_kept", "bookings_kept"
    )
