"""Typing and cleaning raw export lines into the cleaned bookings table.

A raw line is kept when its pickup point parses and its outcome is one of the
four unmet-demand codes.  Kept lines get typed counts, hours, weekday names,
the airport flag and their H3 cell; dropped lines go to the quarantine with
the reason.  Both come from one classification so that together they hold
every raw line exactly once.

Everything is a narrow transformation (an input stored in fewer splits than
there are cores is first spread over them), and cells are computed only for
the rows that are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapmap.functions import columns as C
from gapmap.functions.h3 import with_hex_cell
from gapmap.sources.export import airport_column, require_columns

CLEAN_COLUMNS = (
    "lat", "lng", "total_bookings", "booking_hour", "day_name", "status", "airport_tag", "h3_cell",
)

NUMERIC = "numeric"
TEXT = "text"
AUTO = "auto"

# Lines that a task sorts at once: some hundred MB in memory.
LINES_PER_PART = 500_000


def parts_for(lines: DataFrame) -> int:
    """Into how many parts to deal lines so that each can be sorted in memory, however many there are."""
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return max(cores, -(-lines.count() // LINES_PER_PART))


def together(lines: DataFrame, *keys: str) -> DataFrame:
    """The lines, those with equal keys in one partition, ready to be grouped or ranked without another shuffle."""
    return lines.repartition(parts_for(lines), *keys)


def spread(raw: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the input arrives in fewer partitions.

    Cleaning is CPU-bound, so a large export stored as one split would run
    in one task.  Inputs already split into at least as many partitions as
    there are cores, and streams, are left as they are, with no shuffle.
    """
    if raw.isStreaming:
        return raw
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < cores:
        return raw.repartition(cores)
    return raw


def computed_once(df: DataFrame, passthrough: Sequence, exprs: dict) -> DataFrame:
    """`df`'s passthrough columns plus `exprs`, each evaluated once per row.

    The expressions are produced by a one-row generator, which predicates on
    them cannot be pushed through.  Without it, Catalyst would inline the
    nested cleaning rules into pushed-down filters and repeat them many
    times per row, below any repartition.
    """
    row = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select(*passthrough, F.inline(F.array(row)))


def weekday_mode(raw: DataFrame, column: str = "dayofweek") -> str:
    """'numeric' when every present weekday value is a plain number, else 'text'.

    Decided once for the whole column; an empty or all-missing column is
    numeric.  It costs one scan of one column, whose few distinct values are
    then judged; pass the mode to the cleaning functions where the format is
    known.
    """
    days = computed_once(raw.select(column).distinct(), [], {"s": C.clean_text(F.col(column))})
    text = F.col("s").isNotNull() & C.finite(C.number_value(F.col("s"))).isNull()
    return NUMERIC if days.where(text).isEmpty() else TEXT


def resolve_day_mode(raw: DataFrame, day_mode: str) -> str:
    if day_mode == AUTO:
        return weekday_mode(raw)
    if day_mode not in (NUMERIC, TEXT):
        raise ValueError(f"day_mode must be numeric, text or auto, not {day_mode!r}")
    return day_mode


def day_name_column(raw_day, mode: str):
    return C.weekday_from_number(raw_day) if mode == NUMERIC else C.weekday_from_text(raw_day)


def airport_tag_column(raw: DataFrame):
    """Stripped airport flag, or the constant 'No' when the export has no such column."""
    air = airport_column(raw.columns)
    return C.clean_text(F.col(air)) if air else F.lit("No")


def classify_export(
    raw: DataFrame,
    day_mode: str = AUTO,
    lng_prefixes: Iterable[str] = C.DEFAULT_LNG_PREFIXES,
    keep: Sequence[str] = ("row_id",),
    shuffled: bool = False,
) -> DataFrame:
    """Every raw line typed, with `reject_reason` null for lines that are kept.

    reject_reason is 'location' when the pickup point does not parse and
    'status' when the outcome is not an unmet-demand code.

    The work is staged in three steps (strip, parse, type) so each raw value
    is stripped and matched once per row.  Say so where the lines are
    `shuffled` already: to count their partitions would run that shuffle.
    """
    require_columns(raw)
    mode = resolve_day_mode(raw, day_mode)
    raw = raw if shuffled else spread(raw)
    pat = C.location_pattern(lng_prefixes)
    passthrough = [*keep, "raw_location", "raw_status", "status", "airport_tag"]
    stripped = computed_once(
        raw,
        [*keep, F.col("Location").alias("raw_location"), F.col("item_status").alias("raw_status")],
        {
            "_loc": C.clean_text(F.col("Location")),
            "_count": C.clean_text(F.col("TotalBookings")),
            "_hour": C.clean_text(F.col("bookinghour")),
            "_day": C.clean_text(F.col("dayofweek")),
            "status": C.status_code(F.col("item_status")),
            "airport_tag": airport_tag_column(raw),
        },
    )
    day = C.number_value(F.col("_day")) if mode == NUMERIC else F.col("_day")
    parsed = computed_once(
        stripped,
        passthrough,
        {
            "_lat": F.regexp_extract("_loc", pat, 1),
            "_lng": F.regexp_extract("_loc", pat, 2),
            "_count": C.exact_value(F.col("_count")),
            "_hour": C.exact_value(F.col("_hour")),
            "_day": day,
        },
    )
    day_name = C.weekday_name(C.finite(F.col("_day"))) if mode == NUMERIC else C.capitalised(F.col("_day"))
    typed = parsed.select(
        *passthrough,
        F.nullif(F.col("_lat"), F.lit("")).try_cast("double").alias("lat"),
        F.nullif(F.col("_lng"), F.lit("")).try_cast("double").alias("lng"),
        C.truncated(F.col("_count"), 1).alias("total_bookings"),
        C.truncated(F.col("_hour"), 0).alias("booking_hour"),
        day_name.alias("day_name"),
    )
    return typed.select(
        *keep,
        "lat",
        "lng",
        "total_bookings",
        "booking_hour",
        "day_name",
        "status",
        "airport_tag",
        "raw_location",
        "raw_status",
        F.when(F.col("lat").isNull() | F.col("lng").isNull(), F.lit("location"))
        .when(~C.is_unmet(F.col("status")), F.lit("status"))
        .alias("reject_reason"),
    )


def kept_rows(classified: DataFrame, keep: Sequence[str] = ("row_id",), cells: bool = True) -> DataFrame:
    """Cleaned bookings from a classified export, tagged with their H3 cell unless `cells` is false."""
    kept = classified.where(F.col("reject_reason").isNull()).select(*keep, *CLEAN_COLUMNS[:-1])
    return with_hex_cell(kept) if cells else kept


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Dropped lines with the reason and their raw texts, for the quarantine."""
    return classified.where(F.col("reject_reason").isNotNull()).select(
        "row_id",
        "export_file",
        F.col("reject_reason").alias("reason"),
        "raw_location",
        "raw_status",
    )


def clean_bookings(
    raw: DataFrame,
    day_mode: str = AUTO,
    lng_prefixes: Iterable[str] = C.DEFAULT_LNG_PREFIXES,
    keep: Sequence[str] = ("row_id",),
    cells: bool = True,
) -> DataFrame:
    """The cleaned bookings table of a raw export.

    Columns: `keep` (row_id by default), then lat, lng, total_bookings,
    booking_hour, day_name, status, airport_tag, and h3_cell unless `cells`
    is false.  Repeated raw lines stay repeated.
    """
    classified = classify_export(raw, day_mode, lng_prefixes, keep)
    return kept_rows(classified, keep, cells)


def quarantine(
    raw: DataFrame, day_mode: str = AUTO, lng_prefixes: Iterable[str] = C.DEFAULT_LNG_PREFIXES
) -> DataFrame:
    """Every raw line that cleaning drops, with the reason."""
    classified = classify_export(raw, day_mode, lng_prefixes, keep=("row_id", "export_file"))
    return rejected_rows(classified)
