"""Reading booking exports.

Exports arrive as CSV text or as Parquet with every raw column stored as a
string.  Either way the raw columns are read as text and only the cleaning
step gives them types.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapmap.functions.columns import missing_to_null

# Raw column names the cleaning requires, matched exactly.
REQUIRED_COLUMNS = ("Location", "TotalBookings", "bookinghour", "dayofweek", "item_status")
# The optional airport flag column, matched by its lower-cased name.
AIRPORT_COLUMN = "airport_tag"


class ExportSchemaError(ValueError):
    """An export lacks a column the cleaning requires."""


class ExportLoadError(RuntimeError):
    """No location of an export could be read."""


def read_export(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read an export with every raw column as text.

    `fmt` is 'csv' or 'parquet'; by default it follows the path's suffix.
    """
    fmt = fmt or ("csv" if path.lower().rstrip("/").endswith(".csv") else "parquet")
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("multiLine", True)
            .csv(path)
        )
    return spark.read.parquet(path)


def airport_column(columns: Sequence[str]) -> str | None:
    """First column whose lower-cased name is the airport flag, else None."""
    for c in columns:
        if c.lower() == AIRPORT_COLUMN:
            return c
    return None


def schema_roles(columns: Sequence[str]) -> list[tuple[str, bool, bool, str | None]]:
    """(role, required, present, source_column) for each column role."""
    roles = [(name, True, name in columns, name if name in columns else None) for name in REQUIRED_COLUMNS]
    air = airport_column(columns)
    roles.append((AIRPORT_COLUMN, False, air is not None, air))
    return roles


def require_columns(df: DataFrame) -> DataFrame:
    """Refuse an export that lacks a required column."""
    missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
    if missing:
        raise ExportSchemaError(f"export is missing required columns: {', '.join(missing)}")
    return df


def schema_report(spark: SparkSession, exports: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, role) saying which column fills each role.

    Only the headers are inspected; no data is read.
    """
    rows = [
        (name, role, required, present, source)
        for name, df in exports.items()
        for role, required, present, source in schema_roles(df.columns)
    ]
    return spark.createDataFrame(
        rows, "table_name string, role string, required boolean, present boolean, source_column string"
    )


def scan_with_nulls(raw: DataFrame) -> DataFrame:
    """The raw export with missing-value words turned into nulls.

    Output names are lower case; values that are not exact missing-value
    words pass unchanged, padding included.
    """
    air = airport_column(raw.columns)
    return raw.select(
        "row_id",
        "export_file",
        "exported_at",
        missing_to_null(F.col("Location")).alias("location"),
        missing_to_null(F.col("TotalBookings")).alias("total_bookings"),
        missing_to_null(F.col("bookinghour")).alias("booking_hour"),
        missing_to_null(F.col("dayofweek")).alias("day_of_week"),
        missing_to_null(F.col("item_status")).alias("item_status"),
        (missing_to_null(F.col(air)) if air else F.lit(None).cast("string")).alias("airport_tag"),
    )


def load_first_readable(
    spark: SparkSession,
    locations: Sequence[str],
    fmt: str | None = None,
    load: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read the first location that can be read, trying them in order.

    `load` reads an export to its end, such as by writing what is made of it,
    and returns the result; a location where that fails, say for a damaged
    file, is passed over.  A location without rows still counts as readable.
    A readable export that lacks a required column is refused, not passed over.
    """
    errors = []
    for location in locations:
        try:
            df = read_export(spark, location, fmt)
        except Exception as exc:  # missing or unreadable
            errors.append(f"{location}: {type(exc).__name__}")
            continue
        require_columns(df)
        try:
            return load(df) if load else df
        except Exception as exc:  # damaged further on
            errors.append(f"{location}: {type(exc).__name__}")
    raise ExportLoadError("the booking data could not be loaded from any location: " + "; ".join(errors))
