"""Dashboard filters over cleaned bookings.

An empty choice stands for its whole valid domain and still filters, so the
opening view silently drops hours outside 0-23 and weekday names that are
not one of the seven full names.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapmap.functions.columns import DAY_NAMES, UNMET_STATUSES

ALL_HOURS = tuple(range(24))
AIRPORT_MODES = ("All", "Yes", "No")


def filter_condition(
    statuses: Iterable[str] = (),
    days: Iterable[str] = (),
    hours: Iterable[int] = (),
    airport: str = "All",
) -> Column:
    if airport not in AIRPORT_MODES:
        raise ValueError(f"airport must be one of {AIRPORT_MODES}, not {airport!r}")
    statuses = tuple(statuses) or UNMET_STATUSES
    days = tuple(days) or DAY_NAMES
    hours = tuple(int(h) for h in hours) or ALL_HOURS
    cond = (
        F.col("status").isin(*statuses)
        & F.col("day_name").isin(*days)
        & F.col("booking_hour").isin(*hours)
    )
    if airport != "All":
        cond = cond & (F.col("airport_tag") == F.lit(airport))
    return cond


def filter_bookings(
    df: DataFrame,
    statuses: Iterable[str] = (),
    days: Iterable[str] = (),
    hours: Iterable[int] = (),
    airport: str = "All",
) -> DataFrame:
    """Rows whose status, weekday and hour are chosen and whose airport flag matches.

    Airport 'All' keeps every flag, missing ones included; 'Yes' and 'No'
    match the flag exactly, case-sensitive.
    """
    return df.where(filter_condition(statuses, days, hours, airport))


def default_filter(df: DataFrame) -> DataFrame:
    """The dashboard's opening view: every choice empty, airport All."""
    return filter_bookings(df)
