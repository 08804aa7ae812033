"""Distances on the globe, and a grid of cells for finding what lies near.

The grid divides space, not the map, so that it knows neither poles nor a date line.  Places at most one
cell edge apart are always in the same cell or in cells that touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8
#: The columns that name a cell.
CELL = ("cell_x", "cell_y", "cell_z")


def distance_m(lat: str, lng: str, other_lat: str, other_lng: str) -> Column:
    """Great-circle distance in metres, exact for near places and for opposite ones."""
    a, b, turn = F.radians(lat), F.radians(other_lat), F.radians(F.col(other_lng) - F.col(lng))
    across = F.hypot(F.cos(b) * F.sin(turn), F.cos(a) * F.sin(b) - F.sin(a) * F.cos(b) * F.cos(turn))
    along = F.sin(a) * F.sin(b) + F.cos(a) * F.cos(b) * F.cos(turn)
    return F.atan2(across, along) * EARTH_RADIUS_M


def with_grid_cell(places: DataFrame, edge_m: float, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Adds the cell of each place, in a grid of the given edge."""
    a, b = F.radians(lat), F.radians(lng)
    axes = (F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a))
    return places.withColumns({name: F.floor(axis * (EARTH_RADIUS_M / edge_m)) for name, axis in zip(CELL, axes)})


def in_cells_around(rows: DataFrame) -> DataFrame:
    """Repeats each row for its own cell and the 26 that touch it."""
    for name in CELL:
        rows = rows.withColumn(name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1)))
    return rows
