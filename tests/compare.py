"""Helpers comparing Spark results with reference results."""

import math

import duckdb
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gapmap.functions.h3 import hex_cell, hex_neighbor_centers

RAW_TABLES = ("demand_export", "demand_export_named", "map_probes", "filter_requests", "landmarks", "events")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (int, bool, str)):
        return v
    return str(v)


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_cell(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(spark_df.columns) == list(expected.columns)
    got, want = rows(spark_df), rows(expected)
    assert len(got) == len(want)
    assert got == want


def cells_of(spark: SparkSession, points: list[tuple[float | None, float | None]]) -> list[str | None]:
    """Cell of each (lat, lng) in turn."""
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "i int, lat double, lng double")
    return [r.cell for r in df.select("i", hex_cell(F.col("lat"), F.col("lng")).alias("cell")).orderBy("i").collect()]


def neighbours_of(spark: SparkSession, cells: list[str]) -> dict[str, set[str]]:
    """The cells around each cell."""
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    centres = df.select("cell", F.explode(hex_neighbor_centers(F.col("cell"))).alias("at"))
    near = centres.select("cell", hex_cell(F.col("at.lat"), F.col("at.lng")).alias("near"))
    return {r.cell: set(r.near) for r in near.groupBy("cell").agg(F.collect_set("near").alias("near")).collect()}
