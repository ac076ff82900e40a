"""Point columns: longitude/latitude pairs as ``struct<x, y>``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def make_point(lon: Column | str, lat: Column | str) -> Column:
    """A point with x = longitude and y = latitude (WGS84 degrees)."""
    x = F.col(lon) if isinstance(lon, str) else lon
    y = F.col(lat) if isinstance(lat, str) else lat
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


def points_to_xy(df: DataFrame, point: str = "geometry") -> DataFrame:
    """Replace a point column by X and Y columns placed first, as a CSV export writes them."""
    rest = [c for c in df.columns if c != point]
    return df.select(F.col(f"{point}.x").alias("X"), F.col(f"{point}.y").alias("Y"), *rest)
