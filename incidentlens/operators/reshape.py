"""Dense count grids over the observed values of two keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dense_grid(df: DataFrame, row_key: str, col_key: str) -> DataFrame:
    """Counts for every pair of an observed ``row_key`` value and an observed ``col_key`` value.

    Null counts as a value of either key. Pairs that never occur get ``n = 0``;
    values that never occur get no row, so the grid is observed x observed.
    The fact rows are counted once (partial aggregate and one shuffle); the
    grid itself is built from the two small domains of the counted table.
    """
    counts = df.groupBy(row_key, col_key).agg(F.count(F.lit(1)).alias("n"))
    # Each domain is the set of distinct values of one key among the counted
    # cells; structs keep null as a value in collect_set.
    domains = counts.agg(
        F.collect_set(F.struct(F.col(row_key).alias("v"))).alias("rows"),
        F.collect_set(F.struct(F.col(col_key).alias("v"))).alias("cols"),
    )
    cells = domains.select(F.explode("rows").alias("r"), "cols").select(
        F.col("r.v").alias(row_key), F.explode("cols").alias("c")
    ).select(row_key, F.col("c.v").alias(col_key))
    # Both sides are small aggregates; adaptive execution sees their real
    # size after the shuffle and picks a broadcast join itself.
    counted = counts.withColumnsRenamed({row_key: "__r", col_key: "__c"})
    joined = cells.join(
        counted,
        cells[row_key].eqNullSafe(counted["__r"]) & cells[col_key].eqNullSafe(counted["__c"]),
        "left",
    )
    return joined.select(row_key, col_key, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def wide_grid(df: DataFrame, row_key: str | list[str], col_key: str, col_values: list) -> DataFrame:
    """Counts as a matrix: one row per observed ``row_key`` (or combination of keys), one column per value in ``col_values``.

    Listing the column values keeps Spark from running a separate job to
    find them; cells without rows are 0.
    """
    counts = df.groupBy(row_key).pivot(col_key, col_values).agg(F.count(F.lit(1)))
    names = [str(v) for v in col_values]
    return counts.fillna(0, subset=names)
