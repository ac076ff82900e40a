"""Ranking, share and moving-window operators for small aggregated tables.

The windows here have no partition key or one with few values; they are
meant for tables already reduced to one row per category or per date, never
for fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(counts: DataFrame, k: int, measure: str = "n", partition_by: list[str] | None = None) -> DataFrame:
    """Keep rows whose rank by ``measure`` (descending) is at most ``k``.

    rank = 1 + number of rows (in the same partition) with a strictly larger
    measure, so ties at the boundary are all kept. Spark limits each window
    partition before the shuffle as well as after it.
    """
    w = Window.partitionBy(*(partition_by or [])).orderBy(F.col(measure).desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= k)


def share_of_total(counts: DataFrame, measure: str = "n", partition_by: list[str] | None = None) -> DataFrame:
    """Add ``share`` = measure / total measure (over the partition, or the whole table)."""
    w = Window.partitionBy(*(partition_by or []))
    return counts.withColumn("share", F.col(measure) / F.sum(measure).over(w))


def centred_row_mean(measure: str, order_by: str, width: int) -> Column:
    """Mean over ``width`` consecutive rows centred on the current one.

    The frame holds (width - 1) // 2 rows before and width // 2 after. Where
    the frame would run past either end of the table the result is null.
    """
    before, after = (width - 1) // 2, width // 2
    w = Window.orderBy(order_by).rowsBetween(-before, after)
    return F.when(F.count(measure).over(w) == width, F.avg(measure).over(w))
