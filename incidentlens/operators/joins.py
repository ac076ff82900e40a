"""Join helpers: checked broadcasts and null-safe lookup joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup row count that is shipped whole to every task. Lookup sheets
# hold hundreds of rows; a feed that grows them past this limit falls back to a
# shuffled join instead of exhausting executor memory.
BROADCAST_MAX_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small.

    ``rows`` may pass a count already known; otherwise the table is counted,
    which for a lookup file reads only Parquet footers.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df


def lookup_left_join(left: DataFrame, lookup: DataFrame, key: str, broadcast: bool = False) -> DataFrame:
    """Left join on ``key`` where null matches null and every match is a row.

    The lookup's key column is dropped from the output; the left row keeps
    its own. ``lookup`` should carry only the key and the wanted columns.
    By default the planner chooses the join from the lookup's measured file
    size (a lookup sheet of a few kilobytes is broadcast, a large one is
    shuffled); ``broadcast=True`` forces a broadcast after counting the rows.
    """
    right_key = f"__lookup_{key}"
    right = lookup.withColumnRenamed(key, right_key)
    if broadcast:
        right = checked_broadcast(right)
    return left.join(right, left[key].eqNullSafe(right[right_key]), "left").drop(right_key)
