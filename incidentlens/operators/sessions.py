"""Gap-based sessions per key without putting a whole key into one task.

A session is a maximal run of a key's events, ordered by time, in which each
event follows the previous one by at most ``gap`` seconds. Events are
partitioned by (key, time bucket), so a key holding a large share of all
events still spreads over many tasks. Only small per-bucket summaries (one
row per key and bucket) are ordered per key, to link sessions that cross a
bucket boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, key: str, seconds: str, gap: int, bucket_seconds: int = 86_400) -> DataFrame:
    """Add ``session_start`` (seconds of the session's first event) to every event row.

    ``seconds`` must be a whole number of seconds. The event rows are
    shuffled once, by (key, bucket); everything that links buckets is
    computed on a per-bucket summary and joined back in one broadcastable
    join.
    """
    b = events.withColumn("__bucket", F.floor(F.col(seconds) / bucket_seconds))
    in_bucket = Window.partitionBy(key, "__bucket").orderBy(seconds)
    # Latest strictly earlier time in the bucket; events with equal times see
    # the same predecessor, so they always land in the same session.
    earlier = in_bucket.rangeBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("__prev", F.max(seconds).over(earlier))
    internal_start = F.when(F.col("__prev").isNotNull() & (F.col(seconds) - F.col("__prev") > gap), F.col(seconds))

    per_bucket = b.groupBy(key, "__bucket").agg(
        F.min(seconds).alias("__bmin"), F.max(seconds).alias("__bmax"), F.max(internal_start).alias("__ilast")
    )
    per_key = Window.partitionBy(key).orderBy("__bucket")
    before_buckets = per_key.rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = (
        per_bucket.withColumn("__prev_bmax", F.lag("__bmax").over(per_key))
        .withColumn(
            "__last",
            F.coalesce(
                F.col("__ilast"),
                F.when(
                    F.col("__prev_bmax").isNull() | (F.col("__bmin") - F.col("__prev_bmax") > gap), F.col("__bmin")
                ),
            ),
        )
        .withColumn("__carry", F.max("__last").over(before_buckets))
        .select(key, "__bucket", "__prev_bmax", "__carry")
    )
    b = b.join(per_bucket, [key, "__bucket"])

    before = F.coalesce(F.col("__prev"), F.col("__prev_bmax"))
    starts = before.isNull() | (F.col(seconds) - before > gap)
    running = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("__run_start", F.max(F.when(starts, F.col(seconds))).over(running))
    return b.withColumn("session_start", F.coalesce("__run_start", "__carry")).drop(
        "__bucket", "__prev", "__prev_bmax", "__run_start", "__carry"
    )


def session_summary(events: DataFrame, key: str, seconds: str, gap: int, min_rows: int = 1,
                    bucket_seconds: int = 86_400) -> DataFrame:
    """One row per session: key, session_start, session_end (seconds) and n, keeping n >= min_rows.

    Events are first reduced to distinct (key, time) pairs with their
    multiplicity, a partial aggregate, so repeated events cost nothing in
    the ordered steps.
    """
    times = events.groupBy(key, seconds).agg(F.count(F.lit(1)).alias("__w"))
    s = sessionize(times, key, seconds, gap, bucket_seconds)
    return (
        s.groupBy(key, "session_start")
        .agg(F.max(seconds).alias("session_end"), F.sum("__w").alias("n"))
        .filter(F.col("n") >= min_rows)
    )
