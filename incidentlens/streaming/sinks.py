"""Idempotent sinks for streaming results.

An *upsert table* keeps every micro-batch's changed rows in its own folder
``batch=<id>``. A replayed batch (after a restart) overwrites its own folder,
so nothing is counted twice; the current value of a key is its row in the
highest batch that emitted it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "batch"


def upsert_writer(path: str):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")

    return write


def read_upsert(spark: SparkSession, path: str, keys: list[str], schema=None) -> DataFrame:
    """Current rows of an upsert table: per key, the row of the latest batch (null keys compare equal)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema.add(BATCH, "long"))
    rows = reader.parquet(path)
    latest = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return rows.withColumn("__r", F.row_number().over(latest)).filter("__r = 1").drop("__r", BATCH)
