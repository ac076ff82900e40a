"""CSV scan of the raw report feed.

The reader takes every cell as text and picks columns by each file's own header
(so files may order their columns differently and hold further ones), trims
cells, turns empty text and ``NA`` into null, and casts to the declared report
schema with ``try_cast`` so a malformed number becomes null instead of failing
the job.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlens.sources.tables import REPORTS_SCHEMA

BYTE_ORDER_MARK = "\ufeff"
MISSING = ("", "NA")


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path``, grouped by their first line.

    Costs one scan of the lines; only file names and distinct headers reach the caller.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    first = lines.filter("block = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    layouts = defaultdict(list)
    for row in first.select(F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))).alias("file"), "header").collect():
        layouts[row["header"]].append(row["file"])
    return list(layouts.values())


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV file or folder into ``schema``, matching columns by trimmed header name."""
    parts = [_read_layout(spark, files, schema) for files in files_by_header(spark, path)]
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)


def _read_layout(spark: SparkSession, files: list[str], schema: T.StructType) -> DataFrame:
    raw = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("enforceSchema", "false")  # raise rather than shift columns if a file changed since its header was read
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("encoding", "UTF-8")
        .csv(files)
    )
    by_name = {c.replace(BYTE_ORDER_MARK, "").strip(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        if field.name in by_name:
            text = F.btrim(F.col(f"`{by_name[field.name]}`"), F.lit(" \t"))
            text = F.when(~text.isin(*MISSING), text)
            value = text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)
        else:
            value = F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return raw.select(*cols)


def read_reports_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw report feed from CSV, with the declared report schema."""
    return read_csv_table(spark, path, REPORTS_SCHEMA)
