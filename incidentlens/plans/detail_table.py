"""Search and page through the detail table without reading all of it.

A stored copy of the table is sorted as a whole, so each file holds one range
of its order. Beside the rows lie two small tables: the first position of
every file, which leads a page to its one or two files, and the words of
every file, which lead a search to those where each of its terms occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlens.plans.dashboard import lower_cells, matches_search, row_order

ROWS_PER_FILE = 500_000


def write_copy(table: DataFrame, path: str, sort_by: list[str], rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``table`` sorted by ``sort_by`` (prefix ``-``: descending) with its file positions and words, replacing earlier output."""
    spark = table.sparkSession
    table.orderBy(*row_order(table, sort_by)).write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    name = F.col("_metadata.file_name").alias("file")

    # Tasks write the ranges in order, each into consecutively numbered files.
    number = [F.regexp_extract("file", pattern, 1).cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]
    before = Window.orderBy(*number).rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.select(name).groupBy("file").agg(F.count("*").alias("rows"))
    sizes.withColumn("first", F.coalesce(F.sum("rows").over(before), F.lit(0))).write.mode("overwrite").parquet(f"{path}/files")

    words = F.explode(F.array_distinct(F.split(F.concat_ws(" ", *lower_cells(rows)), r"\s+")))
    rows.select(words.alias("word"), name).distinct().orderBy("word").write.mode("overwrite").parquet(f"{path}/words")


def search(spark: SparkSession, path: str, text: str) -> DataFrame:
    """Rows where every blank-separated term of ``text`` occurs, ignoring case, in some column.

    A term has no blanks, so it lies within one word; the word index therefore
    misses no file. Only the files it names are read and tested row by row.
    """
    terms = text.lower().split()
    if not terms:
        return spark.read.parquet(f"{path}/rows")
    held = [F.bool_or(F.col("word").contains(term)).alias(f"t{i}") for i, term in enumerate(terms)]
    files = spark.read.parquet(f"{path}/words").groupBy("file").agg(*held).filter(" AND ".join(f"t{i}" for i in range(len(terms))))
    rows = _read(spark, path, [r["file"] for r in files.select("file").collect()])
    return rows.filter(matches_search(rows, text))


def read_page(spark: SparkSession, path: str, offset: int, size: int) -> DataFrame:
    """The ``size`` rows after the first ``offset`` ones, in the copy's order."""
    overlap = (F.col("first") < offset + size) & (F.col("first") + F.col("rows") > offset)
    first = {r["file"]: r["first"] for r in spark.read.parquet(f"{path}/files").filter(overlap).collect()}
    rows = _read(spark, path, list(first))
    if not first:
        return rows
    start = F.create_map(*(F.lit(v) for item in first.items() for v in item))[F.col("_metadata.file_name")]
    placed = rows.select("*", (start + F.col("_metadata.row_index")).alias("_position"))
    return placed.filter(F.col("_position").between(offset, offset + size - 1)).orderBy("_position").drop("_position")


def _read(spark: SparkSession, path: str, files: list[str]) -> DataFrame:
    rows = spark.read.parquet(f"{path}/rows")
    return spark.read.schema(rows.schema).parquet(*(f"{path}/rows/{name}" for name in files)) if files else rows.limit(0)
