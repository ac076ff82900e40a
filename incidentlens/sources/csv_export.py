"""CSV export of the incidents table, with the point as X and Y columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("X", T.DoubleType()),
        T.StructField("Y", T.DoubleType()),
        T.StructField("d1", T.StringType()),
        T.StructField("YEAR", T.IntegerType()),
        T.StructField("MONTH", T.StringType()),
        T.StructField("YEAR_MONTH", T.StringType()),
        T.StructField("WEEK", T.IntegerType()),
        T.StructField("DAY", T.IntegerType()),
        T.StructField("DAY_OF_WEEK", T.StringType()),
        T.StructField("TIME_HOUR", T.IntegerType()),
        T.StructField("TIME_MIN", T.IntegerType()),
        T.StructField("TIME", T.StringType()),
        T.StructField("UCR", T.StringType()),
        T.StructField("SHOOTING", T.StringType()),
        T.StructField("CODE", T.StringType()),
        T.StructField("OFFENSE_DESCRIPTION", T.StringType()),
        T.StructField("OFFENSE_CODE_GROUP", T.StringType()),
        T.StructField("CRIME_CLASS", T.StringType()),
        T.StructField("DISTRICT", T.StringType()),
        T.StructField("STREET", T.StringType()),
        T.StructField("FID", T.LongType()),
        T.StructField("GEOID10", T.StringType()),
        T.StructField("Name", T.StringType()),
    ]
)

# Quoting follows RFC 4180: fields with a comma, quote or line break are
# quoted and quotes are doubled; null is an empty field. Spaces around a value belong to it.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Fields may hold line breaks, so a file is read by one task; this keeps it below about 100 MB.
ROWS_PER_FILE = 500_000


def export_columns(incidents: DataFrame) -> DataFrame:
    """The export layout: X, Y, the date as ``yyyy-MM-dd`` text in ``d1``, then the other columns."""
    cols = []
    for field in EXPORT_SCHEMA.fields:
        if field.name == "d1":
            cols.append(F.date_format("DATE", "yyyy-MM-dd").alias("d1"))
        else:
            cols.append(F.col(field.name))
    return incidents.select(*cols)


def write_incidents_csv(incidents: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE, compression: str = "none") -> None:
    """Write the incidents as a folder of CSV part files with a header, replacing earlier export."""
    export_columns(incidents).write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file, compression=compression).csv(folder)


def read_incidents_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export back with its declared types; ids stay text with their leading zeros."""
    return spark.read.schema(EXPORT_SCHEMA).options(**CSV_OPTIONS, multiLine="true").csv(folder)
