"""Declared schemas and readers for the feed and its lookup tables.

Readers never infer types: a declared schema keeps a malformed file from
silently changing column types, and lets Spark prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("INCIDENT_NUMBER", T.StringType()),
        T.StructField("OFFENSE_CODE", T.LongType()),
        T.StructField("OFFENSE_DESCRIPTION", T.StringType()),
        T.StructField("DISTRICT", T.StringType()),
        T.StructField("REPORTING_AREA", T.StringType()),
        T.StructField("SHOOTING", T.StringType()),
        T.StructField("OCCURRED_ON_DATE", T.StringType()),
        T.StructField("DAY_OF_WEEK", T.StringType()),
        T.StructField("STREET", T.StringType()),
        T.StructField("Lat", T.DoubleType()),
        T.StructField("Long", T.DoubleType()),
        T.StructField("EXTRACT_TS", T.TimestampType()),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORTS_SCHEMA.fields]
REPORT_TEXT_COLUMNS = [f.name for f in REPORTS_SCHEMA.fields if isinstance(f.dataType, T.StringType)]

OFFENSE_CODES_SCHEMA = T.StructType(
    [
        T.StructField("OFFENSE_CODE", T.LongType()),
        T.StructField("OFFENSE_DESCRIPTION", T.StringType()),
        T.StructField("OFFENSE_CODE_GROUP", T.StringType()),
        T.StructField("UCR_PART", T.StringType()),
    ]
)

CRIME_CLASSES_SCHEMA = T.StructType(
    [
        T.StructField("OFFENSE_CODE_GROUP", T.StringType()),
        T.StructField("CRIME_CLASS", T.StringType()),
    ]
)

TRACTS_SCHEMA = T.StructType(
    [
        T.StructField("FID", T.LongType()),
        T.StructField("GEOID10", T.StringType()),
        T.StructField("Name", T.StringType()),
        T.StructField("geometry", GEOMETRY),
    ]
)

PROFILE_COUNT_COLUMNS = ["POP100_RE", "HU100_RE", "TotDis", "TotChild", "OlderAdult", "Low_to_No", "LEP", "POC2"]
TRACT_PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("FID", T.LongType()),
        T.StructField("GEOID10", T.StringType()),
        T.StructField("AREA_SQFT", T.DoubleType()),
        T.StructField("AREA_ACRES", T.DoubleType()),
        *[T.StructField(c, T.LongType()) for c in PROFILE_COUNT_COLUMNS],
        T.StructField("MedIllnes", T.DoubleType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Shape__Area", T.DoubleType()),
        T.StructField("Shape__Length", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "incident_reports": REPORTS_SCHEMA,
    "offense_codes": OFFENSE_CODES_SCHEMA,
    "crime_classes": CRIME_CLASSES_SCHEMA,
    "tracts": TRACTS_SCHEMA,
    "tract_profiles": TRACT_PROFILES_SCHEMA,
}

# Source position of a row: file path, then row number within the file.
SOURCE_FILE = "_src_file"
SOURCE_ROW = "_src_row"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str, with_position: bool = False) -> DataFrame:
    """Read one of the known tables from a Parquet file or folder with its declared schema.

    ``with_position`` adds the file path and row index of each row, which
    orders rows the way the source delivered them without a shuffle.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    if with_position:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(SOURCE_FILE),
            F.col("_metadata.row_index").alias(SOURCE_ROW),
        )
    return df


class Tables:
    """The five input tables of one data folder, read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str, with_position: bool = False) -> DataFrame:
        return read_table(self.spark, table_path(self.data_dir, name), name, with_position)

    def reports(self, with_position: bool = False) -> DataFrame:
        return self.read("incident_reports", with_position)

    def offense_codes(self, with_position: bool = False) -> DataFrame:
        return self.read("offense_codes", with_position)

    def crime_classes(self) -> DataFrame:
        return self.read("crime_classes")

    def tracts(self) -> DataFrame:
        return self.read("tracts")

    def tract_profiles(self) -> DataFrame:
        return self.read("tract_profiles")
