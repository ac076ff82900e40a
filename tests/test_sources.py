"""Readers and writers: CSV feed scan, CSV export round trip, wide grids and points."""

from __future__ import annotations

import os
import struct
import tempfile

from pyspark.sql import functions as F

from incidentlens import config, jobs
from incidentlens.functions.geometry import make_point, points_to_xy
from incidentlens.operators.reshape import dense_grid, wide_grid
from incidentlens.sources import csv_export
from incidentlens.sources.csv_reports import read_reports_csv

from .helpers import spark_rows


def test_report_csv_cells_and_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-feed-")
    path = os.path.join(folder, "reports.csv")
    # Made-up rows: a byte-order mark before the header, NA, empty and quoted-empty cells, padded text,
    # a column the schema does not know, and columns in another order.
    text = (
        "﻿INCIDENT_NUMBER,EXTRA,OFFENSE_CODE,Lat,Long,STREET,SHOOTING\n"
        'I1,x,617,42.3,-71.1, A ,NA\n'
        'I2,y,abc,,-71.2,"",\n'
        '"I3",z,12,NA,NA,"MAIN ST, 5",Y\n'
    )
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = read_reports_csv(spark, folder).orderBy("INCIDENT_NUMBER").collect()
    assert [r["INCIDENT_NUMBER"] for r in rows] == ["I1", "I2", "I3"]
    assert [r["OFFENSE_CODE"] for r in rows] == [617, None, 12]
    assert [r["STREET"] for r in rows] == ["A", None, "MAIN ST, 5"]
    assert [r["SHOOTING"] for r in rows] == [None, None, "Y"]
    assert [r["Lat"] for r in rows] == [42.3, None, None]
    assert all(r["DISTRICT"] is None for r in rows)


def test_csv_files_with_their_own_column_orders(spark):
    folder = tempfile.mkdtemp(prefix="csv orders+")
    # Made-up rows: swapped columns, a line break and quotes inside text, and a file with a header only.
    files = {
        "a.csv": 'INCIDENT_NUMBER,STREET,DISTRICT\nI1,"MAIN\nST ""N""",K1\n',
        "b.csv": "DISTRICT,INCIDENT_NUMBER,NOTE,STREET\nR11,I2,x,ELM ST\n",
        "c.csv": "STREET,DISTRICT,INCIDENT_NUMBER\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    rows = read_reports_csv(spark, folder).select("INCIDENT_NUMBER", "DISTRICT", "STREET").collect()
    assert sorted(map(tuple, rows)) == [("I1", "K1", 'MAIN\nST "N"'), ("I2", "R11", "ELM ST")]


def test_csv_export_round_trip_keeps_ids_as_text(spark, sf001):
    folder = tempfile.mkdtemp(prefix="csv-export-")
    incidents = jobs.incidents(spark, sf001)
    csv_export.write_incidents_csv(incidents, folder)
    back = csv_export.read_incidents_csv(spark, folder)
    want = csv_export.export_columns(incidents)
    assert back.schema == csv_export.EXPORT_SCHEMA
    assert spark_rows(back) == spark_rows(want)


def test_csv_export_bounds_the_rows_of_a_file(spark, sf001, tmp_path):
    incidents = jobs.incidents(spark, sf001)
    csv_export.write_incidents_csv(incidents, str(tmp_path / "out"), rows_per_file=400)
    back = csv_export.read_incidents_csv(spark, str(tmp_path / "out"))
    sizes = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) <= 400 and sum(sizes) == incidents.count()


def test_csv_export_keeps_spaces_around_values(spark, sf001, tmp_path):
    named = jobs.incidents(spark, sf001).limit(3).withColumn("Name", F.lit("  padded name "))
    csv_export.write_incidents_csv(named, str(tmp_path / "out"))
    assert {r["Name"] for r in csv_export.read_incidents_csv(spark, str(tmp_path / "out")).collect()} == {"  padded name "}


def test_wide_grid_matches_dense_grid(spark, sf001):
    view = jobs.view(spark, sf001).filter(F.col("DAY_OF_WEEK").isNotNull())
    wide = {r["DAY_OF_WEEK"]: r for r in wide_grid(view, "DAY_OF_WEEK", "MONTH", config.MONTHS).collect()}
    for r in dense_grid(view, "DAY_OF_WEEK", "MONTH").collect():
        if r["MONTH"] is not None:
            assert wide[r["DAY_OF_WEEK"]][r["MONTH"]] == r["n"]


def test_points_to_xy(spark):
    df = spark.createDataFrame([(1.5, 2.5, "a")], "lon double, lat double, k string")
    out = points_to_xy(df.select(make_point("lon", "lat").alias("geometry"), "k"))
    assert out.columns == ["X", "Y", "k"] and tuple(out.first()) == (1.5, 2.5, "a")


def test_csv_export_can_be_compressed(spark, sf001, tmp_path):
    incidents = jobs.incidents(spark, sf001)
    sizes = {}
    for kind in ("none", "gzip"):
        folder = tmp_path / kind
        csv_export.write_incidents_csv(incidents, str(folder), compression=kind)
        sizes[kind] = sum(f.stat().st_size for f in folder.glob("part-*"))
    assert spark_rows(csv_export.read_incidents_csv(spark, str(tmp_path / "gzip"))) == spark_rows(csv_export.read_incidents_csv(spark, str(tmp_path / "none")))
    assert 4 * sizes["gzip"] < sizes["none"]
