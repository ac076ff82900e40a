"""Stored summaries against direct counts, and area outlines against the tracts they are made of."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from incidentlens import config, jobs
from incidentlens.operators.spatial import TractIndex
from incidentlens.plans import dashboard, near_repeat, outlines, summary
from incidentlens.sources.tables import TRACTS_SCHEMA, Tables

from .helpers import duckdb_result, spark_rows


def test_summary_answers_fifty_filter_settings(spark, sf01):
    incidents = jobs.incidents(spark, sf01).persist()
    table = jobs.dashboard_summary(spark, sf01).persist()
    names = [r["Name"] for r in incidents.select("Name").distinct().collect()]
    rng = random.Random(11)
    for _ in range(50):
        start = dt.date(2014, 12, 1) + dt.timedelta(days=rng.randrange(3700))
        filters = config.Filters(
            rng.choice([None, tuple(rng.sample([*config.UCR_LEVELS, None], rng.randrange(4)))]), rng.choice([None, tuple(rng.sample(names, 3))]),
            rng.choice([None, start]), rng.choice([None, start + dt.timedelta(days=rng.randrange(900))]))
        measure = rng.choice(summary.MEASURES)
        direct = dashboard.filter_incidents(incidents, filters).groupBy(F.col(measure).cast("string")).count()
        assert spark_rows(summary.counts_from_summary(table, filters, measure)) == spark_rows(direct)


def test_distinct_incidents_lie_near_exact_counts(spark, sf01):
    exact = duckdb_result(sf01, """SELECT DATE, INCIDENT_NUMBER, Lat, Long FROM (
        SELECT trim(INCIDENT_NUMBER) AS INCIDENT_NUMBER, Lat, Long, CAST(try_strptime(string_split(trim(OCCURRED_ON_DATE), ' ')[1], '%d/%m/%Y') AS DATE) AS DATE,
               string_split(trim(OCCURRED_ON_DATE), ' ')[1] AS d FROM incident_reports)
        WHERE INCIDENT_NUMBER NOT IN ('', 'TESTTEST2') AND DATE IS NOT NULL AND regexp_matches(d, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND Lat IS NOT NULL AND Long IS NOT NULL""")
    rows = jobs.tract_index(spark, sf01).locate(spark.createDataFrame(exact), x="Long", y="Lat").select("DATE", "INCIDENT_NUMBER", "GEOID10").distinct().toPandas()
    found = {(r["range_end"], r["GEOID10"]): r["incidents"] for r in jobs.distinct_incidents_any_range(spark, sf01).collect()}
    count = 0
    for end in sorted({e for e, _ in found}):
        days = rows["DATE"].astype(str)
        held = rows[(days <= str(end)) & (days >= str(end - dt.timedelta(days=364)))].groupby("GEOID10")["INCIDENT_NUMBER"].nunique()
        for tract, n in held.items():
            assert abs(found[end, tract] - n) <= max(2, 0.05 * n)
        count += len(held)
    assert count == len(found) > 109


def test_near_repeats_across_the_date_line_and_at_one_place(spark):
    day = dt.date(2020, 1, 1)
    rows = [(day, 10.0, 179.9999), (day, 10.0, -179.9999), (day + dt.timedelta(days=55), 10.0, -179.9999), (day + dt.timedelta(days=56), 10.0, 179.9999)]
    rows += [(day, 50.0, 8.0)] * 1000
    found = near_repeat.near_repeats(spark.createDataFrame(rows, "date date, lat double, long double"))
    assert {tuple(r)[:3] for r in found.collect()} == {(0, 1002 * 1001 // 2 + 1, 1000 * 999 // 2 + 2), (7, 1002, 2)}


def square(fid, name, x, y, size=1.0, extra=()):
    ring = [(x, y), *extra, (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
    return fid, str(fid), name, [[[{"x": float(a), "y": float(b)} for a, b in ring]]]


def shape(found, name):
    return next(r["geometry"] for r in found if r["Name"] == name)


def ring_area(ring):
    return outlines.area_of([(p["x"], p["y"]) for p in ring])


def test_outline_of_squares(spark):
    around = [square(i, "ring", x, y) for i, (x, y) in enumerate([(0, 0), (1, 0), (2, 0), (0, 1), (2, 1), (0, 2), (1, 2), (2, 2)])]
    corner = [square(20, "corner", 0, 0), square(21, "corner", 1, 1)]
    split = [square(30, None, 0, 0.1, size=0.3), square(31, None, 0, 0.1 - 0.3, size=0.3), (32, "32", None, [[[{"x": a, "y": b} for a, b in [(0.0, 0.4), (0.1, 0.4), (0.3, 0.4), (0.3, 0.9), (0.0, 0.4)]]]])]
    found = outlines.area_outlines(spark.createDataFrame(around + corner + split, TRACTS_SCHEMA)).collect()
    (shell, hole), = shape(found, "ring")
    assert (ring_area(shell), ring_area(hole)) == (9, -1)
    assert sorted(len(p) for p in shape(found, "corner")) == [1, 1]
    assert len(shape(found, None)) == 1 and len(shape(found, None)[0]) == 1
    assert ring_area(shape(found, None)[0][0]) == pytest.approx(0.09 * 2 + 0.075)


def test_outlines_cover_their_tracts(spark, sf01):
    tracts = Tables(spark, sf01).tracts()
    found = jobs.neighbourhood_outlines(spark, sf01).persist()

    def areas(table):
        rings = table.select("Name", F.explode("geometry").alias("p")).select("Name", F.posexplode("p").alias("k", "ring"))
        size = F.abs(outlines.signed_area(F.col("ring")))
        return {r[0]: r[1] for r in rings.groupBy("Name").agg(F.sum(F.when(F.col("k") == 0, size).otherwise(-size))).collect()}

    assert areas(found) == pytest.approx(areas(tracts), rel=1e-9)
    numbered = found.select(F.xxhash64("Name").alias("FID"), F.col("Name").alias("GEOID10"), "Name", "geometry")
    points = jobs.incidents(spark, sf01).select("X", "Y", F.col("Name").alias("own")).distinct()
    inside = TractIndex.build(numbered).locate(points, x="X", y="Y").filter(F.col("own").eqNullSafe(F.col("Name")))
    assert inside.count() == points.count()
