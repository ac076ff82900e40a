"""Edge cases of the column functions and operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from incidentlens import config
from incidentlens.functions import calendar as cal
from incidentlens.functions.text import clean_text, in_levels, null_safe_isin
from incidentlens.operators import reshape
from incidentlens.operators.joins import lookup_left_join
from incidentlens.operators.ranking import centred_row_mean, top_k_with_ties
from incidentlens.operators.sessions import session_summary
from incidentlens.operators.spatial import TractIndex
from incidentlens.plans import dashboard


def _col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_clean_text(spark):
    got = [r[0] for r in _col(spark, ["NA", "", "   ", " A ", "\tB\n", None]).select(clean_text("v")).collect()]
    assert got == ["NA", None, None, "A", "B", None]


def test_day_first_dates(spark):
    values = ["5/3/2019", "05/03/2019", "31/02/2019", "2019-03-05", "5/3/19", "29/02/2020", None]
    got = [r[0] for r in _col(spark, values).select(cal.parse_day_first(F.col("v"))).collect()]
    assert got == [dt.date(2019, 3, 5), dt.date(2019, 3, 5), None, None, None, dt.date(2020, 2, 29), None]


def test_split_into_date_and_time(spark):
    rows = _col(spark, ["a b", "a", "a b c", None]).select(*cal.split_date_time(F.col("v"))).collect()
    assert [tuple(r) for r in rows] == [("a", "b"), ("a", None), ("a", "b"), (None, None)]


def test_week_blocks_are_not_iso_weeks(spark):
    dates = [dt.date(2016, 1, 1), dt.date(2016, 1, 7), dt.date(2016, 1, 8), dt.date(2018, 12, 31)]
    got = [r[0] for r in _col(spark, dates, "date").select(cal.week_of_year(F.col("v"))).collect()]
    assert got == [1, 1, 2, 53]


def test_clock_parts_are_unchecked(spark):
    rows = _col(spark, ["0:05", "23:59", "25:70", "10:30:00", "x", None]).select(
        cal.clock_hour(F.col("v")), cal.clock_minute(F.col("v"))
    ).collect()
    assert [tuple(r) for r in rows] == [(0, 5), (23, 59), (25, 70), (None, None), (None, None), (None, None)]


def test_out_of_level_values_become_null(spark):
    got = [r[0] for r in _col(spark, ["Part One", "Part Four", None]).select(in_levels("v", config.UCR_LEVELS)).collect()]
    assert got == ["Part One", None, None]


def test_membership_rules(spark):
    df = _col(spark, ["a", None])
    assert df.filter(null_safe_isin("v", [])).count() == 0
    assert [r[0] for r in df.filter(null_safe_isin("v", ["a"])).collect()] == ["a"]
    assert df.filter(null_safe_isin("v", ["a", None])).count() == 2


def test_lookup_join_null_matches_null_and_fans_out(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "k string, v int")
    rows = sorted(lookup_left_join(left, right, "k").collect(), key=repr)
    assert sorted((r["k"], r["v"]) for r in rows if r["k"]) == [("a", 1), ("a", 2), ("b", None)]
    assert [(r["k"], r["v"]) for r in rows if r["k"] is None] == [(None, 3)]


def _square(x0, y0, x1, y1):
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]


def test_point_in_polygon_with_hole_island_and_shared_edge(spark):
    tracts = spark.createDataFrame(
        [
            (1, "A", "a", [[_square(0.0, 0.0, 4.0, 4.0), _square(1.0, 1.0, 2.0, 2.0)]]),
            (2, "B", "b", [[_square(4.0, 0.0, 8.0, 4.0)], [_square(10.0, 0.0, 11.0, 1.0)]]),
        ],
        "FID bigint, GEOID10 string, Name string, geometry array<array<array<struct<x:double,y:double>>>>",
    )
    points = spark.createDataFrame(
        [(3.0, 3.0), (1.5, 1.5), (1.0, 1.5), (0.5, 1.0), (4.0, 2.0), (4.0, 4.0), (10.5, 0.5), (9.0, 0.0)],
        "x double, y double",
    )
    for scale in (0.5, 1.0, 4.0):
        index = TractIndex.build(tracts, scale=scale)
        got = sorted((r["x"], r["y"], r["GEOID10"]) for r in index.locate(points, "x", "y").collect())
        assert got == sorted([
            (3.0, 3.0, "A"), (1.0, 1.5, "A"), (0.5, 1.0, "A"), (4.0, 2.0, "A"), (4.0, 2.0, "B"),
            (4.0, 4.0, "A"), (4.0, 4.0, "B"), (10.5, 0.5, "B"),
        ]), scale


def test_overlapping_polygons_and_an_island_in_a_hole(spark):
    overlapping = [[_square(0.0, 0.0, 4.0, 4.0)], [_square(2.0, 2.0, 6.0, 6.0)]]
    lake = [[_square(10.0, 0.0, 16.0, 6.0), _square(11.0, 1.0, 15.0, 5.0)], [_square(12.0, 2.0, 14.0, 4.0)]]
    tracts = spark.createDataFrame(
        [(1, "A", "a", overlapping), (2, "B", "b", lake)],
        "FID bigint, GEOID10 string, Name string, geometry array<array<array<struct<x:double,y:double>>>>",
    )
    inside = [(3.0, 3.0), (1.0, 1.0), (5.0, 5.0), (2.0, 2.0), (10.5, 3.0), (13.0, 3.0)]
    points = spark.createDataFrame([*inside, (5.0, 1.0), (11.5, 3.0)], "x double, y double")
    for scale in (0.25, 1.0, 8.0):
        got = [(r["x"], r["y"]) for r in TractIndex.build(tracts, scale=scale).locate(points, "x", "y").collect()]
        assert sorted(got) == sorted(inside), scale


def _star(random, x, y, size, corners):
    """A closed ring of made-up corners around (x, y)."""
    angles = np.sort(random.uniform(0, 2 * np.pi, corners))
    away = size * random.uniform(0.3, 1.0, corners)
    ring = [{"x": float(x + a), "y": float(y + b)} for a, b in zip(away * np.cos(angles), away * np.sin(angles), strict=True)]
    return [*ring, ring[0]]


def _inside(ring, x, y):
    """Even-odd test of one point against all edges of a ring."""
    odd = False
    for a, b in zip(ring, ring[1:], strict=False):
        if (a["y"] > y) != (b["y"] > y):
            odd ^= x < a["x"] + (y - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"])
    return odd


def test_tiny_and_huge_tracts_keep_cells_small(spark):
    random = np.random.default_rng(3)
    # A country-sized tract with a dense boundary, and tiny ones within it and along its edge.
    rings = [_star(random, 0, 0, 40, 3000)]
    rings += [_star(random, *random.uniform(-30, 30, 2), 0.002, 40) for _ in range(20)]
    rings += [_star(random, rings[0][i]["x"], rings[0][i]["y"], 0.05, 9) for i in range(0, 3000, 300)]
    tracts = spark.createDataFrame(
        [(i, str(i), str(i), [[ring]]) for i, ring in enumerate(rings)],
        "FID bigint, GEOID10 string, Name string, geometry array<array<array<struct<x:double,y:double>>>>",
    )
    points = [tuple(map(float, random.uniform(-41, 41, 2))) for _ in range(300)]
    points += [(ring[0]["x"] + float(a), ring[0]["y"] + float(b)) for ring in rings[1:] for a, b in random.normal(0, 0.002, (12, 2))]
    index = TractIndex.build(tracts)
    got = sorted((r["x"], r["y"], r["FID"]) for r in index.locate(spark.createDataFrame(points, "x double, y double"), "x", "y").collect())
    assert got == sorted((x, y, i) for x, y in points for i, ring in enumerate(rings) if _inside(ring, x, y))
    assert len(index.levels) > 1
    kept = index.cells.selectExpr("explode(polygons) AS p").selectExpr("size(p.edges) AS edges", "size(p.heights) AS heights")
    most = kept.agg(F.max("edges"), F.max("heights")).first()
    assert most[0] <= 32 and most[1] <= 32
    assert index.rows < 60_000


@pytest.mark.parametrize("most_edges", [1, 4, 1000])
def test_cells_of_any_size_give_the_same_tracts(spark, most_edges):
    # Corners on whole numbers lie on the borders of cells.
    comb = [(0, 0), (8, 0), (8, 5), (7, 5), (7, 1), (6, 1), (6, 5), (5, 5), (5, 1), (4, 1), (4, 5), (3, 5), (3, 1), (2, 1), (2, 5), (0, 5), (0, 0)]
    ring = [{"x": float(x), "y": float(y)} for x, y in comb]
    tracts = spark.createDataFrame(
        [(1, "A", "a", [[ring]])],
        "FID bigint, GEOID10 string, Name string, geometry array<array<array<struct<x:double,y:double>>>>",
    )
    points = [(x / 4, y / 4) for x in range(-2, 36) for y in range(-2, 24)]
    on = {(x, y) for x, y in points for (a, b), (c, d) in zip(comb, comb[1:], strict=False)
          if min(a, c) <= x <= max(a, c) and min(b, d) <= y <= max(b, d)}
    index = TractIndex.build(tracts, scale=0.125, most_edges=most_edges)
    got = [(r["x"], r["y"]) for r in index.locate(spark.createDataFrame(points, "x double, y double"), "x", "y").collect()]
    assert sorted(got) == sorted(p for p in points if p in on or _inside(ring, *p))


def test_centred_row_mean(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=2 * i) for i in range(16)]
    df = spark.createDataFrame([(d, i + 1) for i, d in enumerate(days)], "DATE date, n bigint")
    got = [r["m"] for r in df.withColumn("m", centred_row_mean("n", "DATE", 14)).orderBy("DATE").collect()]
    assert got == [None] * 6 + [7.5, 8.5, 9.5] + [None] * 7
    short = df.limit(13).withColumn("m", centred_row_mean("n", "DATE", 14))
    assert all(r["m"] is None for r in short.collect())


def test_shares_drop_null_group(spark):
    view = spark.createDataFrame([("a",)] * 3 + [("b",)] + [(None,)] * 4, "CRIME_CLASS string")
    got = {r["CRIME_CLASS"]: r["share"] for r in dashboard.class_shares(view).collect()}
    assert got == {"a": 0.75, "b": 0.25}


def test_top_k_keeps_ties(spark):
    counts = spark.createDataFrame([("a", 9), ("b", 7), ("c", 5), ("d", 5), ("e", 2)], "g string, n bigint")
    got = sorted(r["n"] for r in top_k_with_ties(counts, 3).collect())
    assert got == [5, 5, 7, 9]


def test_choropleth_round_limits(spark):
    counts = spark.createDataFrame([(str(i), n) for i, n in enumerate([3, 20, 40, 97])], "GEOID10 string, n bigint")
    got = {r["n"]: (r["class_lo"], r["class_hi"]) for r in dashboard.choropleth_classes(counts).collect()}
    assert got == {3: (0, 20), 20: (20, 40), 40: (40, 60), 97: (80, 100)}
    same = spark.createDataFrame([("x", 4), ("y", 4)], "GEOID10 string, n bigint")
    assert {(r["class_lo"], r["class_hi"]) for r in dashboard.choropleth_classes(same).collect()} == {(4, 4)}


def test_dense_grid_uses_observed_values_only(spark):
    df = spark.createDataFrame([("Monday", "Jan"), ("Monday", "Jan"), ("Tuesday", "Mar")], "d string, m string")
    got = sorted(tuple(r) for r in reshape.dense_grid(df, "d", "m").collect())
    assert got == [("Monday", "Jan", 2), ("Monday", "Mar", 0), ("Tuesday", "Jan", 0), ("Tuesday", "Mar", 1)]


def test_dense_grid_keeps_null_as_a_value(spark):
    df = spark.createDataFrame([("Monday", 1), (None, 2)], "d string, h int")
    got = sorted((tuple(r) for r in reshape.dense_grid(df, "d", "h").collect()), key=repr)
    assert len(got) == 4 and sum(r[2] for r in got) == 2


def test_sessions_cross_bucket_boundaries(spark):
    # Events every 20 minutes across midnight form one session; a 31-minute gap starts another.
    base = 86_400 * 100
    times = [base - 3_600 + 1_200 * i for i in range(6)] + [base + 10_000, base + 10_000, base + 11_860]
    df = spark.createDataFrame([("t", t) for t in times], "k string, t long")
    got = sorted((r["session_start"], r["session_end"], r["n"]) for r in session_summary(df, "k", "t", 1_800).collect())
    assert got == [(base - 3_600, base + 2_400, 6), (base + 10_000, base + 10_000, 2), (base + 11_860, base + 11_860, 1)]


def test_index_join_without_broadcast_gives_same_rows(spark, sf001, monkeypatch):
    from incidentlens.operators import spatial
    from incidentlens.sources.tables import Tables

    t = Tables(spark, sf001)
    points = t.reports().filter(F.col("Lat").isNotNull() & F.col("Long").isNotNull()).select("Lat", "Long")
    index = TractIndex.build(t.tracts())
    broadcast_rows = sorted(tuple(r) for r in index.locate(points, "Long", "Lat").collect())
    monkeypatch.setattr(spatial, "INDEX_BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = index.locate(points, "Long", "Lat")
        rows = sorted(tuple(r) for r in shuffled.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert rows == broadcast_rows


def test_sessions_with_a_hot_key_match_brute_force(spark):
    import random

    # Made-up events: one key holds a third of them, times repeat and sessions cross midnight.
    rng = random.Random(7)
    events = [("hot", 86_400 * 200 + rng.randrange(0, 86_400 * 20, 60)) for _ in range(3_000)]
    events += [(f"k{i % 50}", 86_400 * 200 + rng.randrange(0, 86_400 * 20, 60)) for i in range(6_000)]
    df = spark.createDataFrame(events, "k string, t long")
    got = {(r["k"], r["session_start"], r["session_end"], r["n"]) for r in session_summary(df, "k", "t", 1_800).collect()}
    want = set()
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev <= 1_800:
                n += 1
            else:
                want.add((k, start, prev, n))
                start, n = t, 1
            prev = t
        want.add((k, start, prev, n))
    assert got == want


def test_components_of_a_long_path(spark):
    from incidentlens.operators.graph import connected_components

    edges = spark.range(199).selectExpr("id AS src", "id + 1 AS dst")
    found = connected_components(spark.range(202), edges).groupBy("component").count().collect()
    assert sorted((r["component"], r["count"]) for r in found) == [(0, 200), (200, 1), (201, 1)]


def test_far_off_points_get_their_nearest_tract(spark, sf001):
    from incidentlens.plans.spatial_checks import nearest_tracts

    # Made-up typing errors: a lost decimal point in either coordinate.
    points = spark.createDataFrame([(-71058.0, 42.3), (-71.0, 4230.0)], "Long double, Lat double")
    found = nearest_tracts(points, spark.read.parquet(f"{sf001}/tracts.parquet")).collect()
    assert {(r["Long"], r["Lat"]) for r in found} == {(-71058.0, 42.3), (-71.0, 4230.0)}
    assert all(r["GEOID10"] and r["distance"] > 4000 for r in found)


def test_nearest_tracts_equal_a_comparison_with_every_edge(spark, sf001, monkeypatch):
    from incidentlens.operators.spatial import tract_edges
    from incidentlens.plans import spatial_checks

    monkeypatch.setattr(spatial_checks, "TREE_TOP", 3)
    monkeypatch.setattr(spatial_checks, "TREE_FACTOR", 2.0)
    tracts = spark.read.parquet(f"{sf001}/tracts.parquet").persist()
    x, y = tracts.selectExpr("inline(flatten(flatten(geometry)))").agg(F.avg("x"), F.avg("y")).first()
    rng = np.random.default_rng(2)
    made = [(x + a, y + b) for a, b in rng.normal(0, 0.2, (60, 2)).tolist()] + [(y, x), (0.0, 0.0), (1e300, -5.0), (-1e20, 1e20), (float("nan"), y), (x, float("inf"))]
    found = {(r["Long"], r["Lat"]): r for r in spatial_checks.nearest_tracts(spark.createDataFrame(made, "Long double, Lat double"), tracts).collect()}
    assert len(found) == len(made)
    e = tract_edges(tracts).toPandas()
    for px, py in made[:61]:
        dx, dy = e.bx - e.ax, e.by - e.ay
        t = (((px - e.ax) * dx + (py - e.ay) * dy) / (dx * dx + dy * dy)).clip(0, 1)
        assert found[px, py]["distance"] == pytest.approx(np.hypot(px - e.ax - t * dx, py - e.ay - t * dy).min(), abs=1e-12)
    assert all(found[p]["GEOID10"] for p in made[:64])
    assert [r["GEOID10"] for (px, py), r in found.items() if not np.isfinite(px + py)] == [None, None]


def test_prepared_tables_follow_the_source_files(spark, sf001, tmp_path):
    import shutil
    from pathlib import Path

    from incidentlens import jobs

    for name in jobs.SOURCES:
        target = tmp_path / f"{name}.parquet"
        if name == "incident_reports":
            target.mkdir()
            shutil.copyfile(Path(sf001) / f"{name}.parquet", target / "first.parquet")
        else:
            shutil.copyfile(Path(sf001) / f"{name}.parquet", target)
    before = jobs.incidents(spark, str(tmp_path)).count()
    shutil.copyfile(Path(sf001) / "incident_reports.parquet", tmp_path / "incident_reports.parquet" / "second.parquet")
    assert before and jobs.incidents(spark, str(tmp_path)).count() == 2 * before


def test_a_feed_without_rows_prepares_to_nothing(spark, sf001, tmp_path):
    from incidentlens import jobs

    for name in jobs.SOURCES:
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        (table.limit(0) if name == "incident_reports" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert jobs.prepare_incidents(spark, str(tmp_path)).count() == jobs.counts_by_hour(spark, str(tmp_path)).count() == 0
