"""Job outputs checked against brute-force computations or stated accuracy bounds."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from incidentlens import jobs
from incidentlens.plans import quality
from incidentlens.plans.reference_sql import query_sql

from .helpers import duckdb_result


def _trimmed_valid(sf):
    sql = query_sql("dedup_reports").split("\nSELECT DISTINCT", 1)[0] + "\nSELECT * FROM raw_valid"
    return duckdb_result(sf, sql)


def test_approx_delay_quantiles_within_rank_tolerance(spark, sf01):
    got = {r["YEAR"]: r for r in jobs.approx_delay_quantiles(spark, sf01).collect()}
    exact = jobs.report_delay_stats(spark, sf01)
    delays = quality.report_delays(jobs.raw_reports(spark, sf01)).toPandas()
    assert {r["YEAR"] for r in exact.collect()} == set(got)
    for year, group in delays.groupby("YEAR"):
        values = np.sort(group["delay"].to_numpy())
        n = len(values)
        row = got[year]
        assert row["rows"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert hi > lo, (year, name)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (year, name, v)


def test_approx_distinct_incidents_by_tract(spark, sf01):
    got = {r["GEOID10"]: r["incidents"] for r in jobs.approx_distinct_incidents_by_tract(spark, sf01).collect()}
    located = jobs.locate_reports(spark, sf01).filter(F.col("INCIDENT_NUMBER").isNotNull())
    exact = {r["GEOID10"]: r["k"] for r in located.groupBy("GEOID10").agg(F.count_distinct("INCIDENT_NUMBER").alias("k")).collect()}
    assert set(got) == set(exact)
    for g, k in exact.items():
        assert abs(got[g] - k) <= max(0.05 * k, 2), (g, got[g], k)


def test_approx_top_streets_bounds(spark, sf01):
    got = {r["STREET"]: r["n_est"] for r in jobs.approx_top_streets(spark, sf01).collect()}
    counts = jobs.clean_reports(spark, sf01).filter(F.col("STREET").isNotNull()).groupBy("STREET").count().toPandas()
    total = counts["count"].sum()
    for street, n in zip(counts["STREET"], counts["count"]):
        if n >= 0.01 * total:
            assert street in got and abs(got[street] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert street not in got


def test_offense_options_follow_feed_order(spark, sf01):
    got = {r["OFFENSE_CODE_GROUP"]: r["position"] for r in jobs.offense_options(spark, sf01).collect()}
    view = jobs.view(spark, sf01, with_position=True).select(
        "OFFENSE_CODE_GROUP", "_src_file", "_src_row", "_code_row", "FID").toPandas()
    view = view.sort_values(["_src_file", "_src_row", "_code_row", "FID"], kind="stable")
    order = list(dict.fromkeys(view["OFFENSE_CODE_GROUP"].where(view["OFFENSE_CODE_GROUP"].notna(), None)))
    assert got == {g: i + 1 for i, g in enumerate(order)}
    first = [r["OFFENSE_CODE_GROUP"] for r in jobs.default_offense(spark, sf01).collect()]
    assert first == [order[0]]


def test_daily_trend_non_null_count(spark, sf01):
    rows = jobs.daily_trend(spark, sf01).collect()
    assert sum(r["MOV_AVG"] is not None for r in rows) == max(0, len(rows) - 13)


def test_report_revisions_brute_force(spark, sf01):
    df = _trimmed_valid(sf01)
    df["OFFENSE_CODE"] = df["OFFENSE_CODE"].astype("Int64")
    expected = {}
    cols = [c for c in df.columns if c not in ("INCIDENT_NUMBER", "OFFENSE_CODE")]
    for (inc, code), g in df.groupby(["INCIDENT_NUMBER", "OFFENSE_CODE"], dropna=False):
        versions = g["EXTRACT_TS"].nunique()
        if versions >= 2:
            changed = sorted(c for c in cols if g[c].nunique(dropna=False) > 1)
            expected[(inc, None if pd.isna(code) else int(code))] = (versions, changed)
    got = {(r["INCIDENT_NUMBER"], r["OFFENSE_CODE"]): (r["versions"], list(r["changed_columns"]))
           for r in jobs.report_revisions(spark, sf01).collect()}
    assert got == expected


def test_incident_bursts_brute_force(spark, sf01):
    inc = jobs.incidents(spark, sf01).filter(
        F.col("DATE").isNotNull() & F.col("TIME_HOUR").between(0, 23) & F.col("TIME_MIN").between(0, 59)
    ).select("GEOID10", "DATE", "TIME_HOUR", "TIME_MIN").toPandas()
    t = pd.to_datetime(inc["DATE"]) + pd.to_timedelta(inc["TIME_HOUR"], "h") + pd.to_timedelta(inc["TIME_MIN"], "m")
    inc = inc.assign(t=t).sort_values(["GEOID10", "t"])
    expected = set()
    for g, grp in inc.groupby("GEOID10"):
        ts = list(grp["t"])
        start, prev, n = ts[0], ts[0], 1
        for x in ts[1:] + [None]:
            if x is not None and (x - prev) <= pd.Timedelta(minutes=30):
                n += 1
                prev = x
                continue
            if n >= 5:
                expected.add((g, start.to_pydatetime(), prev.to_pydatetime(), n))
            if x is not None:
                start, prev, n = x, x, 1
    got = {(r["GEOID10"], r["session_start"], r["session_end"], r["n"]) for r in jobs.incident_bursts(spark, sf01).collect()}
    assert got == expected


def _edges(spark, sf):
    rows = spark.read.parquet(f"{sf}/tracts.parquet").select("GEOID10", "geometry").collect()
    out = []
    for r in rows:
        for poly in r["geometry"]:
            for ring in poly:
                for a, b in zip(ring[:-1], ring[1:]):
                    out.append((r["GEOID10"], a["x"], a["y"], b["x"], b["y"]))
    return out


def test_nearest_tract_brute_force(spark, sf01):
    got = jobs.nearest_tract_for_unlocated(spark, sf01).collect()
    edges = _edges(spark, sf01)
    geo = np.array([e[0] for e in edges])
    ax, ay, bx, by = (np.array([e[i] for e in edges]) for i in range(1, 5))
    unlocated = {(r["Lat"], r["Long"]) for r in jobs.unlocated_reports(spark, sf01).collect()} - {(0.0, 0.0)}
    assert {(r["Lat"], r["Long"]) for r in got} == unlocated
    for r in got:
        px, py = r["Long"], r["Lat"]
        dx, dy = bx - ax, by - ay
        len2 = dx * dx + dy * dy
        tt = np.where(len2 > 0, ((px - ax) * dx + (py - ay) * dy) / np.where(len2 > 0, len2, 1), 0).clip(0, 1)
        d = np.hypot(px - (ax + tt * dx), py - (ay + tt * dy))
        best = d.min()
        assert math.isclose(r["distance"], best, rel_tol=0, abs_tol=1e-12)
        assert r["GEOID10"] == min(geo[d <= best + 1e-12])


def test_hotspot_zones_brute_force(spark, sf01):
    counts = {r["GEOID10"]: r["n"] for r in jobs.tract_rates_per_capita(spark, sf01).collect()}
    fid = {r["GEOID10"]: r["FID"] for r in spark.read.parquet(f"{sf01}/tracts.parquet").collect()}
    median = float(np.median(list(counts.values())))
    hot = {g for g, n in counts.items() if n >= 2 * median}
    adj = [(r["FID_a"], r["FID_b"]) for r in jobs.tract_adjacency(spark, sf01).collect()]
    hot_f = {fid[g] for g in hot}
    nbr = {f: set() for f in hot_f}
    for a, b in adj:
        if a in hot_f and b in hot_f:
            nbr[a].add(b)
            nbr[b].add(a)
    zone = {}
    for f in sorted(hot_f):
        if f in zone:
            continue
        stack, comp = [f], set()
        while stack:
            x = stack.pop()
            if x not in comp:
                comp.add(x)
                stack.extend(nbr[x] - comp)
        for x in comp:
            zone[x] = min(comp)
    got = {r["FID"]: (r["zone"], r["zone_tracts"]) for r in jobs.hotspot_zones(spark, sf01).collect()}
    assert got == {f: (zone[f], sum(1 for v in zone.values() if v == zone[f])) for f in hot_f}


def test_shooting_risk_model_scores_test_rows(spark, sf01):
    scored = jobs.shooting_risk_model(spark, sf01)
    test_rows = jobs.incidents(spark, sf01).filter(F.col("DATE") >= F.lit(dt.date(2023, 1, 1)))
    assert scored.count() == test_rows.count()
    assert scored.drop("score").exceptAll(test_rows).count() == 0
    pdf = scored.select("SHOOTING", "score").toPandas()
    assert pdf["score"].between(0, 1).all()
    y = (pdf["SHOOTING"] == "Shooting").to_numpy()
    if y.sum() >= 200:
        ranks = pdf["score"].rank().to_numpy()
        auc = (ranks[y].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (~y).sum())
        assert auc >= 0.70


def test_daily_forecast_beats_weekday_baseline(spark, sf01):
    fc = {r["DATE"]: r["forecast"] for r in jobs.daily_count_forecast(spark, sf01).collect()}
    assert len(fc) == 31 and all(v >= 0 for v in fc.values())
    daily = jobs.incidents(spark, sf01).filter(F.col("DATE").isNotNull()).groupBy("DATE").count().toPandas()
    actual = dict(zip(daily["DATE"], daily["count"]))
    start = dt.date(2024, 12, 1)
    hist = [start - dt.timedelta(days=i) for i in range(1, 57)]
    base = {}
    for d in fc:
        same = [actual.get(h, 0) for h in hist if h.weekday() == d.weekday()]
        base[d] = sum(same) / len(same)
    mae = np.mean([abs(fc[d] - actual.get(d, 0)) for d in fc])
    mae_base = np.mean([abs(base[d] - actual.get(d, 0)) for d in fc])
    assert mae <= 1.25 * mae_base


def test_offense_group_classifier_recovers_respelled_descriptions(spark, sf01):
    got = {r["OFFENSE_DESCRIPTION"]: r["predicted_group"] for r in jobs.offense_group_classifier(spark, sf01).collect()}
    codes = duckdb.sql(f"SELECT trim(OFFENSE_DESCRIPTION) d, trim(OFFENSE_CODE_GROUP) g FROM '{sf01}/offense_codes.parquet' "
                       "WHERE OFFENSE_DESCRIPTION IS NOT NULL").fetchall()

    def key(s):
        return "".join(s.upper().split())

    groups = {}
    for d, g in codes:
        groups.setdefault(key(d), set()).add(g)
    recoverable = [d for d in got if key(d) in groups]
    assert recoverable
    right = sum(got[d] in groups[key(d)] for d in recoverable)
    assert right >= 0.95 * len(recoverable)


def test_kmeans_hotspots_cover_all_points(spark, sf01):
    rows = jobs.kmeans_hotspots(spark, sf01).collect()
    assert len(rows) == 8
    assert sum(r["n"] for r in rows) == jobs.incidents(spark, sf01).count()


def test_vulnerability_correlation_matches_pandas(spark, sf01):
    rates = jobs.tract_rates_per_capita(spark, sf01).toPandas()
    prof = spark.read.parquet(f"{sf01}/tract_profiles.parquet").toPandas()
    m = rates[rates["POP100_RE"] > 0].merge(prof.drop(columns=["Name", "POP100_RE"]), on="GEOID10")
    got = {r["attribute"]: (r["r"], r["tracts"]) for r in jobs.vulnerability_correlation(spark, sf01).collect()}
    for a in ["TotDis", "TotChild", "OlderAdult", "Low_to_No", "LEP", "POC2", "MedIllnes"]:
        share = m[a] / m["POP100_RE"]
        r = np.corrcoef(m["rate_per_1000"], share)[0, 1]
        assert got[a][1] == len(m)
        assert math.isclose(got[a][0], r, rel_tol=1e-9, abs_tol=1e-12)


def test_lookup_fanout_brute_force(spark, sf01):
    rv = _trimmed_valid(sf01)
    codes = duckdb.sql(f"SELECT nullif(trim(OFFENSE_DESCRIPTION), '') d, nullif(trim(OFFENSE_CODE_GROUP), '') g "
                       f"FROM '{sf01}/offense_codes.parquet'").df()
    classes = duckdb.sql(f"SELECT nullif(trim(OFFENSE_CODE_GROUP), '') g FROM '{sf01}/crime_classes.parquet'").df()

    def norm(v):
        return None if v is None or (isinstance(v, float) and math.isnan(v)) else v

    desc_counts = {}
    for d in rv["OFFENSE_DESCRIPTION"]:
        desc_counts[norm(d)] = desc_counts.get(norm(d), 0) + 1
    expected = {}
    dlist = [norm(d) for d in codes["d"]]
    for d in set(dlist):
        if dlist.count(d) >= 2:
            expected[("offense_codes", d)] = (dlist.count(d), desc_counts.get(d, 0))
    glist = [norm(g) for g in classes["g"]]
    for g in set(glist):
        if glist.count(g) >= 2:
            matches = sum(desc_counts.get(norm(d), 0) for d, gg in zip(codes["d"], codes["g"]) if norm(gg) == g)
            expected[("crime_classes", g)] = (glist.count(g), matches)
    got = {(r["lookup"], r["key_value"]): (r["lookup_rows"], r["report_rows"]) for r in jobs.lookup_fanout(spark, sf01).collect()}
    assert got == expected


def test_refresh_writes_every_output_with_its_rows(spark, sf01):
    got = {r["output"]: r["rows"] for r in jobs.refresh_dashboard_outputs(spark, sf01).collect()}
    names = ["counts_by_hour", "top_categories", "class_shares", "shooting_shares", "tract_counts", "incident_table",
             "incident_points", "daily_trend", "weekday_month_grid", "weekday_hour_grid"]
    assert got == {name: getattr(jobs, name)(spark, sf01).count() for name in names}


def test_incident_table_search_and_page(spark, sf01):
    view = jobs.view(spark, sf01)
    table = jobs.incident_table(spark, sf01)
    assert table.count() == view.count()
    from incidentlens.plans import dashboard

    found = dashboard.incident_table(view, search="assault serious")
    rows = found.collect()
    assert rows and all(
        any("assault" in str(v).lower() for v in r) and any("serious" in str(v).lower() for v in r) for r in rows
    )
    page = dashboard.incident_table(view, sort_by=["-DATE"], offset=10, page_size=10).collect()
    ordered = dashboard.incident_table(view, sort_by=["-DATE"]).limit(20).collect()
    assert [tuple(r) for r in page] == [tuple(r) for r in ordered[10:20]]


def test_current_reports_brute_force(spark, sf01):
    df = _trimmed_valid(sf01)
    df["OFFENSE_CODE"] = df["OFFENSE_CODE"].astype("Int64")
    keys = ["INCIDENT_NUMBER", "OFFENSE_CODE"]
    latest = df.groupby(keys, dropna=False)["EXTRACT_TS"].transform("max")
    want = df[df["EXTRACT_TS"] == latest].drop_duplicates()
    got = jobs.current_reports(spark, sf01)
    from .helpers import rows_of, spark_rows

    assert spark_rows(got) == rows_of(want[got.columns])
