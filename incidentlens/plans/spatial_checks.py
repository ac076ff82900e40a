"""Spatial diagnostics: points outside or between tracts, nearest tracts, adjacency and hotspot zones.

Point diagnostics first reduce the feed to its distinct locations with their
row counts (a partial aggregate), then run the tract join on those
locations only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.operators.graph import connected_components
from incidentlens.operators.spatial import TractIndex, tract_edges
from incidentlens.session import checkpoint_root, stored

TREE_FACTOR = 8.0  # how much wider the groups of a level are than those below
TREE_TOP = 64  # boxes that every point meets
TIE_TOLERANCE = 1e-12


def report_locations(reports: DataFrame) -> DataFrame:
    """Distinct (Lat, Long) of raw reports with both set, and the rows at each."""
    located = reports.filter(F.col("Lat").isNotNull() & F.col("Long").isNotNull())
    return located.groupBy("Lat", "Long").agg(F.count(F.lit(1)).alias("report_rows"))


def unlocated_reports(reports: DataFrame, index: TractIndex) -> DataFrame:
    """Report locations that lie in no tract (0/0 and points in holes included)."""
    return index.outside(report_locations(reports), x="Long", y="Lat")


def multi_tract_reports(reports: DataFrame, index: TractIndex) -> DataFrame:
    """Report locations that belong to two or more tracts, with the tracts' ids."""
    places = report_locations(reports)
    pairs = index.locate(places, x="Long", y="Lat")
    return (
        pairs.groupBy("Lat", "Long")
        .agg(
            F.count(F.lit(1)).cast("int").alias("tracts"),
            F.array_sort(F.collect_list("GEOID10")).alias("geoids"),
            F.first("report_rows").alias("report_rows"),
        )
        .filter(F.col("tracts") >= 2)
    )


def suggest_missing_locations(reports: DataFrame, index: TractIndex) -> DataFrame:
    """For each report without coordinates, the tract most reports on the same street and area lie in.

    ``reports`` are valid, trimmed rows. Each incident number votes once per
    tract; ties go to the smallest GEOID10. Zero coordinates count as missing.
    """
    def place(name: str) -> F.Column:
        return F.lower(F.regexp_replace(name, " +", " "))

    keyed = reports.withColumns({"_street": place("STREET"), "_area": place("REPORTING_AREA")})
    missing = F.col("Lat").isNull() | F.col("Long").isNull() | ((F.col("Lat") == 0) & (F.col("Long") == 0))
    known = keyed.filter(~missing & F.col("_street").isNotNull() & F.col("_area").isNotNull())
    votes = index.locate(known.select("INCIDENT_NUMBER", "Lat", "Long", "_street", "_area"), x="Long", y="Lat").groupBy(
        "_street", "_area", "GEOID10").agg(F.count_distinct("INCIDENT_NUMBER").alias("n"))
    best = votes.groupBy("_street", "_area").agg(F.min(F.struct((-F.col("n")).alias("rank"), "GEOID10", "n")).alias("best"), F.sum("n").alias("all"))
    return keyed.filter(missing).join(best, ["_street", "_area"], "left").select(
        "INCIDENT_NUMBER", "OFFENSE_CODE", "STREET", "REPORTING_AREA", "best.GEOID10",
        F.coalesce("best.n", F.lit(0)).alias("votes"), (F.col("best.n") / F.col("all")).alias("share"))


def edge_distance(x: Column, y: Column, e: Column) -> Column:
    """Distance of a point from the closest point of an edge."""
    dx, dy = e["bx"] - e["ax"], e["by"] - e["ay"]
    length = F.hypot(dx, dy)
    along = F.when(length > 0, (x - e["ax"]) * (dx / length) + (y - e["ay"]) * (dy / length)).otherwise(0.0)
    share = F.when(length > 0, F.least(F.greatest(along, F.lit(0.0)), length) / length).otherwise(0.0)
    return F.hypot(x - (e["ax"] + share * dx), y - (e["ay"] + share * dy))


def around_all() -> list[Column]:
    """The box around all boxes of a group."""
    return [F.min("x0").alias("x0"), F.max("x1").alias("x1"), F.min("y0").alias("y0"), F.max("y1").alias("y1")]


def box_tree(tracts: DataFrame) -> list[DataFrame]:
    """Bounding boxes of tracts in groups of groups, from the widest level down to the single tracts.

    Each level has ``node``, its ``parent`` on the level above, and the box
    x0, x1, y0, y1 around all its tracts. Groups are the cells of ever coarser
    grids, by the middle of a tract's box; the top level has few enough nodes
    to meet every point.
    """
    vertex = F.explode(F.flatten(F.flatten("geometry")))
    corners = tracts.select("FID", vertex.alias("v")).select("FID", *(F.col(f"v.{c}").alias(f"{c}{k}") for c in "xy" for k in (0, 1)))
    boxes = stored(corners.groupBy("FID").agg(*around_all()), "tract-boxes")
    side = boxes.agg(F.median(F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")))).first()[0]
    middle = {c: (F.col(f"{c}0") + F.col(f"{c}1")) / 2 for c in "xy"}
    cell = max(side or 0.0, 1e-9) * TREE_FACTOR
    levels = []
    level = boxes.select(F.struct(F.col("FID").alias("a"), F.lit(0).cast("long").alias("b")).alias("node"), "x0", "x1", "y0", "y1")
    while True:
        parent = F.struct(*(F.floor(middle[c] / cell).alias(k) for c, k in (("x", "a"), ("y", "b"))))
        level = level.withColumn("parent", parent)
        levels.insert(0, level)
        if level.count() <= TREE_TOP:
            return levels
        level = stored(level.groupBy(F.col("parent").alias("node")).agg(*around_all()), "tract-boxes")
        cell *= TREE_FACTOR


def nearest_tracts(points: DataFrame, tracts: DataFrame, x: str = "Long", y: str = "Lat") -> DataFrame:
    """Nearest tract of each distinct point, by the distance to its edges.

    Points walk down a tree of bounding boxes. On each level a point keeps
    the boxes that may hold its nearest edge: those that start no farther away
    than another box ends. Only the edges of the few tracts left at the end
    are measured, wherever the point lies. Returns x, y, GEOID10 and distance;
    ties within 1e-12 go to the smallest GEOID10. Points with a coordinate
    that is infinite or no number get neither.
    """
    px, py = F.col("_x"), F.col("_y")
    places = points.select(F.col(x).alias("_x"), F.col(y).alias("_y")).distinct()
    one_point = Window.partitionBy("_x", "_y")

    def nearest_side(box: Column) -> Column:
        return F.hypot(*(F.greatest(box[f"{c}0"] - p, p - box[f"{c}1"], F.lit(0.0)) for c, p in (("x", px), ("y", py))))

    def farthest_corner(box: Column) -> Column:
        return F.hypot(*(F.greatest(F.abs(box[f"{c}0"] - p), F.abs(box[f"{c}1"] - p)) for c, p in (("x", px), ("y", py))))

    def within(distance: Column, limit: Column) -> Column:
        return distance <= limit * (1 + TIE_TOLERANCE) + TIE_TOLERANCE

    top, *levels = box_tree(tracts)
    boxes = [F.struct(F.struct(*(F.lit(v).alias(k) for k, v in r["node"].asDict().items())).alias("node"), *(F.lit(r[c]).alias(c) for c in ("x0", "x1", "y0", "y1"))) for r in top.collect()]
    if not boxes:
        return places.select(px.alias(x), py.alias(y), F.lit(None).cast("string").alias("GEOID10"), F.lit(None).cast("double").alias("distance"))
    finite = places.filter((F.abs(px) < float("inf")) & (F.abs(py) < float("inf"))).withColumn("boxes", F.array(*boxes))
    limit = F.array_min(F.transform("boxes", farthest_corner))
    left = finite.withColumn("limit", limit).select("_x", "_y", F.explode(F.filter("boxes", lambda b: within(nearest_side(b), F.col("limit")))).alias("b")).select("_x", "_y", F.col("b.node").alias("parent"))
    for level in levels:
        box = F.struct("x0", "x1", "y0", "y1")
        ranged = left.join(level, "parent").select("_x", "_y", "node", nearest_side(box).alias("from"), F.min(farthest_corner(box)).over(one_point).alias("to"))
        left = ranged.filter(within(F.col("from"), F.col("to"))).select("_x", "_y", F.col("node").alias("parent"))
    edges = tract_edges(tracts.select("FID", "geometry")).groupBy("FID").agg(F.collect_list(F.struct("ax", "ay", "bx", "by")).alias("edges"))
    shapes = edges.join(tracts.select("FID", "GEOID10"), "FID")
    distance = F.array_min(F.transform("edges", lambda e: edge_distance(px, py, e)))
    measured = left.select("_x", "_y", F.col("parent.a").alias("FID")).join(shapes, "FID").select("_x", "_y", "GEOID10", distance.alias("d"))
    near = measured.withColumn("distance", F.min("d").over(one_point)).filter(F.col("d") <= F.col("distance") + TIE_TOLERANCE)
    best = near.groupBy("_x", "_y").agg(F.min("GEOID10").alias("GEOID10"), F.min("distance").alias("distance"))
    return places.join(best, ["_x", "_y"], "left").select(px.alias(x), py.alias(y), "GEOID10", "distance")


def nearest_tract_for_unlocated(reports: DataFrame, tracts: DataFrame, index: TractIndex) -> DataFrame:
    """For each location in no tract (except 0/0), the nearest tract and its distance in degrees."""
    places = unlocated_reports(reports, index).filter(~((F.col("Lat") == 0) & (F.col("Long") == 0)))
    near = nearest_tracts(places, tracts)
    return near.select("Lat", "Long", "GEOID10", "distance")


def tract_vertices(tracts: DataFrame) -> DataFrame:
    """Distinct (FID, x, y) vertices of every ring of every tract."""
    v = F.explode(F.flatten(F.flatten("geometry")))
    return tracts.select("FID", v.alias("v")).select("FID", F.col("v.x").alias("x"), F.col("v.y").alias("y")).distinct()


def tract_adjacency(tracts: DataFrame) -> DataFrame:
    """Pairs of tracts sharing at least one exact vertex, with the number of shared vertices."""
    verts = tract_vertices(tracts)
    a = verts.select(F.col("FID").alias("FID_a"), "x", "y")
    b = verts.select(F.col("FID").alias("FID_b"), "x", "y")
    return (
        a.join(b, ["x", "y"])
        .filter(F.col("FID_a") < F.col("FID_b"))
        .groupBy("FID_a", "FID_b")
        .agg(F.count(F.lit(1)).cast("int").alias("shared_vertices"))
    )


def hotspot_zones(incidents: DataFrame, tracts: DataFrame, factor: float = 2.0) -> DataFrame:
    """Hot tracts (n >= factor x median n over all tracts) grouped into connected zones."""
    checkpoint_root(incidents.sparkSession)
    counts = incidents.groupBy("GEOID10").agg(F.count(F.lit(1)).alias("n"))
    per_tract = tracts.select("FID", "GEOID10").join(counts, "GEOID10", "left").select(
        "FID", "GEOID10", F.coalesce("n", F.lit(0)).alias("n")
    ).checkpoint()
    median = per_tract.agg(F.median("n")).scalar()
    hot = per_tract.filter(F.col("n") >= F.lit(factor) * median).checkpoint()
    adjacency = tract_adjacency(tracts)
    hot_ids = hot.select("FID")
    links = (
        adjacency.join(hot_ids.withColumnRenamed("FID", "FID_a"), "FID_a")
        .join(hot_ids.withColumnRenamed("FID", "FID_b"), "FID_b")
        .select("FID_a", "FID_b")
    )
    comps = connected_components(hot_ids, links, vertex="FID", src="FID_a", dst="FID_b")
    zoned = hot.join(comps, "FID")
    w = Window.partitionBy("component")
    return zoned.select(
        "FID",
        "GEOID10",
        "n",
        F.col("component").alias("zone"),
        F.count(F.lit(1)).over(w).cast("int").alias("zone_tracts"),
        F.sum("n").over(w).alias("zone_n"),
    )
