"""Outlines of areas made of several tracts: the union of their polygons.

Every ring is turned so that its area lies on the left of its edges. An edge
between two tracts of one area then occurs once in each direction, and the
two cancel. What is left is the outline; its edges are joined end to end.
Where one tract's edge is divided by a vertex that only its neighbour has, it
is divided there first, so that the parts match.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.operators.spatial import closed_rings, explode_cells
from incidentlens.session import ship_package
from incidentlens.sources.tables import GEOMETRY

TOLERANCE = 1e-9  # degrees, about 0.1 mm: how far a dividing vertex may lie off its edge
CELLS = 512.0  # per degree, for finding vertices near an edge

Point = tuple[float, float]


def signed_area(ring: F.Column) -> F.Column:
    """Area of a closed ring, positive if it runs anticlockwise; taken from its first vertex to keep digits."""
    first = F.element_at(ring, 1)
    pairs = F.zip_with(F.slice(ring, F.lit(1), F.size(ring) - 1), F.slice(ring, F.lit(2), F.size(ring) - 1), lambda a, b: (
        (a["x"] - first["x"]) * (b["y"] - first["y"]) - (b["x"] - first["x"]) * (a["y"] - first["y"])))
    return F.aggregate(pairs, F.lit(0.0), lambda total, v: total + v) / 2


def directed_edges(tracts: DataFrame, area: str) -> DataFrame:
    """Edges ax, ay, bx, by of all tracts of each ``area``, with the tract's inside on the left."""
    rings = closed_rings(tracts).filter(F.size("ring") >= 4).join(tracts.select("FID", area), "FID")
    inward = (signed_area(F.col("ring")) > 0) == (F.col("ring_no") == 0)
    turned = rings.select(area, F.when(inward, F.col("ring")).otherwise(F.reverse("ring")).alias("ring"))
    pairs = F.arrays_zip(F.slice("ring", F.lit(1), F.size("ring") - 1).alias("a"), F.slice("ring", F.lit(2), F.size("ring") - 1).alias("b"))
    edges = turned.select(area, F.explode(pairs).alias("e")).select(area, F.col("e.a.x").alias("ax"), F.col("e.a.y").alias("ay"), F.col("e.b.x").alias("bx"), F.col("e.b.y").alias("by"))
    return edges.filter("ax != bx OR ay != by")


def divided_edges(edges: DataFrame, area: str) -> DataFrame:
    """``edges`` cut at every vertex of the same area that lies on them."""
    ends = ["ax", "ay", "bx", "by"]
    # A vertex on the border of two cells must be found from both sides, hence the margin.
    cells = edges.withColumns({
        f"{axis}{k}": F.floor((pick(f"a{axis}", f"b{axis}") + margin) * CELLS)
        for axis in "xy" for k, pick, margin in ((0, F.least, -TOLERANCE), (1, F.greatest, TOLERANCE))})
    near = explode_cells(cells, area, *ends)
    vertices = edges.select(area, F.col("ax").alias("px"), F.col("ay").alias("py")).distinct().withColumns(
        {"cx": F.floor(F.col("px") * CELLS), "cy": F.floor(F.col("py") * CELLS)})
    long, high = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    length = F.sqrt(long * long + high * high)
    along = ((F.col("px") - F.col("ax")) * long + (F.col("py") - F.col("ay")) * high) / length
    off = F.abs((F.col("px") - F.col("ax")) * high - (F.col("py") - F.col("ay")) * long) / length
    inside = (along > TOLERANCE) & (along < length - TOLERANCE) & (off <= TOLERANCE)
    cuts = near.join(vertices, [area, "cx", "cy"]).filter(inside).groupBy(area, *ends).agg(
        F.transform(F.array_sort(F.collect_set(F.struct(along.alias("along"), F.col("px").alias("x"), F.col("py").alias("y")))), lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y"))).alias("cuts"))
    path = F.concat(F.array(F.struct(F.col("ax").alias("x"), F.col("ay").alias("y"))), "cuts", F.array(F.struct(F.col("bx").alias("x"), F.col("by").alias("y"))))
    parts = cuts.withColumn("path", path).select(area, F.explode(F.arrays_zip(
        F.slice("path", F.lit(1), F.size("path") - 1).alias("a"), F.slice("path", F.lit(2), F.size("path") - 1).alias("b"))).alias("e"))
    cut = parts.select(area, F.col("e.a.x").alias("ax"), F.col("e.a.y").alias("ay"), F.col("e.b.x").alias("bx"), F.col("e.b.y").alias("by"))
    return edges.join(cuts, [area, *ends], "left_anti").unionByName(cut)


def outline_edges(edges: DataFrame, area: str) -> DataFrame:
    """Edges that no edge of the opposite direction cancels."""
    forward = F.struct("ax", "ay") < F.struct("bx", "by")
    low, high = F.when(forward, F.struct("ax", "ay")).otherwise(F.struct(F.col("bx").alias("ax"), F.col("by").alias("ay"))), F.when(forward, F.struct("bx", "by")).otherwise(F.struct(F.col("ax").alias("bx"), F.col("ay").alias("by")))
    left = edges.select(area, low.alias("low"), high.alias("high"), F.when(forward, 1).otherwise(-1).alias("way")).groupBy(area, "low", "high").agg(F.sum("way").alias("way")).filter("way != 0")
    return left.select(area, *(F.when(F.col("way") > 0, F.col(a)).otherwise(F.col(b)).alias(name) for a, b, name in (
        ("low.ax", "high.bx", "ax"), ("low.ay", "high.by", "ay"), ("high.bx", "low.ax", "bx"), ("high.by", "low.ay", "by"))))


def join_rings(edges: list[tuple[Point, Point]]) -> list[list[Point]]:
    """Closed rings from directed edges; a ring that comes back to one of its own vertices is split there."""
    after: dict[Point, list[Point]] = defaultdict(list)
    for a, b in sorted(edges, reverse=True):
        after[a].append(b)
    rings = []
    for start in sorted(after):
        while after[start]:
            path, place = [start], {start: 0}
            while after[path[-1]]:
                point = after[path[-1]].pop()
                if point in place:
                    at = place[point]
                    rings.append([*path[at:], point])
                    for gone in path[at + 1:]:
                        del place[gone]
                    del path[at + 1:]
                else:
                    place[point] = len(path)
                    path.append(point)
    return rings


def area_of(ring: list[Point]) -> float:
    (x0, y0), total = ring[0], 0.0
    for (ax, ay), (bx, by) in zip(ring, ring[1:], strict=False):
        total += (ax - x0) * (by - y0) - (bx - x0) * (ay - y0)
    return total / 2


def holds(ring: list[Point], hole: list[Point]) -> bool:
    """Whether ``hole`` lies in ``ring``; judged by the middle of an edge, since the two may share vertices."""
    x, y = (hole[0][0] + hole[1][0]) / 2, (hole[0][1] + hole[1][1]) / 2
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:], strict=False):
        if (ay > y) != (by > y) and x < ax + (y - ay) / (by - ay) * (bx - ax):
            inside = not inside
    return inside


def polygons(rings: list[list[Point]]) -> list[list[list[Point]]]:
    """Each anticlockwise ring as a polygon, with the clockwise ones that lie in it (in the smallest such) as its holes."""
    shells = sorted((r for r in rings if area_of(r) > 0), key=area_of)
    made = [[shell] for shell in shells]
    for hole in (r for r in rings if area_of(r) < 0):
        next(p for p in made if area_of(p[0]) > -area_of(hole) and holds(p[0], hole)).append(hole)
    return made[::-1]


def area_outlines(tracts: DataFrame, area: str = "Name") -> DataFrame:
    """One row per value of ``area`` with its number of ``tracts`` and its outline as ``geometry``.

    Tracts must not overlap. All steps run on edges; only the edges of an
    outline come together in one task, which joins them to rings.
    """
    ship_package(tracts.sparkSession)
    key = F.to_json(F.struct(F.col(area)))  # never null, so tracts without an area are one as well
    shapes = tracts.select("FID", area, key.alias("key"), "geometry")
    edges = outline_edges(divided_edges(directed_edges(shapes, "key"), "key"), "key")

    def join(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ends = zip(zip(rows["ax"], rows["ay"], strict=True), zip(rows["bx"], rows["by"], strict=True), strict=True)
        shape = [[[{"x": x, "y": y} for x, y in ring] for ring in polygon] for polygon in polygons(join_rings(list(ends)))]
        return pd.DataFrame({"key": [key[0]], "geometry": [shape]})

    outlines = edges.groupBy("key").applyInPandas(join, f"key string, geometry {GEOMETRY.simpleString()}")
    counts = shapes.groupBy("key").agg(F.first(area).alias(area), F.count("*").alias("tracts"))
    return counts.join(outlines, "key", "left").select(area, "tracts", "geometry")
