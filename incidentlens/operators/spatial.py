"""Point-in-polygon join of report points to census tracts on grids of cells.

Spark has no spatial predicate, so the join is written as an equi-join on a
grid cell followed by an exact test (a partition-based spatial join in the
style of Patel and DeWitt, 1996, with an even-odd crossing test).

The index is built once from the tract layer, which does not grow with the
feed. Every tract is cut into cells (see ``tract_cells``): those wholly inside
it need no test, the others carry the few edges that touch them. Cells have
sides of ``2 ** -level`` degrees, so ``floor(x * 2 ** level)`` is exact. A layer
of similar tracts has one level; where tiny and huge tracts meet there are
more, and a point looks up one cell of each.

Each report point finds its candidate (cell, tract) rows by hash join on the
cell key; only points in boundary cells run the exact test. The index is
broadcast when its size is proven small and shuffled by cell key otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.operators.tract_cells import MOST_EDGES, tract_cells
from incidentlens.session import ship_package

# Byte budget for shipping the index to every executor. A city's tract layer
# needs a few megabytes; past this bound (a national layer, say) the join
# shuffles both sides on the cell key instead.
INDEX_BROADCAST_BYTES = 64 * 1024 * 1024

EDGE = pa.struct([(name, pa.float64()) for name in ("ax", "ay", "bx", "by")])
REGION = pa.struct([("edges", pa.list_(EDGE)), ("heights", pa.list_(pa.float64())), ("inside", pa.bool_())])
CELLS = """FID long, level int, cx long, cy long,
    polygons array<struct<edges: array<struct<ax: double, ay: double, bx: double, by: double>>, heights: array<double>, inside: boolean>>"""


def closed_rings(tracts: DataFrame) -> DataFrame:
    """One row per ring of each tract, closed if its last vertex differs from the first."""
    parts = tracts.select("FID", F.posexplode("geometry").alias("part", "rings"))
    rings = parts.select("FID", "part", F.posexplode("rings").alias("ring_no", "ring"))
    return rings.select(
        "FID",
        "part",
        "ring_no",
        F.when(
            (F.size("ring") > 0) & (F.element_at("ring", 1) != F.element_at("ring", -1)),
            F.concat("ring", F.array(F.element_at("ring", 1))),
        )
        .otherwise(F.col("ring"))
        .alias("ring"),
    )


def tract_edges(tracts: DataFrame) -> DataFrame:
    """One row per straight edge of every ring: FID, part, ring_no, ax, ay, bx, by."""
    rings = closed_rings(tracts).filter(F.size("ring") >= 2)
    pairs = F.arrays_zip(
        F.slice("ring", 1, F.size("ring") - 1).alias("a"),
        F.slice("ring", 2, F.size("ring") - 1).alias("b"),
    )
    edges = rings.select("FID", "part", "ring_no", F.explode(pairs).alias("e"))
    return edges.select(
        "FID",
        "part",
        "ring_no",
        F.col("e.a.x").alias("ax"),
        F.col("e.a.y").alias("ay"),
        F.col("e.b.x").alias("bx"),
        F.col("e.b.y").alias("by"),
    )


def cross(e: Column, x: Column, y: Column) -> Column:
    """Twice the signed area of the triangle (a, b, p): zero when p is on the line ab."""
    return (e["bx"] - e["ax"]) * (y - e["ay"]) - (e["by"] - e["ay"]) * (x - e["ax"])


def on_edge(e: Column, x: Column, y: Column) -> Column:
    """True when (x, y) lies on the closed segment of edge ``e``."""
    return (
        (cross(e, x, y) == 0)
        & x.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]))
        & y.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"]))
    )


def crosses_right(e: Column, x: Column, y: Column) -> Column:
    """True when a ray from (x, y) towards +x crosses edge ``e`` (half-open in y)."""
    return ((e["ay"] > y) != (e["by"] > y)) & ((cross(e, x, y) > 0) == (e["by"] > e["ay"]))


def in_region(region: Column, x: Column, y: Column) -> Column:
    """Even-odd membership of a point in a polygon, boundary included, by what its cell keeps of that polygon."""
    touches = F.exists(region["edges"], lambda e: on_edge(e, x, y))
    crossed = F.aggregate(region["edges"], region["inside"], lambda odd, e: odd != crosses_right(e, x, y))
    return touches | F.aggregate(region["heights"], crossed, lambda odd, height: odd != (height > y))


def explode_cells(df: DataFrame, *keep: str) -> DataFrame:
    """One row per grid cell of the inclusive cell ranges x0..x1 by y0..y1 of each row."""
    xs = df.select(*keep, F.explode(F.sequence("x0", "x1")).alias("cx"), "y0", "y1")
    return xs.select(*keep, "cx", F.explode(F.sequence("y0", "y1")).alias("cy"))


def cut_tracts(tracts: DataFrame, level: int | None = None, most_edges: int = MOST_EDGES) -> DataFrame:
    """The cells of every tract: FID, level, cx, cy and polygons, which are null where the tract covers the cell."""
    ship_package(tracts.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fid, polygons in zip(batch.column("FID").to_pylist(), batch.column("polygons"), strict=True):
                edges = [np.stack([column.to_numpy() for column in p.values.flatten()], axis=1) for p in polygons.values]
                found = list(tract_cells(edges, level, most_edges))
                held = [regions and [{"edges": [tuple(e) for e in r.edges.tolist()], "heights": r.heights.tolist(), "inside": r.inside}
                                     for r in regions] for *_, regions in found]
                place = [pa.array([cell[i] for cell in found], kind) for i, kind in enumerate((pa.int32(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([pa.array([fid] * len(found), pa.int64()), *place, pa.array(held, pa.list_(REGION))],
                                                 names=["FID", "level", "cx", "cy", "polygons"])

    finite = F.abs("ax") + F.abs("ay") + F.abs("bx") + F.abs("by") < float("inf")
    polygons = tract_edges(tracts).filter(finite).groupBy("FID", "part").agg(F.collect_list(F.struct("ax", "ay", "bx", "by")).alias("edges"))
    return polygons.groupBy("FID").agg(F.collect_list("edges").alias("polygons")).mapInArrow(cut, CELLS)


@dataclass
class TractIndex:
    """Grid index of a tract layer; see the module docstring."""

    cells: DataFrame
    levels: list[int]
    rows: int
    edge_count: int

    @property
    def approx_bytes(self) -> int:
        return self.rows * 96 + self.edge_count * 48

    @classmethod
    def build(cls, tracts: DataFrame, scale: float | None = None, most_edges: int = MOST_EDGES) -> "TractIndex":
        """Build and materialise the index of ``tracts`` (FID, GEOID10, Name, geometry).

        Every tract starts with cells that suit its size, or with ``scale``
        cells per degree, a power of two.
        """
        attrs = tracts.select("FID", "GEOID10", "Name")
        cells = cut_tracts(tracts, None if scale is None else round(math.log2(scale)), most_edges)
        cells = cells.join(attrs, "FID").persist()
        edges = F.aggregate("polygons", F.lit(0), lambda n, p: n + F.size(p["edges"]) + F.size(p["heights"]))
        levels = cells.groupBy("level").agg(F.count("*").alias("rows"), F.sum(edges).alias("edges")).collect()
        return cls(cells, sorted(r["level"] for r in levels), sum(r["rows"] for r in levels), sum(r["edges"] or 0 for r in levels))

    def candidates(self, points: DataFrame, x: str, y: str, how: str = "inner") -> DataFrame:
        """Points joined to the index rows of their cells (before the exact test)."""
        levels = self.levels or [0]
        keyed = points.withColumn("__level", F.explode(F.array(*map(F.lit, levels))) if len(levels) > 1 else F.lit(levels[0]))
        scale = F.pow(F.lit(2.0), "__level")
        keyed = keyed.withColumns({"__cx": F.floor(F.col(x) * scale), "__cy": F.floor(F.col(y) * scale)})
        cells = self.cells.withColumnsRenamed({"level": "__level", "cx": "__cx", "cy": "__cy", "polygons": "__polygons"})
        if self.approx_bytes <= INDEX_BROADCAST_BYTES:
            cells = F.broadcast(cells)
        return keyed.join(cells, ["__level", "__cx", "__cy"], how)

    def locate(self, points: DataFrame, x: str, y: str) -> DataFrame:
        """Inner join of points to every tract containing or touching them.

        Adds FID, GEOID10 and Name. Null coordinates find no cell and drop.
        """
        joined = self.candidates(points, x, y)
        inside = F.col("__polygons").isNull() | F.exists("__polygons", lambda region: in_region(region, F.col(x), F.col(y)))
        return joined.filter(inside).drop("__level", "__cx", "__cy", "__polygons")

    def outside(self, points: DataFrame, x: str, y: str) -> DataFrame:
        """Rows of ``points``, which are distinct in ``x`` and ``y``, that no tract contains or touches."""
        inside = F.col("FID").isNotNull() & (
            F.col("__polygons").isNull() | F.exists("__polygons", lambda region: in_region(region, F.col(x), F.col(y))))
        others = [c for c in points.columns if c not in (x, y)]
        found = self.candidates(points, x, y, "left").groupBy(x, y).agg(
            F.bool_or(inside).alias("__inside"), *(F.first(c).alias(c) for c in others))
        return found.filter("not __inside").select(*points.columns)

    def release(self) -> None:
        self.cells.unpersist()
