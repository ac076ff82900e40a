"""Connected components of an undirected graph held in two DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.session import stored


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "id", src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    Each round, every vertex takes the smallest label among itself and its
    neighbours, then the label of the vertex that label names (pointer
    jumping), so the number of rounds grows with the logarithm of the longest
    path. The loop ends when no label changes. Labels are written to the shared
    folder each round, which keeps the plan from growing and survives lost
    executors.
    """
    both = stored(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).unionByName(
        edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))
    ).distinct(), "graph-edges")
    labels = stored(vertices.select(F.col(vertex).alias("v"), F.col(vertex).alias("label")).distinct(), "graph-labels")
    changed = 1
    while changed:
        offered = both.join(labels, both["a"] == labels["v"]).select(F.col("b").alias("v"), "label", F.lit(None).cast("boolean").alias("own"))
        own = labels.select("v", "label", F.lit(True).alias("own"))
        nearest = own.unionByName(offered).groupBy("v").agg(
            F.min("label").alias("label"), F.max(F.when(F.col("own"), F.col("label"))).alias("old"))
        target = labels.select(F.col("v").alias("at"), F.col("label").alias("next"))
        updated = stored(nearest.join(target, nearest["label"] == target["at"], "left").select(
            "v", "old", F.least("label", "next").alias("label")), "graph-labels")
        changed = updated.filter(F.col("label") < F.col("old")).count()
        labels = updated.select("v", "label")
    return labels.select(F.col("v").alias(vertex), F.col("label").alias("component"))
