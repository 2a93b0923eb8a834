"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from supplyline.session import Workspace


def components(edges: DataFrame, work: Workspace, name: str = "components") -> DataFrame:
    """Per node that has an edge (columns a, b): ``node`` and ``root``, the smallest node it can reach.

    Each pass points a node's larger neighbours, then its smaller ones, at the
    smallest node it knows of; this ends after few passes even for long chains.
    Every pass is written, so a lost executor costs one pass at most. Nodes
    without edges are not returned.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before, step = work.write(edges, f"{name}_0"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before, step = state, step + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = work.write(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(),
                           f"{name}_{step}_large")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")).where("a <> b").union(least)
        edges = work.write(small.distinct(), f"{name}_{step}")
