"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.storage import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest node among them and itself.

    ``larger``: do so for neighbours above the node, else for those below it and the node itself.
    """
    below = edges.select(F.col("high").alias("node"), F.col("low").alias("near"))
    if larger:
        below = below.unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("near")))
    centre = stored(below.groupBy("node").agg(F.least("node", F.min("near")).alias("centre")), "star-centres")
    moved = below.filter("near > node") if larger else below
    hung = moved.join(centre, "node").select(F.col("centre").alias("low"), F.col("near").alias("high"))
    if not larger:
        hung = hung.unionByName(centre.select(F.col("centre").alias("low"), F.col("node").alias("high")))
    return stored(hung.filter("low < high").distinct(), "stars")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges``.

    ``edges`` has columns ``low`` and ``high`` with low < high.  Stars around each node's smallest
    neighbour are formed in turns until nothing changes; the number of turns grows with the
    logarithm of the number of nodes.
    """
    state = lambda e: e.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first()
    edges = stored(edges.distinct(), "links")
    before = state(edges)
    while True:
        edges = _star(_star(edges, larger=True), larger=False)
        now = state(edges)
        if now == before:
            roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
        before = now
