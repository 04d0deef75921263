"""PageRank over a weighted directed graph held as DataFrames of nodes and edges.

Each iteration is one join of the edge list with the current ranks and one aggregate by
destination; rank mass of nodes without out-edges is spread evenly.  Lineage is cut with
``checkpoint`` after every iteration: each new rank vector reads the previous one twice (for the
flow and for the mass of nodes without out-edges), so an uncut plan would double in size with
every step; the checkpoint also means a lost executor never recomputes earlier iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.session import checkpoint_dir, freeze


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-11, max_iter: int = 300, check_every: int = 5
) -> DataFrame:
    """Stationary ranks of nodes of ``edges`` (src, dst, weight); ranks sum to 1.

    rank(z) = (1 - d)/N + d * sum over in-edges u->z of rank(u) * w(u,z)/out(u)
              + d * (total rank of nodes without out-edges)/N
    """
    checkpoint_dir(edges.sparkSession)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = freeze(nodes)
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    norm = freeze(edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p")))
    sources = freeze(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")))
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    for i in range(max_iter):
        flow = norm.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow")
        )
        # Mass of nodes without out-edges, spread over all nodes; the node table is small
        # (one row per zone), so a window over all of it is cheap.
        everyone = Window.partitionBy()
        dangling = F.sum(F.when(F.col("has_out").isNull(), F.col("rank"))).over(everyone)
        new = (
            ranks.join(sources, "node", "left")
            .join(flow, "node", "left")
            .select(
                "node",
                (
                    F.lit((1 - damping) / n)
                    + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + F.coalesce(dangling, F.lit(0.0)) / F.lit(n))
                ).alias("rank"),
            )
        )
        new = freeze(new)
        if (i + 1) % check_every == 0:
            delta = new.join(ranks.withColumnRenamed("rank", "old"), "node").agg(
                F.sum(F.abs(F.col("rank") - F.col("old")))
            ).first()[0]
            if delta is not None and delta < tol:
                return new
        ranks = new
    raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} steps; allow more steps or lower the damping")
