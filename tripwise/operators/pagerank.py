"""PageRank over a weighted directed graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.operators.lookup import BROADCAST_MAX_ROWS, bounded_broadcast
from tripwise.session import ensure_checkpoint_dir


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             check_every: int = 10) -> DataFrame:
    """Stationary PageRank of ``nodes`` (column ``node``) under weighted
    ``edges`` (``src``, ``dst``, ``w``).

    rank(b) = (1 - d) / N + d * (sum_a rank(a) * w(a, b) / out(a)
                                 + sum of dangling ranks / N)
    Nodes without out-edges spread their rank evenly. Each iteration is a
    join of the ranks to the transition table and a grouped sum; every
    ``check_every`` iterations the ranks are checkpointed (cutting the
    lineage), until their L1 change is below ``tol``.
    Returns ``node, rank``; ranks sum to 1.

    The node set is meant to be small (a lookup such as the zone list): the
    ranks are broadcast and the mass of dangling nodes is summed over all
    nodes in one task each iteration. The edges may be many.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = nodes.select("node").distinct().checkpoint(eager=True)
    n = nodes.count()
    nodes_b = bounded_broadcast(nodes)
    e = (edges.join(nodes_b.select(F.col("node").alias("src")), "src", "left_semi")
         .join(nodes_b.select(F.col("node").alias("dst")), "dst", "left_semi"))
    out = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = e.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint(eager=True)
    has_out = out.select(F.col("src").alias("node"), F.lit(0.0).alias("is_dangling"))
    # One self-row per node carries its dangling flag through the same join
    # as its out-edges, so an iteration reads the previous ranks only once
    # and chained iterations keep a linear plan.
    self_rows = (nodes.join(has_out, "node", "left")
                 .select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"),
                         F.coalesce("is_dangling", F.lit(1.0)).alias("d")))
    ext = trans.select("src", "dst", "p", F.lit(0.0).alias("d")).unionByName(self_rows).checkpoint(eager=True)
    everyone = Window.partitionBy()

    small = n <= BROADCAST_MAX_ROWS

    def step(r: DataFrame) -> DataFrame:
        prev = r.select(F.col("node").alias("src"), "rank")
        j = ext.join(F.broadcast(prev) if small else prev, "src")
        g = j.groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("p") * F.col("rank")).alias("c"), F.sum(F.col("d") * F.col("rank")).alias("dm"))
        dangling_mass = F.sum("dm").over(everyone)
        return g.select("node", (F.lit((1.0 - damping) / n)
                                 + F.lit(damping) * (F.col("c") + dangling_mass / F.lit(n))).alias("rank"))

    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    while True:     # damping shrinks the change by a fixed factor, so this ends
        nxt = ranks
        for _ in range(check_every):
            nxt = step(nxt)
        nxt = nxt.checkpoint(eager=True)
        change = (nxt.join(ranks.select("node", F.col("rank").alias("prev")), "node")
                  .agg(F.sum(F.abs(F.col("rank") - F.col("prev")))).first()[0])
        ranks = nxt
        if change is None or change < tol:
            return ranks.select("node", "rank")
