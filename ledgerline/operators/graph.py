"""Connected components of an undirected graph, as iterated DataFrame joins.

The alternating large-star / small-star method of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014): each round rewires every node towards the smallest label in its neighbourhood, and
after O(log^2 n) rounds every component is a star around its smallest node.  Each round is two
aggregations and two joins; a hub node's neighbourhood is reduced by partial aggregation and its join is
split by adaptive execution, and every round is checkpointed to the shared folder so that lineage stays
short and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import shared_dir

#: Rounds after which the method is considered broken; it converges far earlier on any real graph.
MAX_ROUNDS = 200


def _canonical(pairs: DataFrame) -> DataFrame:
    """Undirected edges as distinct (hi, lo) with hi > lo; self-loops dropped."""
    return (pairs.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
            .where(F.col("hi") != F.col("lo")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = (edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
            .unionByName(edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = both.where(F.col("v") > F.col("u")).join(smallest, "u")
    return _canonical(linked.select(F.col("v").alias("src"), F.col("m").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    linked = edges.join(smallest, "hi")
    rewired = (linked.select(F.col("lo").alias("src"), F.col("m").alias("dst"))
               .unionByName(smallest.select(F.col("hi").alias("src"), F.col("m").alias("dst"))))
    return _canonical(rewired)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` of the same type.  Returns ``node``
    and ``component``; a node without edges is its own component.
    """
    shared_dir(nodes.sparkSession)  # makes sure checkpoints have a home
    current = _canonical(edges).checkpoint()
    size = current.count()
    for _ in range(MAX_ROUNDS):
        nxt = _small_star(_large_star(current)).checkpoint()
        nxt_size = nxt.count()
        # Both are sets of distinct edges: equal sizes and one inclusion mean equal sets.
        if nxt_size == size and nxt.subtract(current).isEmpty():
            break
        current, size = nxt, nxt_size
    else:
        raise RuntimeError(f"connected components did not converge in {MAX_ROUNDS} rounds")
    star = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return (nodes.select("node").distinct().join(star, "node", "left")
            .select("node", F.coalesce(F.col("component"), F.col("node")).alias("component")))
