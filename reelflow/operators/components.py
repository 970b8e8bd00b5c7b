"""Connected components of a large undirected graph, as DataFrame rounds.

Alternating "large-star" and "small-star" rounds (Kiveris et al., SoCC 2014,
"Connected Components in MapReduce and Beyond") turn any graph into one star
per component, centred on the component's smallest node id, in O(log^2 n)
rounds whatever the graph's diameter.  Each round is one grouping and one
join.  The edge set is checkpointed to the shared checkpoint folder after
every round, so lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelflow.storage import ensure_checkpoint_dir


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Link every strictly larger neighbour of u to min(u, neighbours(u))."""
    m = e.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    return e.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    smaller = e.filter(F.col("v") < F.col("u"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m"))
    moved = smaller.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).filter(F.col("u") != F.col("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node that has an edge to its component's smallest node.

    ``edges`` has columns ``u`` and ``v`` of one orderable type.  Returns
    (node, component); nodes without edges are not listed (they are their
    own component).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = _symmetric(edges.select("u", "v").filter(F.col("u") != F.col("v")))
    while True:
        e = _symmetric(_large_star(e))
        e = _symmetric(_small_star(e)).checkpoint(eager=True)
        # Converged when the graph is a set of stars: every node has at most
        # one smaller neighbour, and that neighbour has none.
        pointers = e.filter(F.col("v") < F.col("u"))
        targets = pointers.select(F.col("v").alias("t")).distinct()
        chained = pointers.join(targets, pointers["u"] == targets["t"], "left_semi").select("u")
        forked = pointers.groupBy("u").count().filter(F.col("count") > 1).select("u")
        if chained.unionByName(forked).isEmpty():
            break
    stars = e.filter(F.col("v") < F.col("u")).select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = stars.select(F.col("component").alias("node"), F.col("component")).distinct()
    return stars.unionByName(roots).distinct()
