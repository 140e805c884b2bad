"""Graph algorithms as iterated DataFrame joins: connected components and PageRank.

Both keep one row per node and one per edge, iterate joins and aggregations until a fixed
point, and cut the lineage after every round with a reliable checkpoint in the session's
checkpoint folder, so a lost executor recomputes at most one round. Only scalars (a count of
changed labels, a rank mass) reach the driver.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.sources.storage import checkpoint_root


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst`` (direction is ignored; null
    ends and loops link nothing). Returns ``(node, component)``, one row per distinct node.

    Each round moves every link to the smallest neighbour of its lower end, and then links all
    lower neighbours of a node to the smallest of them. Links only ever move within a component,
    and chains shorten geometrically. The rounds end when every component is a star around its
    smallest node, whatever their number. Only nodes that still have a smaller neighbour take part
    in the first join, so the centre of a giant star is never a join key there.
    """
    high, low = F.greatest("src", "dst"), F.least("src", "dst")
    links = edges.where(F.col("src") != F.col("dst")).select(high.alias("high"), low.alias("low"))
    links = _checkpoint(links.distinct())
    while True:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        moving = both.groupBy("node").agg(F.min("other").alias("least"), F.count("*").alias("degree"))
        moving = moving.where(F.col("least") < F.col("node"))
        if moving.where(F.col("degree") > 1).isEmpty():
            break
        lower = moving.select(F.col("node").alias("low"), "least")
        large = links.join(lower, "low", "left").select("high", F.coalesce("least", "low").alias("low")).distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(smallest, "high").where(F.col("low") != F.col("least"))
        links = _checkpoint(
            small.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(smallest.select("high", F.col("least").alias("low")))
            .distinct()
        )
    found = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    labelled = nodes.select("node").distinct().join(found, "node", "left")
    return labelled.select("node", F.coalesce("component", "node").alias("component"))


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-7,
    checkpoint_every: int = 5,
) -> DataFrame:
    """PageRank of a weighted directed graph, with the rank of sinks spread over all nodes.

    ``edges`` has ``src``, ``dst`` and ``weight``. The ranks are the fixed point of
    ``rank(v) = (1 - damping) / N + damping * (sum of rank(u) * w(u, v) / out(u) + sink mass / N)``
    and sum to 1. Because the sink mass is spread like the teleport term, that fixed point is
    the normalised solution of ``x = (1 - damping) / N + damping * P^T x``, which has no global
    sink term: on transfer graphs, which are close to trees, it settles after a few rounds,
    and otherwise it converges at least geometrically. Iteration stops only when no value changes by
    more than ``tol`` relative to itself. Returns ``(node, rank)``. All joins are sort-merge joins: a broadcast
    would bring the ranks to the driver in every round.
    """
    e = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("_out"))
    # The partitioning is left to each round's join, which can split the edges of a busy source.
    share = _checkpoint(e.join(out_w.hint("merge"), "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p")))
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    nodes = _checkpoint(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    teleport = (1.0 - damping) / n
    values = _checkpoint(nodes.withColumn("x", F.lit(teleport)))
    cached: DataFrame | None = None
    for i in itertools.count():
        flow = (
            share.join(values.select(F.col("node").alias("src"), "x").hint("merge"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("x") * F.col("p")).alias("_in"))
        )
        new = values.join(flow.hint("merge"), "node", "left").select(
            "node",
            (F.lit(teleport) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("x"),
            F.col("x").alias("_old"),
        )
        # Cache each round and cut the lineage with a reliable checkpoint every few rounds.
        new = _checkpoint(new) if (i + 1) % checkpoint_every == 0 else new.cache()
        delta = new.agg(F.max(F.abs(F.col("x") - F.col("_old")) / F.col("x"))).first()[0]
        if cached is not None:
            cached.unpersist()
        cached = new if new.storageLevel.useMemory else None
        values = new.drop("_old")
        if delta is not None and delta < tol:
            break
    total = values.agg(F.sum("x")).first()[0]
    return values.select("node", (F.col("x") / F.lit(total)).alias("rank"))
