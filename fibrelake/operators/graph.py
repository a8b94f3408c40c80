"""Connected components of large graphs.

Each round lets every node point its larger neighbours at the smallest node it
knows, then lets every node pass that smallest node on to its other
neighbours. Edges only move towards smaller nodes and never outnumber the
input, and a chain of n nodes settles in about log n rounds. Every round is
checkpointed to the session's shared folder, so the lineage stays short and a
lost executor repeats at most one round.

Links of the form "nodes that share a value are connected" (same company root,
same corporate group) are stated as memberships ``(node, hub)``: a hub with n
members costs n rows, not n squared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrelake.sources.storage import checkpoint_root


def edge_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``.

    ``component`` is the smallest node of the component. Edges with a null end
    are passed over; a node linked only to itself is its own component.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    alone = ends.where(F.col("a") == F.col("b")).select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = (
        ends.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        pointed = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = pointed.groupBy("a").agg(F.min("b").alias("least"))
        passed_on = pointed.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = passed_on.unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint()
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    settled = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    linked = settled.unionByName(roots)
    return linked.unionByName(alone.distinct().join(linked, "node", "left_anti"))


def connected_components(memberships: DataFrame) -> DataFrame:
    """``(node, component, component_size)``: the smallest node of each node's component.

    ``memberships`` has columns ``node`` and ``hub``; nodes that share a hub
    are connected. A node with no hub is its own component only if listed with
    a hub of its own.
    """
    hubs = memberships.groupBy("hub").agg(F.min("node").alias("b"))
    edges = memberships.join(hubs, "hub").select(F.col("node").alias("a"), "b")
    labels = edge_components(edges)
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")
