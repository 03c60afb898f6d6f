"""Connected components of an edge list by alternating star contraction.

Each round points every node at the smallest node it knows of: the large
star re-links a node's larger neighbours to its smallest neighbour, the
small star does the same with its smaller ones. Chains halve with every
round, so the number of rounds grows with the logarithm of the longest path,
and the loop ends when a round changes nothing; there is no limit on rounds.

A hub (a node with a large share of all edges) is safe: its smallest
neighbour is found by a grouped `min`, which combines before the shuffle,
and is handed back to the hub's edges by a broadcast of the few nodes that
hold more than one edge in `HUB_SHARE`. At most 2 x `HUB_SHARE` nodes can.
Every round is stored in the shared checkpoint folder, which cuts the lineage
and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.session import materialize

#: A node is a hub when it holds more than one in so many edges.
HUB_SHARE = 1000


def _with_smallest(pairs: DataFrame, n_pairs: int) -> DataFrame:
    """`pairs(u, v)` with `m`, the smallest of u and all its v."""
    smallest = (pairs.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("_n"))
                .select("u", F.least("u", "m").alias("m"), "_n"))
    if n_pairs <= HUB_SHARE ** 2:  # no node can have more edges than a task can hold
        return pairs.join(smallest.drop("_n"), "u")
    is_hub = F.col("_n") > n_pairs // HUB_SHARE
    hubs = F.broadcast(smallest.where(is_hub).drop("_n"))
    return (pairs.join(hubs, "u")
            .unionByName(pairs.join(hubs, "u", "left_anti")
                         .join(smallest.where(~is_hub).drop("_n"), "u")))


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Stored `edges(u, v)`, with their number and an order-free digest."""
    edges = materialize(edges)
    h = F.xxhash64("u", "v")
    return edges, tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(h),
                                  F.sum(F.shiftrightunsigned(h, 24))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """`(node, component)` for every node of `edges(src, dst)`, where the
    component is the smallest node that a path of edges reaches.

    Edges are undirected; repeated edges and self-links are allowed (a node
    with only a self-link is its own component); edges with a NULL end are
    ignored. An empty edge list gives an empty result.
    """
    links = materialize(edges.select(F.greatest("src", "dst").alias("u"),
                                     F.least("src", "dst").alias("v"))
                        .where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())
    nodes_alone = links.where(F.col("u") == F.col("v")).select(F.col("u").alias("node"))
    current, state = _stored(links.where(F.col("u") != F.col("v")))
    before = None
    while state[0] and state != before:
        before = state
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_with_smallest(both, 2 * state[0]).where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        near = _with_smallest(large, state[0])
        # u and each of its smaller neighbours now point at the smallest one.
        small = near.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                              F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
                            .alias("e")).select("e.u", "e.v")
        current, state = _stored(small.where(F.col("u") != F.col("v")).distinct())
    roots = current.select(F.col("v").alias("node")).distinct()
    found = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    alone = (nodes_alone.join(found, "node", "left_anti")
             .join(roots, "node", "left_anti"))
    return found.unionByName(
        roots.unionByName(alone).select("node", F.col("node").alias("component")))
