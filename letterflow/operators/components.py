"""Connected components as iterated DataFrame joins.

Edges are rewritten until every node points at the least node of its component.  A round
has two steps: each node hands its larger neighbours to the least one it knows (large
star), then its smaller neighbours (small star).  Chains thereby fold instead of passing a
label along node by node, so the number of rounds grows with the logarithm of the longest
chain, whatever the order of its ids.  No round limit is needed: the loop ends when a
round changes nothing.

Least neighbours are found with a partial minimum before the shuffle and joined back, so a
node with a huge number of neighbours is never collected.  Edges are checkpointed to
``spark.checkpoint.dir`` every round, which keeps the plan short and lets the loop survive
lost executors; one count and one checksum per round reach the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterflow.session import checkpoint_root


log = logging.getLogger("letterflow.components")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of an edge, named by its component's least node.

    Edges have no direction and may repeat; those with a NULL end are left out, and a node
    with an edge to itself alone is its own component."""
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    given = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    work, last, n = given.where("u > v"), None, 0
    while True:
        both = work.union(work.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        work = large.join(least, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")
        ).distinct().checkpoint()
        now = tuple(work.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
        n += 1
        log.info("round %d: %d edges", n, now[0])
        if now == last:
            break
        last = now
    nodes = given.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return nodes.join(work.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(left, label)`` for every left node with at least one edge, labelled with the least
    left node of its component.

    ``edges`` must hold distinct ``(left, right)`` pairs without NULLs.  They are never
    expanded into pairs of left nodes: a right node ties its neighbours to the least one."""
    hubs = edges.groupBy(right).agg(F.min(left).alias("hub"))
    return connected_components(edges.join(hubs, right), left, "hub").select(
        F.col("node").alias(left), F.col("component").alias("label"))
