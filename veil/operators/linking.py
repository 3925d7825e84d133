"""Record linkage: connected components over shared identifier values or over given links.

Records that share a value are linked to the smallest of them, so a value shared by many records costs one link each,
never all pairs. Components then come from alternating star contractions: every node's neighbours move to its smallest
neighbour, first the larger ones, then the smaller ones. The number of rounds grows with the logarithm of the longest
chain, and the loop ends only when no link changes. The tables of each round are written with ``checkpoint()`` to the
cluster's checkpoint directory. So both sides of every join come straight from a shuffle, and adaptive execution can split a
node that has very many links over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.session import ensure_checkpoint_dir


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of the undirected ``links``: the smallest node it is connected to.

    Links that are null on either side are left out. A node linked only to itself does not appear.
    """
    ensure_checkpoint_dir(links.sparkSession)
    # Each link points from the larger to the smaller node.
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"), F.col(a).isNotNull().alias("_a"),
                         F.col(b).isNotNull().alias("_b"))
    links = links.where("_a AND _b AND node != to").select("node", "to").distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("to", "node"))
        smallest = both.groupBy("node").agg(F.least("node", F.min("to")).alias("low")).checkpoint()
        larger = both.join(smallest, "node").where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        larger = larger.where("node != to").distinct().checkpoint()
        lowest = larger.groupBy("node").agg(F.min("to").alias("low")).checkpoint()
        smaller = larger.join(lowest, "node").where("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        links = smaller.union(lowest.select("node", "low")).distinct().checkpoint()
        # Equal sums of 64-bit hashes over equally many links: the links are the same as before.
        found = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return links.select("node", F.col("to").alias("component")).union(
        links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())


def connected_components(edges: DataFrame, node: str = "node", value: str = "value") -> DataFrame:
    """``(node, cluster_id)``: the smallest node id reachable through shared values (itself when alone).

    ``edges`` holds ``(node, value)`` pairs; nodes with no value should be added by the caller.
    """
    pairs = edges.select(F.col(node).alias("node"), F.col(value).alias("value"))
    first = pairs.groupBy("value").agg(F.min("node").alias("first"))
    linked = link_components(pairs.join(first, "value"), "node", "first")
    return pairs.select("node").distinct().join(linked, "node", "left").select(
        "node", F.coalesce("component", "node").alias("cluster_id"))
