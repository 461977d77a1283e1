"""Connected components of large graphs by alternating star joins.

Every round points each node's larger neighbours at its smallest neighbour, then does the same for
its smaller ones (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Paths halve,
so the rounds grow with the logarithm of the longest chain. A node's smallest neighbour is a grouped
minimum, which combines partially before the shuffle, and the join that follows can split a hub. Each
round's links are written out, which bounds the lineage, and the round before is removed. Rounds
stop when the links no longer change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.session import Scratch


def _point_at_smallest(links: DataFrame) -> DataFrame:
    """Links ``(a, b)`` joined by ``m``, the smallest of ``a`` and its neighbours."""
    return links.join(links.groupBy("a").agg(F.min(F.least("a", "b")).alias("m")), "a")


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Component label (the smallest node id in the component) of every node on an edge.

    Node ids may be of any orderable type; edges with a null end are passed over. Returns
    ``(node, component)``.
    """
    given = (edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
             .where(F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct())
    given = Scratch(given, "edges").table
    links, seen = Scratch(given.where("a != b"), "links"), None
    while (now := _checksum(links.table)) != seen:
        seen = now
        both = links.table.unionByName(links.table.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _point_at_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _point_at_smallest(large)
        links = links.replace(small.select("a", F.col("m").alias("b"))
                              .unionByName(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                              .distinct())
    members = links.table.select(F.col("a").alias("node"), F.col("b").alias("component"))
    nodes = given.select(F.col("a").alias("node")).unionByName(given.select(F.col("b").alias("node"))).distinct()
    return nodes.join(members, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
