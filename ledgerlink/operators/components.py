"""Connected groups: of any linked things, and of invoices linked by many-to-many matches.

``connected_components`` works in rounds of star joins. Every node is moved to
the smallest node it can see: first its larger neighbours, then its smaller
ones. The graph becomes a set of stars within a number of rounds that grows
with the logarithm of its size. No node's neighbours are ever gathered in one
place.

The match graph is bipartite: ledger numbers on one side, portal numbers on
the other, an edge per matched pair. ``connected_groups`` names its groups and
counts their nodes and edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.session import checkpointed


def connected_groups(edges: DataFrame, ledger: str = "ledger_invoice_number", portal: str = "gst_invoice_number") -> DataFrame:
    """One row per node with an edge: side, invoice_number, group_key, group_nodes, group_edges.

    ``group_key`` is the least portal number of the node's group.
    """
    # Portal nodes sort before ledger nodes, so each group's smallest node is its least portal number.
    ends = [F.struct(F.lit(side).alias("in_ledger"), F.col(c).alias("number")).alias(n) for n, side, c in (("a", True, ledger), ("b", False, portal))]
    links = checkpointed(edges.select(*ends).distinct())
    moved = connected_components(links)
    nodes = checkpointed(moved.unionByName(moved.select(F.col("head").alias("node"), "head").distinct()))
    node_counts = nodes.groupBy("head").agg(F.count(F.lit(1)).alias("group_nodes"))
    edge_counts = links.groupBy(F.col("b").alias("node")).agg(F.count(F.lit(1)).alias("n")).join(nodes, "node").groupBy("head").agg(F.sum("n").alias("group_edges"))
    return nodes.join(node_counts.join(edge_counts, "head"), "head").select(
        F.when(F.col("node.in_ledger"), "ledger").otherwise("portal").alias("side"),
        F.col("node.number").alias("invoice_number"),
        F.col("head.number").alias("group_key"),
        "group_nodes",
        "group_edges",
    )


def _state(edges: DataFrame) -> tuple[int, int]:
    mixed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.coalesce(F.sum(mixed), F.lit(0))).head())


def connected_components(links: DataFrame) -> DataFrame:
    """node and head, the smallest node of its component, for the ends of ``links`` (a, b).

    Heads have no row of their own, nor have nodes linked only to themselves.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = checkpointed(both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = checkpointed(moved.union(smallest).distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("head"))
