"""Connected components of a link table, as rounds of distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.sources.storage import materialized


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each (node, other) pair with ``low``, the smallest of node and all its others."""
    low = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return pairs.join(low, "node")


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node has one link, to a node without a smaller neighbour."""
    if edges.groupBy("node").count().where("count > 1").limit(1).count():
        return False
    return edges.join(edges.select(F.col("node").alias("other")), "other",
                      "left_semi").limit(1).count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two long columns ``a`` and ``b``; the result has ``node`` and
    ``component``, one row per node that has a link to another node (self links
    and repeated links change nothing; no links give no rows).

    Each round points every node's larger neighbours, then its smaller ones, at
    the smallest neighbour, until every link ends at its component's smallest
    node; that takes a number of rounds logarithmic in the longest chain.  No
    node's neighbours are gathered in one place: the minimum is aggregated and
    joined back, and Spark can split a join on a node with very many links.
    """
    edges = materialized(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        .where("node <> other").distinct(), "components")
    while not _is_settled(edges):
        both = edges.unionByName(edges.select(F.col("other").alias("node"),
                                              F.col("node").alias("other")))
        larger = (_to_smallest(both).where("other > node")
                  .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        smaller = _to_smallest(larger)
        edges = materialized(
            smaller.select("node", F.col("low").alias("other"))
            .unionByName(smaller.select(F.col("other").alias("node"), F.col("low").alias("other")))
            .where("node <> other").distinct(), "components")
    return (edges.select("node", F.col("other").alias("component"))
            .unionByName(edges.select(F.col("other").alias("node"),
                                      F.col("other").alias("component")).distinct()))
