"""Connected components of a link table, by repeated joins on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger.session import staged


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links ``a, b``, every linked node and the smallest node it can reach: ``node, root``.

    Each round hangs every node's larger neighbours, then its smaller ones,
    under the smallest node among them; it ends when nothing moves. The number of
    rounds grows with the logarithm of the longest chain. Links between a node
    and itself are ignored.
    """
    edges = staged(_ordered(links.select("a", "b")), "links")
    seen = _signature(edges)
    while True:
        larger = _stars(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), larger=True)
        moved = staged(_ordered(_stars(larger, larger=False)), "links")
        before, seen = seen, _signature(moved)
        if seen == before:
            nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return nodes.unionByName(nodes.select(F.col("root").alias("node"), "root").distinct())
        edges = moved


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links, the larger node first."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _signature(links: DataFrame) -> tuple:
    """Tells two sets of distinct links apart."""
    code = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(code), F.bit_xor(F.xxhash64(code))).first())


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Links from each ``a``'s neighbours ``b``, the larger or the smaller ones, to the smallest of a and its neighbours."""
    # Stored first, so that the join can split the neighbours of a node that very many have.
    smallest = staged(links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least")), "smallest-neighbours")
    joined = links.join(smallest, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    hung = joined.where("b < a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hung.unionByName(smallest.select("a", F.col("least").alias("b")))
