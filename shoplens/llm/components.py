"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node that is not itself the smallest of its component.

    ``links`` has two columns of the same orderable type, one row per link.  Each round
    connects every node's larger neighbours, then its smaller ones, to the smallest
    neighbour known, until each component is a star around its smallest node.  That takes
    about as many rounds as the logarithm of the longest path.  Minima are aggregated before
    they are shuffled and neighbours are never gathered in one row.  Self-links and repeated
    links change nothing.
    """
    a, b = links.columns
    edges = cut_lineage(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
    )
    state = _digest(edges)
    while state[0]:
        edges = cut_lineage(_link_smaller(_link_larger(edges)))
        before, state = state, _digest(edges)
        if state == before:
            break
    return edges


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def _link_larger(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour, or to itself."""
    both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
    return (
        edges.select(F.col("root").alias("node"), F.col("node").alias("larger"))
        .join(smallest, "node")
        .select(F.col("larger").alias("node"), F.col("low").alias("root"))
        .distinct()
    )


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("root").alias("low"))
    others = edges.join(smallest, "node").where(F.col("root") != F.col("low"))
    return smallest.select("node", F.col("low").alias("root")).union(others.select("root", "low")).distinct()
