"""A Merkle manifest of a dataset: digests that prove that a row is unchanged and in place.

Rows form one tree per group (a source, say), and the groups' roots form a tree of their own.
Each level is one aggregation: conditional aggregates spread the children of a parent over
``FANOUT`` slot columns, at most that many rows per key, however large a group is.  The
digest of all slot columns joined is the parent's digest; all but a child's own column are its
siblings.  Going back down, only parents are joined with what lies above them, so the proofs of
rows are put together where they are used and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import broadcast_if_small, cut_lineage

FANOUT = 16
# monotonically_increasing_id counts rows in the lower bits and partitions in the upper ones.
_ROW_BITS = 33


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values: ``-`` for null, else the length in bytes, ``:`` and the value."""
    values = [c.cast("string") for c in columns]
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the row up to the root, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]), 256))


def merkle_manifest(rows: DataFrame, digest_col: str, group_col: str, order_col: str) -> DataFrame:
    """All ``rows``, each as ``row``, with ``subroot`` (of its group), ``root`` and ``proof``.

    The rows of a group stand in ascending order of ``order_col``, equal values in order of their
    digests, and groups in ascending order of ``group_col``; null comes first in both.  While a
    level has several nodes, every ``FANOUT`` neighbours become the SHA-256 of their joined digests.
    ``proof`` lists for each level the joined digests ``before`` and ``after`` the own one.

    A group of one row has that row's digest as its root.  Repeated rows are rows like any
    other.  An empty table gives no rows.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    leaves = rows.select(
        F.col(group_col).alias("tree"), F.col(order_col).alias("at"), F.col(digest_col).alias("digest"), row
    )
    placed = _place_in_trees(cut_lineage(leaves))
    levels = _fold_up(placed.select("tree", "place", "size", "digest", "row"))
    subroots = levels[-1].select("tree", "digest")

    # The groups' roots are the rows of the last tree; its own root is the root of all.
    groups = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("at"), "digest", F.struct("tree").alias("row"))
    top = _fold_up(_place_in_trees(cut_lineage(groups)))
    above = top[-1].select("tree", "place", F.col("digest").alias("root"), _no_proof().alias("proof"))
    for level in reversed(top):
        above = _step_down(level, above, ["root"])
    above = above.select("row.tree", F.lit(0).cast("long").alias("place"), "digest", "root", "proof")
    above = above.withColumnRenamed("digest", "subroot")
    for level in reversed(levels):
        above = _step_down(level, above, ["subroot", "root"])
    return above.select("row", "subroot", "root", "proof")


def _no_proof() -> Column:
    return F.array().cast("array<struct<before: string, after: string>>")


def _place_in_trees(nodes: DataFrame) -> DataFrame:
    """Add each node's ``place`` in its tree, from 0, and the tree's ``size``."""
    order = [F.asc_nulls_first("tree"), F.asc_nulls_first("at")]
    # Frozen, because range bounds are sampled anew whenever the plan runs.
    ranged = cut_lineage(
        nodes.repartitionByRange(*order)
        .sortWithinPartitions(*order, "digest")
        .withColumn("number", F.monotonically_increasing_id())
    )
    part = F.shiftright("number", _ROW_BITS)
    # One row per partition, whatever the size of the table.
    parts = ranged.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = parts.select("part", (before - F.shiftleft("part", _ROW_BITS)).alias("shift"))
    numbered = ranged.join(F.broadcast(parts), part == parts["part"]).withColumn("number", F.expr("number + shift"))
    trees = numbered.groupBy("tree").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = broadcast_if_small(cut_lineage(trees.withColumnRenamed("tree", "own")))
    return numbered.join(trees, F.col("tree").eqNullSafe(F.col("own"))).select(
        "tree", F.expr("number - first").alias("place"), "size", "digest", "row"
    )


def _fold_up(nodes: DataFrame) -> list[DataFrame]:
    """The levels of all trees, each a row per parent with its children in slot columns."""
    levels = []
    more = True
    while more:
        slot, children = F.col("place") % FANOUT, [c for c in ("digest", "row") if c in nodes.columns]
        slots = [F.max(F.when(slot == s, F.struct(*children))).alias(f"slot{s}") for s in range(FANOUT)]
        parents = nodes.groupBy("tree", F.expr(f"place div {FANOUT}").alias("place"), "size").agg(*slots)
        joined = F.sha2(F.concat_ws("", *[F.col(f"slot{s}.digest") for s in range(FANOUT)]), 256)
        digest = F.when(F.col("size") == 1, F.col("slot0.digest")).otherwise(joined)
        levels.append(cut_lineage(parents.withColumn("digest", digest)))
        size = F.expr(f"(size + {FANOUT - 1}) div {FANOUT}")
        nodes = levels[-1].select("tree", "place", size.alias("size"), "digest")
        more = not nodes.where("size > 1").isEmpty()
    return levels


def _step_down(level: DataFrame, above: DataFrame, carried: list[str]) -> DataFrame:
    """A row per child in ``level``: what its parent carries, and its proof."""

    def child(s: int) -> Column:
        others = [F.col(f"slot{o}.digest") for o in range(FANOUT)]
        own = F.struct(F.concat_ws("", *others[:s]).alias("before"), F.concat_ws("", *others[s + 1 :]).alias("after"))
        # The only node of a level is the root already.
        proof = F.when(F.col("size") == 1, F.col("proof")).otherwise(F.concat(F.array(own), F.col("proof")))
        place = F.col("place") * FANOUT + s
        return F.when(
            F.col(f"slot{s}").isNotNull(), F.struct(place.alias("place"), F.col(f"slot{s}").alias("node"), proof.alias("proof"))
        )

    parents = above.select(F.col("tree").alias("own"), F.col("place").alias("own_place"), "proof", *carried)
    same = F.col("tree").eqNullSafe(F.col("own")) & (F.col("place") == F.col("own_place"))
    children = F.explode(F.array_compact(F.array(*[child(s) for s in range(FANOUT)]))).alias("child")
    down = level.join(parents, same).select("tree", *carried, children)
    return down.select("tree", *carried, "child.place", "child.node.*", "child.proof")
