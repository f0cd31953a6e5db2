"""Exact duplicates by content sort.

The normalised texts are range-partitioned between sampled splitters and sorted, so equal
texts end up next to each other; the window over the sorted rows compares each full text
with its neighbour to find where a run of equal texts ends.

The splitters are sampled from a short sort key (the first characters, a checksum and a
slice number), never from whole texts, so what reaches the driver stays small.  The slice
number comes from the id: copies of one very common text spread over ``SLICES`` runs in
several tasks.  The runs of a text are then joined by its SHA-256 and slice, as rows without
text, so its copies stay spread.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Runs that one text's copies are spread over.
SLICES = 64
# Characters of a text that lead its sort key.
KEY_CHARS = 16


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def find_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Texts are equal when they are identical after lower-casing A-Z.  Returns the id column,
    ``keep_id`` (the smallest id of the group, or the largest with ``keep="largest"``),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Null texts count as empty, and all empty texts are equal.  A null id never wins over
    another id.  Of rows that repeat both id and text exactly one is kept.  An empty table
    gives no rows; other columns are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    extreme = F.min if keep == "smallest" else F.max
    first = F.asc_nulls_last("id") if keep == "smallest" else F.desc_nulls_last("id")

    keyed = docs.select(F.col(id_col).alias("id"), fold_ascii_case(F.col(text_col)).alias("content")).select(
        "id",
        "content",
        F.substring("content", 1, KEY_CHARS).alias("head"),
        F.xxhash64("content").alias("checksum"),
        # Never null, so that the join below adds no filter and both its sides share one shuffle.
        F.coalesce(F.pmod(F.xxhash64("id"), F.lit(SLICES)), F.lit(0)).alias("slice"),
    )
    run = Window.partitionBy("head", "checksum", "slice", "content")
    runs = (
        keyed.repartitionByRange("head", "checksum", "slice")
        .withColumn("place", F.row_number().over(run.orderBy(first)))
        .withColumn("copies", F.count(F.lit(1)).over(run))
        .select("id", F.sha2("content", 256).alias("text_sha256"), "slice", "place", "copies")
    )
    groups = (
        runs.where(F.col("place") == 1)
        .groupBy("text_sha256")
        .agg(extreme("id").alias("keep_id"), F.sum("copies").alias("group_size"), F.collect_set("slice").alias("slices"))
        .select("text_sha256", "keep_id", "group_size", F.explode("slices").alias("slice"))
    )
    return runs.join(groups, ["text_sha256", "slice"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        ((F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, one of each group of equal texts, with all their columns.

    The rules are those of :func:`find_exact_duplicates` with the smallest id kept.
    """
    found = find_exact_duplicates(docs, id_col, text_col)

    def key(sha256: Column) -> Column:
        return F.concat_ws(" ", sha256, F.col(id_col).cast("string"))

    # One key for the join and for repeated rows, so that the texts are shuffled once.
    kept = found.where("kept").select(key(F.col("text_sha256")).alias("key"))
    row = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        key(F.sha2(fold_ascii_case(F.col(text_col)), 256)).alias("key"),
    )
    once = Window.partitionBy("key").orderBy("key")
    return (
        row.join(kept, "key", "left_semi")
        .withColumn("copy", F.row_number().over(once))
        .where("copy = 1")
        .select("row.*")
    )
