"""Ranking: top-k by a sort key, for a whole table or per group.

* A bounded ``k`` is a sort with a limit, which Spark runs as a per-partition top-k
  (``TakeOrderedAndProject``) that moves at most ``k`` rows per partition.  Where ``k`` rows from
  every partition are too many for one task, it ranks twice like a per-group top-k.
* An unbounded ranking of a whole table range-partitions the rows, numbers them
  inside each partition, and adds the row counts of the partitions before it, so
  no single task ever sees the whole table.
* Per-group top-k uses ``row_number`` with a filter, which Spark limits per input
  partition before the shuffle, and ranks twice (per partition salt, then per
  group) so no task sees more than about ``k`` times the square root of the
  partition count of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import BROADCAST_ROW_LIMIT, cut_lineage


def rank_rows(df: DataFrame, order: list[Column], k: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Add the 1-based position of each row under ``order``; keep ranks up to ``k``.

    ``order`` must be a total order (end it with a unique key) so ranks are stable.
    """
    if k is not None and k <= BROADCAST_ROW_LIMIT:
        # One task sorts k rows from each partition; where these are too many, rank in two steps.
        if k * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > BROADCAST_ROW_LIMIT:
            return top_k_per_group(df, [], order, k, rank_col)
        top = df.orderBy(*order).limit(k)
        # At most k rows reach this single-partition window.
        return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return _distributed_rank(df, order, k, rank_col)


def _distributed_rank(df: DataFrame, order: list[Column], k: int | None, rank_col: str) -> DataFrame:
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    )
    # Freeze partition ids: the range bounds come from a sample and must not be recomputed.
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        (F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    ranked = ranged.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_off") + F.col("_local")).cast("int")
    )
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked.drop("_part", "_local", "_off")


def top_k_per_group(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    salts: int | None = None,
    largest: int | None = None,
) -> DataFrame:
    """Rows ranked ``1..k`` inside each group of ``keys`` under ``order``.

    Spark limits a ranked window to ``k`` rows per group in every input partition
    before its shuffle, but the final task of a group still receives up to ``k`` rows
    from each of the ``P`` input partitions.  So the ranking runs twice: first per
    group and input-partition salt (the partition id modulo ``salts``), where a task
    receives ``k`` rows from each of ``P / salts`` partitions, then per group over
    those survivors, at most ``k`` per salt.  With ``salts`` near the square root of
    ``P`` no task sees more than about ``k * sqrt(P)`` rows of a group.  The global
    top ``k`` of a group is among the top ``k`` of each salt's share, so the result
    is exact.

    ``largest``, the row count of the largest group when the caller knows it, skips
    the first ranking when that group is within :data:`BROADCAST_ROW_LIMIT` rows:
    no task can then see more than that many rows of a group anyway.
    """
    if salts is None and largest is not None and largest <= BROADCAST_ROW_LIMIT:
        salts = 1
    if salts is None:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salts = max(1, round(parts**0.5))
    if salts > 1:
        by_salt = Window.partitionBy(*keys, "_salt").orderBy(*order)
        df = (
            df.withColumn("_salt", F.spark_partition_id() % F.lit(salts))
            .withColumn("_r", F.row_number().over(by_salt))
            .where(F.col("_r") <= k)
            .drop("_r", "_salt")
        )
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def revenue_order() -> list[Column]:
    """Highest revenue first, NULL revenue last; ties to the lower buyer id, NULL id last."""
    return [F.col("revenue").desc_nulls_last(), F.col("buyers_id").asc_nulls_last()]


def units_order() -> list[Column]:
    """Most units first; ties to the lower item id, NULL id last."""
    return [F.col("units").desc(), F.col("item_id").asc_nulls_last()]


def top_buyers(buyer_revenue: DataFrame, k: int | None = 20_000) -> DataFrame:
    """``rank, buyers_id, revenue`` of the ``k`` highest-revenue buyers."""
    return rank_rows(buyer_revenue, revenue_order(), k).select("rank", "buyers_id", "revenue")


def items_by_units(item_units: DataFrame, k: int | None = None) -> DataFrame:
    """``rank, item_id, units`` from best to worst seller, ranks up to ``k``."""
    return rank_rows(item_units, units_order(), k).select("rank", "item_id", "units")
