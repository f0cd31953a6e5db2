"""Per-model and per-buyer aggregates of a period's units, and their dimension joins.

Both aggregates run with map-side partial aggregation, so a buyer holding a tenth
of all orders costs one partial row per input partition, not a hot reduce task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import broadcast_if_small


def units_per_item(sales: DataFrame) -> DataFrame:
    """``item_id, units``: units sold per model; a NULL id forms its own row."""
    return sales.groupBy("item_id").agg(F.count(F.lit(1)).alias("units"))


def revenue_per_buyer(sales: DataFrame) -> DataFrame:
    """``buyers_id, revenue``: sum of non-NULL unit prices; NULL (never 0) when none is priced."""
    return sales.groupBy("buyers_id").agg(F.sum("price").alias("revenue"))


def item_units_with_product(item_units: DataFrame, products: DataFrame) -> DataFrame:
    """Per-model units with ``brand, model, price`` of the catalogue row (NULLs when unknown)."""
    catalogue = broadcast_if_small(products.select(F.col("id").alias("_pid"), "brand", "model", "price"))
    return item_units.join(catalogue, item_units["item_id"] == catalogue["_pid"], "left").select(
        "item_id", "units", "brand", "model", "price"
    )


def buyer_revenue_with_location(buyer_revenue: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per-buyer revenue with position, place and region as stored; unknown buyers keep NULLs.

    Both sides grow with the number of buyers, so no side is forced to broadcast:
    AQE picks a broadcast at run time when the revenue side turns out small.
    """
    located = buyers.select(F.col("id").alias("_bid"), "geo_lat", "geo_lon", "place", "region")
    return buyer_revenue.join(located, buyer_revenue["buyers_id"] == located["_bid"], "left").select(
        "buyers_id", "revenue", "geo_lat", "geo_lon", "place", "region"
    )
