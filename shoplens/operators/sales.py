"""From order baskets to priced units.

An order row carries a basket ``item_ids``: one element per unit sold, so an id that
repeats is another unit.  Exploding the basket gives one row per unit; joining the
catalogue gives its current price.  Unknown and NULL ids keep their unit and get a
NULL price, so units always add up to the basket sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.periods import not_after
from shoplens.session import broadcast_if_small


def basket_size(item_ids: Column, null_as: int = 0) -> Column:
    """Number of elements of a basket (NULL elements counted); ``null_as`` for a NULL basket."""
    return F.when(item_ids.isNull(), F.lit(null_as)).otherwise(F.size(item_ids))


def has_units(item_ids: Column) -> Column:
    """The basket holds at least one element (a NULL element counts)."""
    return item_ids.isNotNull() & (F.size(item_ids) > 0)


def explode_order_items(orders: DataFrame) -> DataFrame:
    """One row per basket element: ``order_id, buyers_id, time, item_id``.

    ``explode`` (not ``explode_outer``) drops NULL and empty baskets; repeated rows and
    repeated ids each give their own rows, and a NULL element a NULL ``item_id``.
    """
    return orders.select("order_id", "buyers_id", "time", F.explode("item_ids").alias("item_id"))


def catalogue_prices(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("_pid"), "price")


def attach_price(items: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join each unit to its catalogue price; the catalogue side is broadcast when small.

    The catalogue is a dimension of a few thousand models, so broadcasting it avoids
    shuffling the (much larger) unit rows at all.
    """
    prices = broadcast_if_small(catalogue_prices(products))
    return items.join(prices, items["item_id"] == prices["_pid"], "left").drop("_pid")


def price_order_items(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every unit with its current catalogue price: ``order_id, buyers_id, time, item_id, price``."""
    return attach_price(explode_order_items(orders), products).select(
        "order_id", "buyers_id", "time", "item_id", "price"
    )


def dated_orders(orders: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Order rows that can hold units of a report: known time, dated on or before ``as_of``."""
    return orders.where(F.col("time").isNotNull() & not_after(F.col("time"), as_of))


def dated_units(orders: DataFrame, products: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Priced units with a known time, ignoring those dated after ``as_of``."""
    return price_order_items(dated_orders(orders, as_of), products)
