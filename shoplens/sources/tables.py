"""Declared schemas of the shop tables and a loader that checks them.

Tables live as one Parquet dataset each, ``<root>/<name>.parquet``.  Reading is lazy:
only the columns and row groups a job touches are read, because every operator
selects its columns explicitly and filters on plain columns Catalyst can push down.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("buyers_id", T.LongType()),
        T.StructField("item_ids", T.ArrayType(T.LongType())),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("memory_gb", T.IntegerType()),
        T.StructField("color", T.StringType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("scraped_at", T.TimestampNTZType()),
    ]
)

PRODUCT_PRICES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("valid_from", T.TimestampNTZType()),
    ]
)

BUYERS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("geo_lat", T.DoubleType()),
        T.StructField("geo_lon", T.DoubleType()),
        T.StructField("place", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("chat_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("edited_at", T.TimestampNTZType()),
        T.StructField("text", T.StringType()),
    ]
)

BLOCKLIST_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS = {
    "phone_orders": ORDERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "product_prices": PRODUCT_PRICES_SCHEMA,
    "buyers": BUYERS_SCHEMA,
    "messages": MESSAGES_SCHEMA,
    "blocklist": BLOCKLIST_SCHEMA,
}

# Columns the reports and the moderation need; extra columns are allowed.
REQUIRED_COLUMNS = {
    "phone_orders": ["buyers_id", "item_ids", "time"],
    "products": ["id", "price"],
    "buyers": ["id", "geo_lat", "geo_lon", "place", "region"],
    "messages": ["update_id", "edited_at", "text"],
    "blocklist": ["word"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = False) -> DataFrame:
    """Read table ``name`` under ``root``.

    With ``declared=True`` the declared schema is imposed on the reader, so a file
    whose column types differ fails at read time instead of deep inside a job.
    """
    reader = spark.read
    if declared:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    present = set(df.columns)
    return sorted(c for c in required if c not in present)


def require_columns(df: DataFrame, name: str) -> DataFrame:
    """Fail fast when ``df`` lacks a column the jobs need for table ``name``."""
    missing = missing_columns(df, REQUIRED_COLUMNS[name])
    if missing:
        raise ValueError(f"table {name} lacks required columns {missing}")
    return df


@dataclass(frozen=True)
class ShopTables:
    """The three sales tables a report reads."""

    orders: DataFrame
    products: DataFrame
    buyers: DataFrame


def load_shop(spark: SparkSession, root: str) -> ShopTables:
    """Load and column-check ``phone_orders``, ``products`` and ``buyers`` under ``root``."""
    return ShopTables(
        orders=require_columns(read_table(spark, root, "phone_orders"), "phone_orders"),
        products=require_columns(read_table(spark, root, "products"), "products"),
        buyers=require_columns(read_table(spark, root, "buyers"), "buyers"),
    )
