"""Readers for the shop tables: Parquet folders, JDBC databases and the word list."""

from shoplens.sources.tables import (
    REQUIRED_COLUMNS,
    SCHEMAS,
    ShopTables,
    load_shop,
    read_table,
    require_columns,
)

__all__ = ["REQUIRED_COLUMNS", "SCHEMAS", "ShopTables", "load_shop", "read_table", "require_columns"]
