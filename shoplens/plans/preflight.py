"""Check before any job that each source table loads and has the columns jobs need.

Loading a Parquet dataset or a JDBC relation resolves its schema only: no rows are
read, so the check is cheap even on very large tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens.sources.tables import REQUIRED_COLUMNS, missing_columns, read_table

PREFLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("missing_columns", T.ArrayType(T.StringType())),
    ]
)


def preflight(
    spark: SparkSession,
    loaders: dict[str, Callable[[], DataFrame]],
    required: dict[str, list[str]] = REQUIRED_COLUMNS,
) -> DataFrame:
    """``table_name, ok, missing_columns`` for each table ``loaders`` can open."""
    rows = []
    for name, need in required.items():
        try:
            missing = missing_columns(loaders[name](), need)
        except Exception:
            missing = sorted(need)
        rows.append((name, not missing, missing))
    return spark.createDataFrame(rows, PREFLIGHT_SCHEMA)


def preflight_files(spark: SparkSession, root: str) -> DataFrame:
    """:func:`preflight` for the Parquet tables under ``root``."""
    loaders = {name: (lambda n=name: read_table(spark, root, n)) for name in REQUIRED_COLUMNS}
    return preflight(spark, loaders)
