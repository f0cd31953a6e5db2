"""JDBC tables: partitioned reads and a cheap check that a table loads.

A plain ``spark.read.jdbc(url, table)`` pulls the whole table through one task.  Given
a numeric partition column and its bounds, Spark instead issues ``num_partitions``
range queries in parallel, and ``fetchsize`` sets how many rows each round trip
carries.  Column pruning and simple filters are pushed into the SQL Spark sends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcPartitioning:
    column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int


def jdbc_table_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partitioning: JdbcPartitioning | None = None,
    fetchsize: int = 10_000,
) -> DataFrame:
    """Read ``table`` over JDBC, in parallel when ``partitioning`` is given."""
    props = {"fetchsize": str(fetchsize), "preferTimestampNTZ": "true"}
    props.update(properties or {})
    if partitioning is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partitioning.column,
        lowerBound=partitioning.lower_bound,
        upperBound=partitioning.upper_bound,
        numPartitions=partitioning.num_partitions,
        properties=props,
    )


def jdbc_table_loads(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> bool:
    """True when the table's schema can be resolved; no rows are fetched."""
    try:
        jdbc_table_scan(spark, url, table, properties).schema
        return True
    except Exception:
        return False
