"""Order feed streams: the clean-table load, daily totals and the latest-day summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.quality import is_late
from shoplens.operators.sales import attach_price, explode_order_items
from shoplens.plans.loads import load_orders
from shoplens.plans.reports import (
    AGGREGATE_COLUMNS,
    DEFAULT_ZOOMS,
    aggregate_units,
    merge_aggregates,
    report_from_aggregates,
)
from shoplens.plans.store import SUMMARY_SCHEMA


def _trigger(trigger: dict) -> dict:
    return trigger or {"availableNow": True}


def start_orders_load_stream(
    spark: SparkSession, feed: DataFrame, root: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Merge every micro-batch of the order feed into the clean and quarantine tables.

    The merge of :func:`shoplens.plans.loads.load_orders` depends only on the union
    of all rows loaded, so a replayed batch changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        load_orders(spark, batch, root)

    writer = feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**_trigger(trigger)).start()


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("units", T.LongType()),
        T.StructField("revenue", T.DecimalType(28, 2)),
    ]
)


def daily_totals(orders: DataFrame, products: DataFrame, late_after_seconds: int) -> DataFrame:
    """``day, units, revenue`` per order day, without rows that landed too late.

    A row is late when it landed more than ``late_after_seconds`` after its order day had
    ended.  The rule looks at one row alone, so the totals don't depend on how rows arrive.
    History loaded in ``bulk`` is never late.
    """
    late = is_late(late_after_seconds) & ~F.col("channel").eqNullSafe("bulk")
    rows = orders.where(F.col("time").isNotNull() & ~F.coalesce(late, F.lit(False)))
    units = attach_price(rows.select(F.to_date("time").alias("day"), F.explode("item_ids").alias("item_id")), products)
    return units.groupBy("day").agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue"))


def start_daily_totals_stream(
    spark: SparkSession,
    feed: DataFrame,
    products: DataFrame,
    sink: str,
    checkpoint: str,
    late_after_seconds: int = 7 * 24 * 3600,
    **trigger,
) -> StreamingQuery:
    """Keep the totals of every order day in ``sink``, up to date after each micro-batch."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        totals = daily_totals(batch, products, late_after_seconds)
        before = _read_version(spark, sink, DAILY_SCHEMA, batch_id - 1)
        if before is not None:
            totals = totals.unionByName(before).groupBy("day").agg(
                F.sum("units").alias("units"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")
            )
        _write_version(totals, sink, batch_id)

    writer = feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**_trigger(trigger)).start()


def read_daily_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The totals after the newest micro-batch: ``day, units, revenue``."""
    latest = _read_version(spark, sink, DAILY_SCHEMA)
    return spark.createDataFrame([], DAILY_SCHEMA) if latest is None else latest


STATE_SCHEMA = T.StructType(
    [
        T.StructField("grain", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("buyers_id", T.LongType()),
        T.StructField("_set", T.IntegerType()),
        T.StructField("units", T.LongType()),
        T.StructField("revenue", T.DecimalType(28, 2)),
        T.StructField("max_time", T.TimestampNTZType()),
    ]
)


def _write_version(df: DataFrame, path: str, batch_id: int, small: bool = True) -> None:
    """Store what holds after micro-batch ``batch_id``, in place of the version before the last.

    Two versions are kept.  A batch that is replayed rewrites its own and finds the one
    before it untouched.  A ``small`` table is written as one file, others by many tasks.
    """
    versioned = df.withColumns({"batch_id": F.lit(batch_id).cast("long"), "slot": F.lit(batch_id % 2)})
    if small:
        versioned = versioned.coalesce(1)
    versioned.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(path)


def _read_version(spark: SparkSession, path: str, schema: T.StructType, batch_id: int | None = None) -> DataFrame | None:
    """The rows stored by :func:`_write_version` for ``batch_id``, by default the newest; None without any."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    stored = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("slot", T.IntegerType())])
    table = spark.read.schema(stored).parquet(path)
    if batch_id is None:
        batch_id = table.agg(F.max("batch_id")).first()[0]
    if batch_id is None:
        return None
    rows = table.where((F.col("slot") == batch_id % 2) & (F.col("batch_id") == batch_id)).select(*schema.names)
    return None if rows.isEmpty() else rows


def start_latest_day_stream(
    spark: SparkSession,
    feed: DataFrame,
    products: DataFrame,
    buyers: DataFrame,
    root: str,
    checkpoint: str,
    k: int = 20_000,
    zooms=DEFAULT_ZOOMS,
    **trigger,
) -> StreamingQuery:
    """Keep the latest-day report summary of all rows read so far in ``<root>/summary``.

    State is the small per-model and per-buyer aggregate of the latest day, stored
    under ``<root>/state``.  A batch with a later day replaces the state;
    rows of the current day are merged in; older days are ignored.  A batch is
    computed from the state that the one before it left, so a replay after a
    restart rewrites the same state and summary.
    """
    state_path, summary_path = f"{root}/state", f"{root}/summary"

    def update(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice (its latest time, then its units): keep it for this call.
        batch = batch.persist()
        try:
            _merge_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def _merge_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("time").isNotNull())
        anchor = rows.where(F.size("item_ids") > 0).agg(F.max("time")).first()[0]
        prev = _read_version(spark, state_path, STATE_SCHEMA, batch_id - 1)
        prev_day = None
        if prev is not None:
            head = prev.select("period").limit(1).collect()
            prev_day = head[0]["period"] if head else None
        new_day = anchor.strftime("%Y-%m-%d") if anchor is not None else None
        day = max(d for d in (prev_day, new_day) if d is not None) if (prev_day or new_day) else None
        if day is None:
            return
        start = F.lit(day).cast("date").cast("timestamp_ntz")
        end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
        units = attach_price(
            explode_order_items(rows.where((F.col("time") >= start) & (F.col("time") < end))), products
        ).select(F.lit("day").alias("grain"), F.lit(day).alias("period"), "order_id", "buyers_id", "time", "item_id", "price")
        parts = [aggregate_units(units)]
        if prev is not None and prev_day == day:
            parts.append(prev.select(*AGGREGATE_COLUMNS))
        merged = merge_aggregates(*parts).withColumn("_set", F.col("_set").cast("int"))
        _write_version(merged.select(*STATE_SCHEMA.names), state_path, batch_id, small=False)
        report = report_from_aggregates(_read_version(spark, state_path, STATE_SCHEMA, batch_id), buyers, k, zooms)
        try:
            _write_version(report["summary"], summary_path, batch_id)
        finally:
            report.release()

    writer = feed.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return writer.trigger(**_trigger(trigger)).start()


def read_latest_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary written by the newest batch."""
    latest = _read_version(spark, f"{root}/summary", SUMMARY_SCHEMA)
    return spark.createDataFrame([], SUMMARY_SCHEMA) if latest is None else latest
