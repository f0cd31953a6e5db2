"""Loading the landed feeds into clean tables that are safe to rerun.

Orders
------
The feed holds exact repeats (redelivery) and amended re-sends (same ``order_id``,
later ``loaded_at``).  The current version of an order is its row with the greatest
``loaded_at``; when several different rows share it the order is a ``conflict`` and
all its rows go to quarantine.  A current version without buyer, time or basket is
quarantined with that reason.  Everything else lands in the clean table unchanged.

A third table, ``superseded``, keeps every row that a later version of its order has
replaced: a conflict quarantines all rows of an order, the replaced ones included.

The tables are partitioned by a range bucket of ``order_id`` (the id divided by
:data:`ORDER_BUCKET_WIDTH`).  Order ids are given in landing order, so a new slice
touches the few most recent buckets, plus the older ones its amended re-sends
belong to.  Loading a slice reads the buckets it touches, merges the slice in, and replaces
them with dynamic partition overwrite.  The result depends only on the union of
all rows ever loaded, so loading the same feed twice, or in slices, gives the same
tables.  Rows only ever move from the clean table to the quarantine and from both to the
superseded rows.  These are written first and the clean table last, so a load that is
stopped between two writes loses no row and can be repeated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.quality import ORDER_COLUMNS
from shoplens.session import cut_lineage, remove_run_dir, run_dir
from shoplens.sources.tables import BUYERS_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA, missing_columns

# Order ids per bucket: about a hundred megabytes of orders, one rewrite unit.
ORDER_BUCKET_WIDTH = 1_000_000

CONFLICT, SUPERSEDED = "conflict", "superseded"

_STORED_SCHEMA = T.StructType(
    [*ORDERS_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField("_bucket", T.LongType())]
)


def _bucket(col: str, width: int = ORDER_BUCKET_WIDTH) -> F.Column:
    """Range bucket of a serial id: ids landing together share a bucket."""
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def resolve_orders(rows: DataFrame) -> DataFrame:
    """The current version of every order, with ``reason`` NULL when it is clean.

    Applies the rules in the module docstring: rows of a conflicting order all carry
    ``conflict`` (one copy of each distinct row); a single current version carries
    its first failed check or NULL; older versions and copies are dropped.
    """
    return _resolve_versions(rows).where(~F.col("reason").eqNullSafe(SUPERSEDED))


def current_orders(rows: DataFrame) -> DataFrame:
    """The rows that a load of ``rows`` would put in the clean table, without writing it."""
    per_order = _last_versions(rows.select(*ORDER_COLUMNS).dropDuplicates())
    current = per_order.where(F.col("_last._n") == 1).select("_last._row.*").select(*ORDER_COLUMNS)
    return current.dropna(subset=["buyers_id", "time", "item_ids"])


def _last_versions(distinct: DataFrame) -> DataFrame:
    """Per order: its number of ``_versions``, and in ``_last`` the rows of the latest load time."""
    per_load = distinct.groupBy("order_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*ORDER_COLUMNS)).alias("_row")
    )
    return per_load.groupBy("order_id").agg(
        F.max_by(F.struct("_n", "_row"), "loaded_at").alias("_last"), F.sum("_n").alias("_versions")
    )


def _failed_check() -> F.Column:
    """The first check that a current version fails, NULL when it is clean."""
    return (
        F.when(F.col("buyers_id").isNull(), "no_buyer")
        .when(F.col("time").isNull(), "no_time")
        .when(F.col("item_ids").isNull(), "no_basket")
    )


def _resolve_versions(rows: DataFrame) -> DataFrame:
    """:func:`resolve_orders`, and every replaced row once more with reason ``superseded``.

    Every step is an aggregation that combines map-side before its shuffle, so
    neither a storm of copies of one row nor an order with very many versions ever
    lands whole in one task:

    1. distinct rows (copies collapse inside each map task);
    2. per order and ``loaded_at``: the number of distinct rows and the least one;
    3. per order: that pair at the greatest ``loaded_at`` (``max_by``).

    An order whose latest ``loaded_at`` holds one row is resolved by that row.  Rows of
    the few orders with several versions are fetched back by order id.
    """
    distinct = rows.select(*ORDER_COLUMNS).dropDuplicates()
    per_order = _last_versions(distinct)
    last = per_order.where(F.col("_last._n") == 1).select("_last._row.*")
    single = last.select(*ORDER_COLUMNS, _failed_check().alias("reason"))

    several = per_order.where(F.col("_versions") > 1).select(
        F.col("order_id").alias("_id"), F.col("_last._row.loaded_at").alias("_loaded"), F.col("_last._n").alias("_n")
    )
    reasons = F.array_compact(
        F.array(F.when(F.col("_n") > 1, CONFLICT), F.when(F.col("loaded_at") < F.col("_loaded"), SUPERSEDED))
    )
    versions = distinct.join(several, distinct["order_id"].eqNullSafe(several["_id"]))
    return single.unionByName(versions.select(*ORDER_COLUMNS, F.explode(reasons).alias("reason")))


# Orders whose ids share a range of this width are counted together, and a range holding more
# rows than this is resolved by aggregations alone.
_RANGE_WIDTH, _CROWDED_ROWS = 1_000, 20_000
# Rows that one task resolves, which bounds its memory.
_TASK_ROWS = 250_000


def _resolve_by_range(rows: DataFrame) -> DataFrame:
    """What :func:`_resolve_versions` gives, with one shuffle of the rows, by ranges of order ids.

    Every task resolves a run of neighbouring orders, and its output is already in the order
    in which the tables are stored.  Ranges of ids that are crowded by a storm of copies, or by
    orders with very many versions, are taken out first and resolved by aggregations.
    """
    id_range = _bucket("order_id", _RANGE_WIDTH)
    counts = rows.groupBy(id_range.alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    is_crowded = F.col("_n") > _CROWDED_ROWS
    size = counts.agg(F.sum("_n").alias("rows"), F.count_if(is_crowded).alias("crowded")).first()
    tasks = (size["rows"] or 0) // _TASK_ROWS + 1
    if not size["crowded"]:
        return _resolve_in_tasks(rows, tasks)
    # At most one range for every _CROWDED_ROWS rows.
    crowded = F.broadcast(cut_lineage(counts.where(is_crowded).select("_range")))
    same = id_range.eqNullSafe(F.col("_range"))
    rest = _resolve_in_tasks(rows.join(crowded, same, "left_anti"), tasks)
    return rest.unionByName(_resolve_versions(rows.join(crowded, same, "left_semi")))


def _resolve_in_tasks(rows: DataFrame, tasks: int) -> DataFrame:
    """:func:`_resolve_by_range` for orders with few rows each."""
    distinct = rows.select(*ORDER_COLUMNS).repartitionByRange(tasks, "order_id").dropDuplicates()
    of_order = Window.partitionBy("order_id")
    versions = distinct.withColumn("_last", F.max("loaded_at").over(of_order))
    is_last = F.col("loaded_at") == F.col("_last")
    versions = versions.withColumn("_n", F.count_if(is_last).over(of_order))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_n") > 1, CONFLICT),
            F.when(F.col("loaded_at") < F.col("_last"), SUPERSEDED),
            F.when(is_last & (F.col("_n") == 1), F.coalesce(_failed_check(), F.lit(""))),
        )
    )
    found = versions.select(*ORDER_COLUMNS, F.explode(reasons).alias("reason"))
    return found.withColumn("reason", F.nullif("reason", F.lit("")))


def load_orders(spark: SparkSession, feed: DataFrame, root: str, bucket_width: int = ORDER_BUCKET_WIDTH) -> None:
    """Merge the order rows of ``feed`` into ``clean``, ``quarantine`` and ``superseded`` below ``root``.

    ``bucket_width`` must stay the same for every load into one ``root``.
    """
    feed = feed.select(*[F.col(f.name).cast(f.dataType) for f in ORDERS_SCHEMA.fields])
    buckets = feed.select(_bucket("order_id", bucket_width).alias("_bucket")).distinct()
    touched = [r["_bucket"] for r in buckets.collect()]
    rows = feed.select(*ORDER_COLUMNS)
    for name in ("clean", "quarantine", "superseded"):
        if _exists(spark, f"{root}/{name}"):
            stored = _read_stored(spark, f"{root}/{name}").where(F.col("_bucket").isin(touched))
            rows = rows.unionByName(stored.select(*ORDER_COLUMNS))

    # Written out before the buckets that these rows come from are replaced.
    scratch = run_dir(spark, "resolved-orders")
    resolved = _resolve_by_range(rows).withColumn("_bucket", _bucket("order_id", bucket_width))
    resolved.write.option("compression", "zstd").parquet(scratch)
    resolved = spark.read.schema(_STORED_SCHEMA).parquet(scratch)
    superseded, clean = F.col("reason").eqNullSafe(SUPERSEDED), F.col("reason").isNull()
    for name, chosen in (("superseded", superseded), ("quarantine", ~superseded & ~clean), ("clean", clean)):
        part = resolved.where(chosen)
        present = {r["_bucket"] for r in part.select("_bucket").distinct().collect()}
        # A superseded row stays one for ever, so none of its buckets is ever emptied.
        replaced = present if name == "superseded" else touched
        if replaced:
            _overwrite_buckets(spark, part.drop("reason") if name == "clean" else part, f"{root}/{name}", replaced, present)
    remove_run_dir(spark, scratch)


def _read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A stored table without the placeholder rows of emptied buckets."""
    return spark.read.schema(_STORED_SCHEMA).parquet(path).where(F.col("loaded_at").isNotNull())


def _overwrite_buckets(spark: SparkSession, df: DataFrame, path: str, touched: Iterable[int], present: set[int]) -> None:
    """Replace the ``touched`` buckets of ``path`` with the rows of ``df``.

    ``present`` names the buckets ``df`` has rows in.  A touched bucket that ends up
    empty still gets a file: an empty partition would otherwise keep its old rows
    under dynamic overwrite.
    """
    empty = [b for b in touched if b not in present]
    out = df
    if empty:
        # One placeholder row per emptied bucket, dropped again by every reader.
        blanks = spark.createDataFrame([(b,) for b in empty], "_bucket long")
        filler = blanks.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields if f.name != "_bucket"], "_bucket")
        out = df.unionByName(filler)
    (
        # The rows are read from files that hold one range of order ids each, so a bucket gets
        # few files without another shuffle.
        # Sorting by order time inside each task keeps every row group's time range
        # narrow, so period filters on the clean table skip row groups by statistics.
        out.sortWithinPartitions("_bucket", "time")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_bucket")
        .parquet(path)
    )


def read_clean_orders(spark: SparkSession, root: str) -> DataFrame:
    return _read_stored(spark, f"{root}/clean").select(*ORDER_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _read_stored(spark, f"{root}/quarantine").drop("_bucket")


# Dimensions ---------------------------------------------------------------------------

DIMENSION_SCHEMAS = {"products": PRODUCTS_SCHEMA, "buyers": BUYERS_SCHEMA}

LOAD_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
    ]
)


def check_declared(df: DataFrame, schema: T.StructType, name: str) -> None:
    """Fail when a declared column is missing or has another type."""
    missing = missing_columns(df, [f.name for f in schema.fields])
    if missing:
        raise ValueError(f"{name} lacks declared columns {missing}")
    types = {f.name: f.dataType for f in df.schema.fields}
    wrong = [f.name for f in schema.fields if types[f.name] != f.dataType]
    if wrong:
        raise ValueError(f"{name} has columns of undeclared types: {wrong}")


def split_dimension(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, rejected)``: a row is rejected when its id is NULL or on more than one row.

    Rows per id are counted with map-side combining and joined back, rather than with
    a window, so an id repeated on a large share of the rows never gathers in one task.
    """
    per_id = df.groupBy(F.col("id").alias("_nid")).agg(F.count(F.lit(1)).alias("_n"))
    counted = df.join(per_id, df["id"].eqNullSafe(per_id["_nid"]), "left").drop("_nid")
    bad = F.col("id").isNull() | (F.col("_n") > 1)
    rejected = counted.where(bad).withColumn(
        "reason", F.when(F.col("id").isNull(), "no_id").otherwise("repeated_id")
    ).drop("_n")
    return counted.where(~bad).drop("_n"), rejected


def load_dimensions(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write clean and rejected rows of each dimension; returns ``table_name, rows_read, ...``."""
    rows = []
    for name, df in tables.items():
        check_declared(df, DIMENSION_SCHEMAS[name], name)
        clean, rejected = split_dimension(df.select(*[f.name for f in DIMENSION_SCHEMAS[name].fields]))
        read = df.count()
        clean.write.mode("overwrite").parquet(f"{root}/{name}/clean")
        rejected.write.mode("overwrite").parquet(f"{root}/{name}/rejected")
        rows.append(
            spark.read.parquet(f"{root}/{name}/clean").agg(F.count(F.lit(1)).alias("w")).select(
                F.lit(name).alias("table_name"), F.lit(read).cast("long").alias("rows_read"), "w"
            ).join(
                spark.read.parquet(f"{root}/{name}/rejected").agg(F.count(F.lit(1)).alias("r")).select(
                    F.lit(name).alias("table_name"), "r"
                ),
                "table_name",
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select(
        "table_name",
        "rows_read",
        F.col("w").alias("rows_written"),
        F.col("r").alias("rows_rejected"),
    )


# Messages -----------------------------------------------------------------------------

# Update ids per bucket of the update store.
MESSAGE_BUCKET_WIDTH = 1_000_000


def store_updates(spark: SparkSession, messages: DataFrame, path: str) -> None:
    """Add updates not yet stored under ``path``, one row per ``update_id``.

    Existing ids are read per range bucket of ``update_id`` (only the buckets the new
    rows touch; update ids rise with arrival, so these are the latest few) and
    anti-joined, so a rerun adds nothing and nothing is rewritten.
    """
    new = messages.dropDuplicates(["update_id"]).withColumn("_bucket", _bucket("update_id", MESSAGE_BUCKET_WIDTH))
    if _exists(spark, path):
        touched = [r["_bucket"] for r in new.select("_bucket").distinct().collect()]
        old = spark.read.parquet(path).where(F.col("_bucket").isin(touched)).select(
            F.col("update_id").alias("_uid"), F.col("_bucket").alias("_ob")
        )
        new = new.join(old, (new["update_id"] == old["_uid"]) & (new["_bucket"] == old["_ob"]), "left_anti")
    # A task holds a run of whole buckets, so a bucket gets few files.
    new.repartitionByRange("_bucket", "update_id").write.mode("append").partitionBy("_bucket").parquet(path)


def read_updates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("_bucket")
