"""Stored reports: datasets partitioned by ``grain, period`` plus a manifest written last.

Layout under a store root::

    <root>/<dataset>/grain=<g>/period=<p>/part-*.parquet
    <root>/manifest/grain=<g>/period=<p>/part-*.parquet

Each dataset is written with dynamic partition overwrite, so a build replaces only
the partitions of the periods it covers.  Every row carries the ``build_id`` of the
build that wrote it, and the manifest row of a period -- written after all its
datasets -- names the build that completed.  Readers keep only rows of that build,
so a build that stopped half-way, or a period whose new dataset is empty, can never
mix old and new rows.  Replaced builds stay on disk, but readers open only the folders of builds
that the manifest names.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.plans.reports import KEYS, SUMMARY_COLUMNS, Report

MANIFEST = "manifest"

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("units", T.LongType()),
        T.StructField("max_time", T.TimestampNTZType()),
        T.StructField("build_id", T.StringType()),
        T.StructField("settings", T.StringType()),
        T.StructField("grain", T.StringType()),
        T.StructField("period", T.StringType()),
    ]
)

# Every build has partitions of its own, so the build that the manifest names stays whole while
# the next one is written.
DATASET_KEYS = ["build_id", *KEYS]

# Datasets a stored report holds, in write order; the summary goes last before the manifest.
STORED_DATASETS = (
    "item_units",  # units per model, with its outlier side
    "buyer_revenue",  # revenue per buyer, with its outlier side
    "box_summaries",  # one row per period and measure ('units', 'revenue')
    "markers",
    "clusters",
    "summary",
)


# Row key of the datasets that grow with the data (one row per model or buyer), used
# to spread a large period over tasks.  The others hold at most k rows per period.
ROW_KEYS = {
    "item_units": ["item_id"],
    "buyer_revenue": ["buyers_id"],
}


def report_settings(k: int, zooms) -> str:
    """The parameters of a report, as recorded in the manifest."""
    return f"k={k} zooms={','.join(map(str, zooms))}"


def _write_partitions(df: DataFrame, path: str, keys: list[str], periods: int, row_keys: list[str] = ()) -> None:
    """Write ``df`` under one folder per value of ``keys`` with dynamic partition overwrite.

    Rows are first clustered by period, so each task holds whole periods and a
    backfill of thousands of periods writes about one file per period, not one per
    period in every task.  A dataset with a row key is range-partitioned by period
    and that key instead, so a single large period is still split over many tasks.

    The number of tasks is fixed, up to one for each of the ``periods``: making thousands of small
    files takes long however few bytes they hold, so tasks must not be merged for their size.
    """
    tasks = max(1, min(periods, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    clustered = df.repartitionByRange(*keys, *row_keys) if row_keys else df.repartition(tasks, *keys)
    (
        clustered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the build folders in a dataset."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(where)
    return sorted(name for name in (f.getPath().getName() for f in found) if name.startswith("build_id="))


def write_report(report: Report, root: str, state: DataFrame | None = None, settings: str = "") -> str:
    """Store every dataset of ``report``, then its manifest rows; returns the build id.

    ``state`` (``grain, period, units, max_time``) defaults to the report's own
    period state; the manifest records it, and ``settings``, so a later run can tell if the
    report is out of date.  Readers see the old build until the manifest names the new one.
    """
    build_id = f"b{uuid.uuid4().hex}"
    stamp = F.lit(build_id).alias("build_id")

    def store(name: str) -> None:
        df = report[name]
        cols = [c for c in df.columns if c not in KEYS]
        _write_partitions(df.select(*cols, stamp, *KEYS), f"{root}/{name}", DATASET_KEYS, report.periods, ROW_KEYS.get(name, []))

    # The datasets are independent jobs: submitting them together lets the scheduler
    # overlap their stages.  The manifest waits for all of them.
    with ThreadPoolExecutor(max_workers=len(STORED_DATASETS)) as pool:
        for done in [pool.submit(store, name) for name in STORED_DATASETS]:
            done.result()
    manifest = (state if state is not None else report["period_state"]).select(
        "units", "max_time", stamp, F.lit(settings).alias("settings"), *KEYS
    )
    _write_partitions(manifest, f"{root}/{MANIFEST}", KEYS, report.periods)
    return build_id


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/{MANIFEST}"
    if not _path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).option("basePath", path).parquet(path)


def read_dataset(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows of dataset ``name`` written by the build each period's manifest names."""
    manifest = read_manifest(spark, root).select(*KEYS, F.col("build_id").alias("_bid"))
    path = f"{root}/{name}"
    if not _path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(_with_stamp(schema))
    # At most one build per stored period.
    named = {f"build_id={r['_bid']}" for r in manifest.select("_bid").distinct().collect()}
    folders = _folders(spark, path)
    current = [folder for folder in folders if folder in named]
    # Without rows of any current build, one folder still gives the columns; its rows don't match.
    rows = reader.parquet(*([f"{path}/{folder}" for folder in current or folders[:1]] or [path]))
    # Partition values are labels; an inferred year or date turns back into its text.
    rows = rows.withColumn("grain", F.col("grain").cast("string")).withColumn("period", F.col("period").cast("string"))
    current = rows.join(F.broadcast(manifest), KEYS).where(F.col("build_id") == F.col("_bid"))
    cols = [c for c in rows.columns if c not in (*KEYS, "build_id")]
    return current.select(*KEYS, *cols)


def _with_stamp(schema: T.StructType) -> T.StructType:
    fields = [f for f in schema.fields if f.name not in KEYS]
    return T.StructType(
        [*fields, T.StructField("build_id", T.StringType()), *[T.StructField(k, T.StringType()) for k in KEYS]]
    )


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("grain", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("units", T.LongType()),
        T.StructField("revenue", T.DecimalType(28, 2)),
        T.StructField("n_items", T.LongType()),
        T.StructField("mean_units", T.DoubleType()),
        T.StructField("median_units", T.DoubleType()),
        T.StructField("n_buyers", T.LongType()),
        T.StructField("mean_revenue", T.DoubleType()),
        T.StructField("median_revenue", T.DoubleType()),
        T.StructField("n_markers", T.LongType()),
    ]
)


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    return read_dataset(spark, root, "summary", SUMMARY_SCHEMA).select(*SUMMARY_COLUMNS)


def read_summaries_of(spark: SparkSession, root: str, stored: DataFrame) -> DataFrame:
    """Summaries of the periods in ``stored``, rows of the manifest; no other period's folder is listed."""
    path = f"{root}/summary"
    # At most one row per period of the calendar.
    rows = stored.select("build_id", *KEYS).collect()
    if not rows:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    folders = [f"{path}/build_id={r['build_id']}/grain={r['grain']}/period={r['period']}" for r in rows]
    reader = spark.read.schema(_with_stamp(SUMMARY_SCHEMA)).option("basePath", path)
    return reader.parquet(*folders).select(*SUMMARY_COLUMNS)
