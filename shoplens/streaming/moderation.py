"""Screen chat updates as they arrive.

:func:`start_moderation_stream` gives each update the verdict of the batch job.  A
redelivered update may arrive in a later micro-batch, so each batch is anti-joined
with the ids already in the sink; the sink is partitioned by batch id, and a batch
overwrites only its own partition, so a replayed batch after a restart replaces its
earlier output instead of adding to it.

:func:`start_hourly_counts_stream` counts echoed and rejected messages per chat and
hour of sending, with a watermark on ``sent_at`` that bounds the state: updates more
than ``lateness`` behind the newest ``sent_at`` seen are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.periods import as_instant, as_wall_clock
from shoplens.operators.moderation import DEFAULT_WARNING, VERDICT_COLUMNS, route, with_matches, word_list

VERDICTS_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("chat_id", T.LongType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("n_matches", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("reply", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def start_moderation_stream(
    spark: SparkSession,
    updates: DataFrame,
    blocklist: DataFrame,
    sink: str,
    checkpoint: str,
    warning: str = DEFAULT_WARNING,
    **trigger,
) -> StreamingQuery:
    """Start screening the streaming DataFrame ``updates`` into the table at ``sink``."""
    words = word_list(blocklist)  # loaded once per run, not per batch

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice (its id range, then its verdicts): keep it for this call.
        batch = batch.persist()
        try:
            _screen_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def _screen_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select("update_id", "chat_id", "message_id", "edited_at", "text").dropDuplicates(["update_id"])
        if _exists(spark, sink):
            # Only ids inside this batch's id range can repeat one of its updates, and
            # the sink's files each cover the narrow id range of their own batch, so
            # this range filter lets the scan skip nearly all of the history.
            lo, hi = batch.agg(F.min("update_id"), F.max("update_id")).first()
            seen = (
                spark.read.schema(VERDICTS_SCHEMA)
                .parquet(sink)
                .where((F.col("batch_id") < batch_id) & F.col("update_id").between(lo, hi))
                .select(F.col("update_id").alias("_seen"))
            )
            fresh = fresh.join(seen, fresh["update_id"] == seen["_seen"], "left_anti")
        verdicts = route(with_matches(fresh, blocklist, words), warning).select(*VERDICT_COLUMNS)
        (
            verdicts.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(sink)
        )

    writer = updates.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_verdicts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(VERDICTS_SCHEMA).parquet(sink).select(*VERDICT_COLUMNS)


HOURLY_SCHEMA = "chat_id bigint, hour_start timestamp_ntz, n_echo bigint, n_reject bigint"


def hourly_counts(updates: DataFrame, blocklist: DataFrame, lateness: str = "1 hour", words=None) -> DataFrame:
    """Streaming ``chat_id, hour_start, n_echo, n_reject`` per chat and hour of ``sent_at``.

    Redelivered updates within the watermark are dropped by the bounded-state
    ``dropDuplicatesWithinWatermark``.  Edits keep their original ``sent_at`` and are
    skipped by the screening anyway, so they never count.
    """
    timed = (
        updates.withColumn("_event", as_instant("sent_at"))
        .withWatermark("_event", lateness)
        .dropDuplicatesWithinWatermark(["update_id"])
    )
    verdicts = route(with_matches(timed, blocklist, words if words is not None else word_list(blocklist)))
    screened = verdicts.where(F.col("action").isin("echo", "reject"))
    counts = screened.groupBy("chat_id", F.window("_event", "1 hour").alias("w")).agg(
        F.count_if(F.col("action") == "echo").alias("n_echo"),
        F.count_if(F.col("action") == "reject").alias("n_reject"),
    )
    hour = counts.withColumn("_start", F.col("w.start"))
    return hour.select("chat_id", as_wall_clock("_start").alias("hour_start"), "n_echo", "n_reject")


def start_hourly_counts_stream(
    updates: DataFrame, blocklist: DataFrame, sink: str, checkpoint: str, lateness: str = "1 hour", **trigger
) -> StreamingQuery:
    """Append closed hourly windows to the Parquet table at ``sink``."""
    counts = hourly_counts(updates, blocklist, lateness)
    writer = counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return writer.option("path", sink).trigger(**(trigger or {"availableNow": True})).start()
