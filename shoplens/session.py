"""Session-level helpers: where jobs may write, and the size limits for broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows we broadcast after checking the actual row count.  Two
# million narrow rows stay well under Spark's 8 GB broadcast limit and an executor's
# memory; anything larger goes through a shuffle join that AQE can still convert.
BROADCAST_ROW_LIMIT = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate or result tables put them below this folder,
    which on a cluster is shared storage every executor can reach.  It is read from
    the session.  A local session without one gets a temporary folder, which all of its
    executor threads share.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.split("[")[0] == "local":
        path = tempfile.mkdtemp(prefix="shoplens-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs that write"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point the context at ``spark.checkpoint.dir``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of the job called ``name``."""
    return f"{shared_dir(spark)}/shoplens/{name}/{uuid.uuid4().hex}"


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`run_dir` named in this run, once nothing reads it any more."""
    if not path.startswith(f"{shared_dir(spark)}/shoplens/"):
        raise ValueError(f"{path} is not a folder of a job's own run")
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a plan that reads it back.

    Used between iterations of driver-side loops so plans stay short, and where a
    value computed once (a range partition id, a row id) must not be recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after counting its rows; otherwise leave the join to a shuffle.

    The count is a cheap job on the small side of a join and gives a proven bound,
    unlike a size estimate taken from file statistics.
    """
    if df.count() <= limit:
        return F.broadcast(df)
    return df
