"""The moderation word list, from a one-column table or a JSON array file.

Entries are kept exactly as written: an entry with capitals, a space or ASCII
punctuation can never equal a normalised token, which ``blocklist_audit`` reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def blocklist_from_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a file holding one JSON array of strings into a ``word`` column."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.explode(F.from_json("value", "array<string>")).alias("word"))


def distinct_words(blocklist: DataFrame) -> DataFrame:
    """The set of entries, exact text, one row each."""
    return blocklist.select("word").where(F.col("word").isNotNull()).distinct()
