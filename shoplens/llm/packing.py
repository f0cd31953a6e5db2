"""Pack documents into training sequences of a fixed capacity.

Best fit under conflicts: a document goes into the fullest open sequence that has room for it
and holds neither its source nor its duplicate cluster.  Open sequences are kept in order of
the room they have left.  The search starts at the first one with enough room and goes on
until one is compatible; if none is, the document opens a new sequence.

Documents are dealt by a hash of their id into shards of a few thousand, and each shard is
packed in one task from rows without text.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.exact_duplicates import fold_ascii_case

# Characters in one sequence.
CAPACITY = 8_192
# Documents packed together, on average.
SHARD_DOCUMENTS = 4_096


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> tuple[list[int], list[int]]:
    """The sequence each piece goes into, and its offset there; larger pieces are placed first.

    A null source or cluster conflicts with nothing.
    """
    source_bits = _bits(sources)
    cluster_bits = _bits(clusters)
    held_sources: list[int] = []
    held_clusters: list[int] = []
    open_: list[tuple[int, int]] = []  # (room left, sequence), in order
    where, offsets = [0] * len(sizes), [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, source, cluster = sizes[i], source_bits[i], cluster_bits[i]
        at = bisect_left(open_, (size, -1))
        while at < len(open_):
            sequence = open_[at][1]
            if not (held_sources[sequence] & source or held_clusters[sequence] & cluster):
                break
            at += 1
        if at < len(open_):
            room, sequence = open_.pop(at)
        else:
            room, sequence = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        where[i], offsets[i] = sequence, capacity - room
        held_sources[sequence] |= source
        held_clusters[sequence] |= cluster
        insort(open_, (room - size, sequence))
    return where, offsets


def _bits(values: list) -> list[int]:
    """One bit per value that occurs more than once; no bit where there can be no conflict."""
    seen, repeated = set(), {}
    for value in values:
        if value is not None and value in seen:
            repeated.setdefault(value, 1 << len(repeated))
        seen.add(value)
    return [repeated.get(value, 0) for value in values]


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Where every document goes: ``sequence``, ``offset``, the id column, ``start`` and ``length``.

    Characters ``start`` to ``start + length`` of the document stand at ``offset`` of the
    sequence.  A document longer than ``capacity`` fills sequences of its own, and its last
    piece is packed like a short document.  No sequence holds two pieces of one source, or
    of texts that are equal after lower-casing A-Z.

    An empty or null text is a piece of length 0.  Rows that repeat both id and text count as one
    document; rows that only share an id are packed each on its own.  A null source conflicts
    with none.  An empty table gives no rows.
    """
    return _places(docs, capacity, id_col, text_col, source_col).drop("version")


def _version(text_col: str) -> Column:
    """Tells different texts with one id apart."""
    return F.xxhash64(F.col(text_col), F.length(text_col))


def _places(docs: DataFrame, capacity: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """The rows of :func:`pack_documents`, each with the ``version`` of its text."""
    length = F.coalesce(F.length(text_col), F.lit(0)).cast("long")
    measured = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.xxhash64(fold_ascii_case(F.col(text_col)), length).alias("cluster"),
        length.alias("total"),
        _version(text_col).alias("version"),
    ).dropDuplicates(["id", "version"])
    shards = docs.count() // SHARD_DOCUMENTS + 1
    pieces = measured.select(
        "id",
        "source",
        "cluster",
        "total",
        "version",
        F.pmod(F.xxhash64("id", "cluster"), F.lit(shards)).alias("shard"),
    )

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["id", "cluster", "version"]).reset_index(drop=True)
        total = shard["total"]
        # Full pieces first; they need no search.
        full = (total - 1).clip(lower=0) // capacity
        last = total - full * capacity
        sources = shard["source"].astype(object).where(shard["source"].notna(), None).tolist()
        where, offsets = best_fit(last.tolist(), sources, shard["cluster"].tolist(), capacity)
        packed = pd.DataFrame(
            {
                "local": where,
                "offset": offsets,
                "id": shard["id"],
                "start": full * capacity,
                "length": last,
                "version": shard["version"],
            }
        )
        long = shard.index.repeat(full)
        own = shard.loc[long, ["id", "version"]].reset_index(drop=True).assign(row=long)
        own["start"] = own.groupby("row").cumcount() * capacity
        own["local"] = len(set(where)) + own.index
        own = own.assign(offset=0, length=capacity).drop(columns="row")
        out = pd.concat([packed, own], ignore_index=True)
        out["sequence"] = (int(shard["shard"].iloc[0]) << 32) + out["local"]
        return out[["sequence", "offset", "id", "start", "length", "version"]]

    id_type = measured.schema["id"].dataType.simpleString()
    schema = f"sequence long, offset long, id {id_type}, start long, length long, version long"
    return pieces.groupBy("shard").applyInPandas(pack, schema).withColumnRenamed("id", id_col)


def packed_texts(
    docs: DataFrame,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The rows of :func:`pack_documents`, each with its piece of ``text``.

    Null ids, repeated rows and different texts with one id are treated as there.
    """
    # As fields of one key, null ids are equal to each other.
    places = _places(docs, capacity, id_col, text_col, source_col)
    places = places.withColumn("key", F.struct(F.col(id_col).alias("id"), "version"))
    key = F.struct(F.col(id_col).alias("id"), _version(text_col).alias("version"))
    texts = docs.select(key.alias("key"), F.coalesce(text_col, F.lit("")).alias("whole")).dropDuplicates(["key"])
    piece = F.substring("whole", F.col("start").cast("int") + 1, F.col("length").cast("int"))
    return places.join(texts, "key").select("sequence", "offset", id_col, "start", "length", piece.alias("text"))
