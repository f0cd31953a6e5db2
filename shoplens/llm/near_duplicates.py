"""Near duplicates by SimHash fingerprints.

A fingerprint is embedded as a vector: the number of set bits in each of its 32 two-bit
segments.  The Manhattan distance of two vectors never exceeds the number of differing bits,
so it is a lower bound to search by.  The vector is cut into so many parts that two
fingerprints within the allowed distance lie within Manhattan distance one in some part.  A
grid cell is one part's exact counts; each fingerprint is stored in its own cells and looks
into these and into those one step up, which is an equi-join.  The join then counts the
differing bits of each candidate pair exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.session import cut_lineage

HASH_SEED = 42
BITS = 64
# Every lower bit of a two-bit segment.
_LOW_BITS = 0x5555555555555555
# Hashes turned into bits at a time, which bounds memory for very long texts.
_STEP = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    Words are what ASCII white space separates, with A-Z lower-cased.  A text with fewer words
    than a shingle is one shingle; one without words, or null, has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, last, _STEP):
        hashes = np.fromiter(
            (
                xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED)
                for i in range(at, min(last, at + _STEP))
            ),
            "<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """:func:`simhash` as a column of signed 64-bit integers."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def link_fingerprints(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """All pairs ``(a, b)``, ``a < b``, of distinct fingerprints that differ in few enough bits.

    ``fingerprints`` has one column of distinct signed 64-bit integers.
    """
    (name,) = fingerprints.columns
    bits, shifted = F.col(name), F.shiftrightunsigned(name, 1)
    low = F.lit(_LOW_BITS)
    # Two bits hold each segment's count: the lower is "one of them", the upper "both".
    one, both = bits.bitwiseXOR(shifted).bitwiseAND(low), bits.bitwiseAND(shifted).bitwiseAND(low)
    counts = fingerprints.select(bits.alias("f"), one.bitwiseOR(F.shiftleft(both, 1)).alias("counts"))

    stored = _in_cells(counts, max_distance, steps=False).withColumnsRenamed({"f": "f1", "step": "own"})
    looking = _in_cells(counts, max_distance, steps=True).withColumnRenamed("f", "f2")
    near = F.bit_count(F.col("f1").bitwiseXOR(F.col("f2"))) <= max_distance
    # Within one cell each pair meets twice, between neighbouring cells once.
    once = (F.col("step") != 0) | (F.col("f1") < F.col("f2"))
    same_cell = (stored["part"] == looking["part"]) & (stored["cell"] == looking["cell"])
    return (
        stored.join(looking, same_cell & once & near)
        .select(F.least("f1", "f2").alias("a"), F.greatest("f1", "f2").alias("b"))
        .distinct()
    )


def _in_cells(counts: DataFrame, max_distance: int, steps: bool) -> DataFrame:
    """Each fingerprint once per part with its cell, and with ``steps`` also every cell one step up."""
    segments, parts = BITS // 2, max_distance // 2 + 1
    moves = []
    for part in range(parts):
        own = range(segments * part // parts, segments * (part + 1) // parts)
        mask = sum(3 << 2 * s for s in own)
        moves += [(part, mask, step) for step in [0] + [1 << 2 * s for s in own] * steps]
    grid = F.array(
        *[
            F.struct(
                F.lit(part).alias("part"),
                F.lit(_signed(mask)).cast("long").alias("mask"),
                F.lit(step).cast("long").alias("step"),
                F.lit(_signed(3 * step)).cast("long").alias("carry"),
            )
            for part, mask, step in moves
        ]
    )
    cell = F.col("counts").bitwiseAND(F.col("mask"))
    # One more: 0 -> 1 and 2 -> 3 set the lower bit, 1 -> 2 turns both.
    up = F.when(cell.bitwiseAND(F.col("step")) != 0, F.col("carry")).otherwise(F.col("step"))
    return counts.select("f", "counts", F.inline(grid)).select("f", "part", cell.bitwiseXOR(up).alias("cell"), "step")


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """One row per document: its fingerprint and the component it belongs to.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id reachable over such links, the document's own
    included.  ``fingerprint`` is text of 16 lowercase hexadecimal digits.

    Copies share a fingerprint, so only distinct fingerprints are compared.  Null and
    wordless texts have fingerprint zero and are linked like any other.  Null ids are
    passed over when the smallest is chosen.  An empty table gives no rows.
    """
    # Written once: several steps below read the fingerprints.
    marked = cut_lineage(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("f"))
    )
    distinct = marked.groupBy("f").agg(F.min("id").alias("first_id"))
    roots = connected_components(link_fingerprints(distinct.select("f"), max_distance))
    rooted = distinct.join(roots, distinct["f"] == roots["node"], "left").select(
        "f", "first_id", F.coalesce("root", "f").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = rooted.join(smallest, "root").select("f", "component_id")
    return marked.join(component, "f").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """The documents whose id is the smallest of their component, with all their columns.

    Rows that share an id count as one document and stay or go together; rows without an id
    stay.
    """
    found = find_near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    stays = F.max(F.col(id_col) == F.col("component_id"))
    dropped = found.groupBy(F.col(id_col).alias("key")).agg(stays.alias("stays")).where(~F.col("stays"))
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("key"))
    return row.join(dropped.select("key"), "key", "left_anti").select("row.*")
