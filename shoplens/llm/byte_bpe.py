"""Byte-level BPE: texts to token ids and back, from a file of ranked byte strings.

The distinct words of a batch of texts are laid out as padded matrices, one row per word, words
of similar length together.  In each round every row merges its leftmost pair of lowest
rank.  Pairs are looked up in a hash table for all rows at once.  Rows without a pair to
merge leave the matrix, and the others get one column shorter.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.word_chunks import ChunkCache, Encoded, few_rows, take

# Where a text is split before merging: each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = np.int32(np.iinfo(np.int32).max)
# Longer words are merged one by one with a heap: a matrix needs a round per merge.
_MATRIX_BYTES = 512
# Bytes laid out in one matrix at a time, which bounds memory.
_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class Vocabulary:
    """Byte strings by id, and the pairs of ids that merge into another."""

    tokens: list[bytes]
    slots: np.ndarray
    merged: np.ndarray
    probes: int

    @cached_property
    def ids(self) -> dict[bytes, int]:
        return {token: i for i, token in enumerate(self.tokens)}

    @cached_property
    def byte_ids(self) -> np.ndarray:
        return np.array([self.ids[bytes([b])] for b in range(256)], np.int32)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id each pair merges into, which is also its rank; a large number if none."""
        keys = _keys(left, right)
        at = _slot(keys, len(self.slots))
        found = self.slots[at]
        out = np.where(found == keys, self.merged[at], _NONE)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        for _ in range(self.probes):
            if not len(open_):
                break
            at[open_] = (at[open_] + 1) & (len(self.slots) - 1)
            found = self.slots[at[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.merged[at[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out


def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.where((left < 0) | (right < 0), np.int64(-2), (left.astype(np.int64) << 32) | right)


def _slot(keys: np.ndarray, size: int) -> np.ndarray:
    mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - size.bit_length() + 1)).astype(np.int64)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a file with one base64 byte string and its rank per line; ranks count up from 0."""
    with open(path, "rb") as lines:
        ranked = [line.split() for line in lines if line.strip()]
    tokens = [base64.b64decode(token) for token, _ in sorted(ranked, key=lambda x: int(x[1]))]
    ids = {token: i for i, token in enumerate(tokens)}
    pairs = [
        (ids[token[:cut]], ids[token[cut:]], i)
        for i, token in enumerate(tokens)
        for cut in range(1, len(token))
        if token[:cut] in ids and token[cut:] in ids
    ]
    left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
    return _hashed(tokens, _keys(left, right), merged.astype(np.int32))


def _hashed(tokens: list[bytes], keys: np.ndarray, merged: np.ndarray) -> Vocabulary:
    size = 1 << (4 * len(keys) + 2).bit_length()
    slots, values = np.full(size, -1, np.int64), np.zeros(size, np.int32)
    left, at, probes = np.arange(len(keys)), _slot(keys, size), 0
    while len(left):
        free = slots[at[left]] < 0
        slots[at[left[free]]] = keys[left[free]]
        # Of several keys for one free slot the last one written has it.
        won = slots[at[left]] == keys[left]
        values[at[left[won]]] = merged[left[won]]
        left = left[~won]
        at[left] = (at[left] + 1) & (size - 1)
        probes += 1
    return Vocabulary(tokens, slots, values, probes)


def encode_words(words: list[bytes], vocabulary: Vocabulary) -> Encoded:
    """The ids of each byte string, merged on its own; one that is a token stays whole."""
    whole = np.fromiter((vocabulary.ids.get(word, -1) for word in words), np.int32, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    rows, found = [np.flatnonzero(whole >= 0)], [(whole[whole >= 0], np.ones((whole >= 0).sum(), np.int64))]
    for i in np.flatnonzero((whole < 0) & (lengths > _MATRIX_BYTES)):
        ids = _merge_long(words[i], vocabulary)
        rows.append(np.array([i]))
        found.append((ids, np.array([len(ids)])))
    todo = np.flatnonzero((whole < 0) & (lengths > 0) & (lengths <= _MATRIX_BYTES))
    todo = todo[np.argsort(lengths[todo], kind="stable")]
    while len(todo):
        # Rows from over half of the longest length to the longest, as many as fit.
        longest = lengths[todo[-1]]
        start = max(np.searchsorted(lengths[todo], longest // 2, "right"), len(todo) - _MATRIX_CELLS // longest, 0)
        for done, encoded in _merge_matrix(todo[start:], words, lengths[todo[start:]], vocabulary):
            rows.append(done)
            found.append(encoded)
        todo = todo[:start]
    empty = np.flatnonzero(lengths == 0)
    rows.append(empty)
    found.append((np.empty(0, np.int32), np.zeros(len(empty), np.int64)))
    ids, sizes = (np.concatenate(x) for x in zip(*found))
    return take((ids, sizes), np.argsort(np.concatenate(rows)))


def _merge_matrix(
    rows: np.ndarray, words: list[bytes], lengths: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, Encoded]]:
    """Merge one bucket of words; yields the rows that are done after each round."""
    ids = np.full((len(rows), lengths.max()), -1, np.int32)
    ids[np.arange(ids.shape[1]) < lengths[:, None]] = vocabulary.byte_ids[
        np.frombuffer(b"".join([words[i] for i in rows]), np.uint8)
    ]
    ranks = vocabulary.merge(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
    while len(ids):
        at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(ids), np.int64)
        best = ranks[np.arange(len(ids)), at] if ranks.shape[1] else np.full(len(ids), _NONE)
        done = best == _NONE
        if done.any():
            used = ids[done] >= 0
            yield rows[done], (ids[done][used], used.sum(axis=1))
            rows, ids, ranks, at, best = (x[~done] for x in (rows, ids, ranks, at, best))
            if not len(ids):
                return
        every = np.arange(len(ids))
        ids[every, at] = best
        # Take out the right half of each merged pair, in both matrices.
        ids = _without(ids, at + 1)
        ranks = _without(ranks, np.minimum(at + 1, ranks.shape[1] - 1))
        for side in (at - 1, at):
            near = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
            ranks[near, side[near]] = vocabulary.merge(ids[near, side[near]], ids[near, side[near] + 1])


def _without(matrix: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Each row without the cell in its given column."""
    keep = np.arange(matrix.shape[1]) != column[:, None]
    return matrix[keep].reshape(len(matrix), -1)


def _merge_long(word: bytes, vocabulary: Vocabulary) -> np.ndarray:
    """The same merges in the same order for one long word, with a heap of its pairs."""
    ids = vocabulary.byte_ids[np.frombuffer(word, np.uint8)].tolist()
    after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    tokens, known = vocabulary.tokens, vocabulary.ids
    heap = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < len(ids):
            rank = known.get(tokens[ids[i]] + tokens[ids[after[i]]])
            if rank is not None:
                heapq.heappush(heap, (rank, i, ids[i], ids[after[i]]))

    for i in range(len(ids) - 1):
        offer(i)
    while heap:
        rank, i, left, right = heapq.heappop(heap)
        j = after[i]
        if ids[i] != left or j >= len(ids) or ids[j] != right:
            continue  # one of the two has merged since
        ids[i], ids[j] = rank, -1
        after[i] = after[j]
        if after[i] < len(ids):
            before[after[i]] = i
        offer(before[i])
        offer(i)
    return np.array([x for x in ids if x >= 0], np.int32)


def encode_chunks(chunks: list[str], vocabulary: Vocabulary, pattern: regex.Pattern) -> Encoded:
    """The ids of each string: split by the pattern, every distinct match encoded once."""
    distinct: dict[str, int] = {}
    order, n_words = [], np.ones(len(chunks), np.int64)
    for i, chunk in enumerate(chunks):
        if chunk[1:].isalpha() and (chunk[0] == " " or chunk[0].isalpha()):
            order.append(distinct.setdefault(chunk, len(distinct)))  # one match, the usual case
        else:
            words = pattern.findall(chunk)
            order += [distinct.setdefault(word, len(distinct)) for word in words]
            n_words[i] = len(words)
    ids, lengths = take(encode_words([word.encode() for word in distinct], vocabulary), np.array(order, np.int64))
    sums = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(n_words)])]
    return ids, np.diff(sums)


def _id_lists(texts: pa.Array, cache: ChunkCache) -> pa.Array:
    lists = [pa.array([], pa.list_(pa.int32()))]
    for ids, lengths in cache.encode_texts(texts.to_pylist()):
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        lists.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())))
    return pa.concat_arrays(lists)


def _joined_bytes(lists: pa.Array, tokens: list[bytes]) -> pa.Array:
    offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
    joined = [b"".join(map(tokens.__getitem__, flat[start:end].tolist())) for start, end in zip(offsets, offsets[1:])]
    return pa.array(joined, pa.binary())


def _new_cache(vocabulary: Vocabulary) -> ChunkCache:
    pattern = regex.compile(SPLIT_PATTERN)
    return ChunkCache(lambda chunks: encode_chunks(chunks, vocabulary, pattern))


def text_to_ids(spark: SparkSession, text: Column, vocabulary: Vocabulary) -> Column:
    """The token ids of a text as ``array<int>``; null and empty texts have none.

    The vocabulary is broadcast: a few megabytes, whatever the size of the corpus.
    """
    shared = spark.sparkContext.broadcast(vocabulary)
    caches: list[ChunkCache] = []

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        if not caches:
            caches.append(_new_cache(shared.value))
        return _id_lists(texts, caches[0])

    return encode(text)


def ids_to_bytes(spark: SparkSession, ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that token ids stand for; null counts as no ids."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return _joined_bytes(lists, shared.value.tokens)

    return decode(F.coalesce(ids, F.array().cast("array<int>")))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id column, a text's token ids as ``ids``, and the bytes ``decoded`` from them.

    The same as :func:`text_to_ids` and :func:`ids_to_bytes` in one pass, with one set of Python workers
    and a few rows at a time, which takes far less memory.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _new_cache(shared.value)
        for part in few_rows(batches):
            ids = _id_lists(part.column("text"), cache)
            decoded = _joined_bytes(ids, shared.value.tokens)
            yield pa.RecordBatch.from_arrays([part.column("id"), ids, decoded], [id_col, "ids", "decoded"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(convert, f"`{id_col}` {id_type}, ids array<int>, decoded binary")
