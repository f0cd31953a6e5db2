"""Token ids of a corpus in Huffman-coded block files.

A stored corpus is a folder with two Parquet datasets:

- ``blocks``: one row per block of whole documents, in ascending order of document id over
  ``part`` and ``block``.  It holds the documents' ids and lengths, the number of token ids
  before it in its part, the packed codes of its token ids, and the bit offset of every
  64th of them, from which a reader can start.
- ``code``: the code length of every token id.  The canonical code follows from it.

Codes come from the counts of all ids in the corpus and have 16 bits at most.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm import huffman
from shoplens.llm.word_chunks import Encoded, distinct_chunks, take
from shoplens.session import remove_run_dir, run_dir

# A block is closed after the document that brings it to so many token ids.
BLOCK_TOKENS = 1 << 16
# Bytes of texts tokenized in one go, and of them those given to the whole tokenizer at once; both bound memory.
SLICE_BYTES = 1 << 24
_WHOLE_BYTES = 1 << 21
# Chunks put into one string for the tokenizer, and pieces put into one for its model.
_JOINED = 10_000
_JOINED_PIECES = 30
_ONE_WORD = re.compile(r" ?\S+")
# Byte-level tokenizers part letters, marks (but apostrophes) and line ends, so chunks of these alone can be cut there.
_LETTERS, _MARKS = "[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁҊ-ԣ]+", r"[!-&(-/:-@\[-`{-~]+"
_PLAIN_CHUNK = rf"\A ?{_LETTERS}(?:{_MARKS})?(?:\n{_LETTERS}(?:{_MARKS})?)*\z"
_PIECE = re.compile(f" ?{_LETTERS}|{_MARKS}|\n|\0")
# Stands for the byte 255, which no UTF-8 text holds, so it can part the pieces given to a model.
_BETWEEN = "ÿ"


def tokenize(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``ids``, what a byte-level tokenizer gives each text, packed as 16-bit integers.

    Special tokens are neither added nor recognised; null and empty texts have no ids.
    ``tokenizer_json`` is the content of a tokenizer file with up to 65,536 ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_chunks = _chunk_encoder(shared.value)
        for batch in batches:
            for start, n in _slices(batch.column("text"), SLICE_BYTES):
                part = batch.slice(start, n)
                packed = _packed_ids(part.column("text"), encode_chunks)
                yield pa.RecordBatch.from_arrays([part.column("id"), packed], ["id", "ids"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, f"id {texts.schema['id'].dataType.simpleString()}, ids binary")


def _slices(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Start and number of texts in slices of about ``size`` bytes, or of one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // size, prepend=-1))
    return zip(starts, np.diff(starts, append=len(texts)))


def _packed_ids(texts: pa.Array, encode_chunks: Callable[[pa.Array], Encoded]) -> pa.Array:
    """The packed ids of each text, every distinct chunk encoded once."""
    chunks, which, ends = distinct_chunks(texts)
    ids, lengths = encode_chunks(chunks)
    # Taking the chunks' packed ids in the order of the texts puts those of a text side by side.
    in_order = _binaries(pa.py_buffer(ids.astype("<u2")), 2 * np.cumsum(lengths)).take(pa.array(which))
    _, offsets, data = in_order.buffers()
    return _binaries(data, np.frombuffer(offsets, np.int32)[ends])


def _binaries(data: pa.Buffer, ends: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(np.append(0, ends).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, data])


@lru_cache(maxsize=1)
def _chunk_encoder(tokenizer_json: str) -> Callable[[pa.Array], Encoded]:
    """Encodes an array of chunks; kept, because reading a tokenizer takes long."""
    # A task has one core; the library would otherwise start a thread for each of the machine's.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    (line_end,) = tokenizer.encode("\n", add_special_tokens=False).ids

    def ids(texts: list[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_any(chunks: list[str]) -> Encoded:
        # Single words are encoded many at a time, one per line: a call for each costs more.
        alone = np.fromiter((_ONE_WORD.fullmatch(chunk) is None for chunk in chunks), bool, len(chunks))
        single = np.flatnonzero(~alone)
        found, lengths = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for at in range(0, len(single), _JOINED):
            (joined,) = ids(["\n".join([chunks[i] for i in single[at : at + _JOINED]]) + "\n"])
            joined = np.array(joined)
            ends = np.flatnonzero(joined == line_end)
            found.append(joined[joined != line_end])
            lengths.append(np.diff(ends, prepend=-1) - 1)
        rest = np.flatnonzero(alone)
        for own in ids([chunks[i] for i in rest]):
            found.append(np.array(own, np.int64))
            lengths.append(np.array([len(own)]))
        encoded = np.concatenate(found), np.concatenate(lengths)
        return take(encoded, np.argsort(np.concatenate([single, rest])))

    def encode_whole(chunks: pa.Array) -> Encoded:
        encoded = [encode_any(_strings(chunks.slice(*part))) for part in _slices(chunks, _WHOLE_BYTES)]
        return tuple(map(np.concatenate, zip(*encoded))) if encoded else encode_any([])

    if not _cuts_plainly(json.loads(tokenizer_json)):
        return encode_whole
    encode_pieces = _piece_encoder(tokenizer.model)

    def encode(chunks: pa.Array) -> Encoded:
        is_plain = pc.match_substring_regex(chunks, _PLAIN_CHUNK)
        is_other = pc.invert(is_plain)
        first = encode_pieces(_strings(chunks.filter(is_plain)))
        second = encode_whole(chunks.filter(is_other))
        encoded = np.concatenate([first[0], second[0]]), np.concatenate([first[1], second[1]])
        return take(encoded, np.argsort(np.argsort(is_other.to_numpy(zero_copy_only=False), kind="stable")))

    return encode


def _strings(array: pa.Array) -> list[str]:
    return array.to_numpy(zero_copy_only=False).tolist()


def _cuts_plainly(tokenizer: dict) -> bool:
    """Whether a tokenizer file describes byte-level BPE with the usual split and nothing around it."""
    split, model = tokenizer.get("pre_tokenizer") or {}, tokenizer["model"]
    unusual = ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unusual))
        and _BETWEEN in model["vocab"]
        and not any(_BETWEEN in merge for merge in model["merges"])
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space", True)
        and not tokenizer.get("normalizer")
        and not tokenizer.get("post_processor")
        and not tokenizer.get("truncation")
        and not tokenizer.get("padding")
        and all(token["special"] for token in tokenizer.get("added_tokens", []))
    )


def _byte_symbols() -> str:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer; 0 stays."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    symbols = "".join(chr(byte if byte in visible else next(others)) for byte in range(256))
    return "\0" + symbols[1:]


def _piece_encoder(model) -> Callable[[list[str]], Encoded]:
    """Encodes chunks that match ``_PLAIN_CHUNK``, each of their distinct pieces once.

    The pieces go straight to the tokenizer's model: most of the time of a whole call is spent on
    finding them and on keeping track of their places in the text.
    """
    symbols, id_of = _byte_symbols(), attrgetter("id")
    (between,) = map(id_of, model.tokenize(_BETWEEN))

    def encode(chunks: list[str]) -> Encoded:
        if not chunks:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        # The byte 0 ends a chunk and has no ids.
        pieces = pa.array(_PIECE.findall("\0".join(chunks) + "\0"), pa.string()).dictionary_encode()
        which, words = pieces.indices.to_numpy(), _strings(pieces.dictionary)
        end = words.index("\0")
        words[end] = ""
        words = codecs.charmap_decode("\0".join(words).encode(), "strict", symbols)[0].split("\0")
        # One call for some pieces costs less than one for each.
        joined = (_BETWEEN.join([*words[i : i + _JOINED_PIECES], ""]) for i in range(0, len(words), _JOINED_PIECES))
        found = np.fromiter(map(id_of, chain.from_iterable(map(model.tokenize, joined))), np.int64)
        lengths = np.diff(np.flatnonzero(found == between), prepend=-1) - 1
        ids, per_piece = take((found[found != between], lengths), which)
        return ids, np.diff(np.cumsum(per_piece)[which == end], prepend=0)

    return encode


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenize all documents and write them below ``path``, a folder that doesn't exist yet.

    Every document gets ``end_id`` after its own ids, so an empty or null text is stored as
    that one id.  Rows that repeat an id are stored one after another.  A null id comes first.
    """
    spark = docs.sparkSession
    packed = tokenize(docs, tokenizer_json, id_col, text_col)
    # Tokenized once: the codes need all counts before the first block can be written.
    scratch = run_dir(spark, "token-ids")
    packed.write.option("compression", "zstd").parquet(scratch)
    packed = spark.read.schema(packed.schema).parquet(scratch)

    lengths = huffman.code_lengths(_count_ids(packed, end_id))
    shared = spark.sparkContext.broadcast(lengths)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, part, block = huffman.Code(shared.value).codes, TaskContext.get().partitionId(), 0
        doc_ids, tokens, held, before = [], [], 0, 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("id"), batch.column("ids")):
                own = np.append(np.frombuffer(ids.as_buffer(), "<u2"), np.uint16(end_id))
                doc_ids.append(doc_id.as_py())
                tokens.append(own)
                held += len(own)
                if held >= BLOCK_TOKENS:
                    yield _block(part, block, before, doc_ids, tokens, codes, shared.value)
                    doc_ids, tokens, held, before, block = [], [], 0, before + held, block + 1
        if tokens:
            yield _block(part, block, before, doc_ids, tokens, codes, shared.value)

    schema = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("block", T.IntegerType()),
            T.StructField("before", T.LongType()),
            T.StructField("doc_ids", T.ArrayType(packed.schema["id"].dataType)),
            T.StructField("doc_tokens", T.ArrayType(T.LongType())),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("checkpoints", T.ArrayType(T.LongType())),
            T.StructField("bits", T.BinaryType()),
        ]
    )
    ordered = packed.repartitionByRange("id").sortWithinPartitions("id", "ids")
    ordered.mapInArrow(to_blocks, schema).write.parquet(f"{path}/blocks")
    spark.createDataFrame(
        [(i, int(n)) for i, n in enumerate(lengths)], "token_id int, code_bits int"
    ).coalesce(1).write.parquet(f"{path}/code")
    remove_run_dir(spark, scratch)


def _block(
    part: int, block: int, before: int, doc_ids: list, tokens: list, codes: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    bits, checkpoints = huffman.encode(np.concatenate(tokens), codes, lengths)
    own = [len(t) for t in tokens]
    return pa.RecordBatch.from_pydict(
        {
            "part": pa.array([part], pa.int32()),
            "block": pa.array([block], pa.int32()),
            "before": pa.array([before], pa.int64()),
            "doc_ids": [doc_ids],
            "doc_tokens": pa.array([own], pa.list_(pa.int64())),
            "n_tokens": pa.array([sum(own)], pa.int64()),
            "checkpoints": pa.array([checkpoints], pa.list_(pa.int64())),
            "bits": pa.array([bits], pa.binary()),
        }
    )


def _count_ids(packed: DataFrame, end_id: int) -> np.ndarray:
    """How often each id occurs; every task counts its own rows first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u2")
            counts += np.bincount(ids, minlength=len(counts))
            counts[end_id] += batch.num_rows
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"token_id": used, "n": counts[used]})

    totals = packed.select("ids").mapInArrow(count, "token_id long, n long").groupBy("token_id").agg(F.sum("n"))
    counts = np.zeros(1 << 16, np.int64)
    for token_id, n in totals.collect():  # at most one row per id of the tokenizer
        counts[token_id] = n
    return counts


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Every stored document: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the number of ids stored before the document, ``token_ids`` ends with the
    end id.  It is an array, or one binary value of little-endian 32-bit integers if ``packed``,
    which Spark moves much faster.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    lengths = np.zeros(1 << 16, np.uint8)
    for token_id, bits in spark.read.parquet(f"{path}/code").collect():
        lengths[token_id] = bits
    shared = spark.sparkContext.broadcast(lengths)

    # One row per file, so the totals of all files before each are small whatever they hold.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))

    def to_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, widths = huffman.Code(shared.value).table()
        for batch in batches:
            for row in range(batch.num_rows):
                at = {name: batch.column(name)[row] for name in batch.schema.names}
                own = at["doc_tokens"].values.to_numpy()
                ids = huffman.decode(
                    at["bits"].as_py(), at["checkpoints"].values.to_numpy(), int(own.sum()), symbols, widths
                )
                ends = np.cumsum(own)
                if packed:
                    token_ids = _binaries(pa.py_buffer(ids.astype("<u4")), 4 * ends)
                else:
                    offsets = pa.array(np.append(0, ends), pa.int32())
                    token_ids = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": at["doc_ids"].values,
                        "start": at["before_part"].as_py() + at["before"].as_py() + ends - own,
                        "n_tokens": own,
                        "token_ids": token_ids,
                    }
                )

    schema = T.StructType(
        [
            T.StructField("doc_id", blocks.schema["doc_ids"].dataType.elementType),
            T.StructField("start", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("token_ids", T.BinaryType() if packed else T.ArrayType(T.IntegerType())),
        ]
    )
    return blocks.join(F.broadcast(parts), "part").mapInArrow(to_docs, schema)
