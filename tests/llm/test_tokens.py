"""Token ids against the public tokenizer libraries, and exact round trips."""

import base64
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import byte_bpe, huffman, token_files, word_chunks
from shoplens.session import run_dir

FOLDER = os.environ["TOKENIZER_DIR"]


def _texts():
    rnd = random.Random(1)
    texts = ["".join(rnd.choices("ab \n\t'stéß1.!  \U0001f600　", k=rnd.randrange(60))) for _ in range(400)]
    texts += [" ".join(rnd.choices(["The", "water", "unbelievable,", "naïve", "it's", "12,000"], k=50)) for _ in range(50)]
    texts += ["a" * 3000, "".join(rnd.choices("abcdefgh", k=5000)), " " * 700, "\n" * 600 + "x", None, "", "  a", "a  "]
    return texts + ["a \n b", "a  \n", "<|endoftext|> is plain text", "word " * 60_000]


def _docs(spark):
    rows = [(len(_texts()) - i, t, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_byte_bpe_gives_the_ids_of_the_library_and_the_text_back(spark):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    vocabulary = byte_bpe.read_vocabulary(path)
    encoded = _docs(spark).select("text", byte_bpe.text_to_ids(spark, F.col("text"), vocabulary).alias("ids"))
    rows = encoded.select("text", "ids", byte_bpe.ids_to_bytes(spark, F.col("ids"), vocabulary).alias("back")).collect()
    assert len(rows) == len(_texts())
    for text, ids, back in rows:
        assert ids == library.encode_ordinary(text or "")
        assert bytes(back) == (text or "").encode()


def test_stored_ids_are_those_of_the_library_in_order(spark):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json")) as file:
        content = file.read()
    library = Tokenizer.from_str(content)
    library.encode_special_tokens = True
    path = run_dir(spark, "test-token-files")
    token_files.write_token_files(_docs(spark), path, content)
    stored = sorted(token_files.read_token_files(spark, path).collect())
    start = 0
    for doc, text in zip(stored, reversed(_texts()), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (doc["start"], doc["n_tokens"], doc["token_ids"]) == (start, len(ids), ids)
        start += len(ids)


def test_an_empty_corpus_can_be_stored(spark):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json")) as file:
        content = file.read()
    path = run_dir(spark, "test-token-files")
    token_files.write_token_files(_docs(spark).limit(0), path, content)
    assert token_files.read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("kinds", [1, 2, 300, 50_000])
def test_codes_are_complete_short_and_reversible(kinds):
    rng = np.random.default_rng(kinds)
    ids = np.minimum(rng.zipf(1.3, 100_000) - 1, kinds - 1)
    counts = np.bincount(ids, minlength=kinds)
    lengths = huffman.code_lengths(counts)
    assert lengths.max() <= huffman.MAX_BITS
    assert sum(2.0 ** -int(n) for n in lengths if n) == (0.5 if kinds == 1 else 1)
    entropy = -(counts[counts > 0] * np.log2(counts[counts > 0] / len(ids))).sum()
    assert entropy <= (lengths * counts).sum() <= entropy + len(ids)
    code = huffman.Code(lengths)
    bits, checkpoints = huffman.encode(ids, code.codes, lengths)
    assert (huffman.decode(bits, checkpoints, len(ids), *code.table()) == ids).all()
    # A reader can start at any checkpoint.
    some = huffman.decode(bits, checkpoints[20:21], 64, *code.table())
    assert zlib.crc32(some.tobytes()) == zlib.crc32(ids[20 * 64 : 21 * 64].astype(np.int32).tobytes())


def test_texts_are_only_cut_at_spaces_between_visible_characters():
    assert word_chunks.chunks_of("x\ty\tz \u00a0 \u00a0 b") == ["x\ty\tz \u00a0 \u00a0 b"]
    assert word_chunks.chunks_of("a b\nc  d e") == ["a", "b\nc  d", "e"]
    assert word_chunks.chunks_of("a b\nc") == ["a", "b\nc"]


def test_packed_ids_are_those_of_the_arrays(spark):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json")) as file:
        content = file.read()
    path = run_dir(spark, "test-token-files")
    token_files.write_token_files(_docs(spark), path, content)
    arrays = {doc["doc_id"]: doc["token_ids"] for doc in token_files.read_token_files(spark, path).collect()}
    packed = token_files.read_token_files(spark, path, packed=True).collect()
    assert {doc["doc_id"]: np.frombuffer(doc["token_ids"], "<u4").tolist() for doc in packed} == arrays


def test_slices_hold_all_texts_and_few_bytes():
    # Invented texts.
    texts = pa.array(["a" * n if n % 5 else None for n in range(60)] + ["b" * 1000, "", "c"])
    parts = [texts.slice(*part).to_pylist() for part in token_files._slices(texts, 100)]
    assert sum(parts, []) == texts.to_pylist()
    assert all(sum(len(text or "") for text in part[1:]) <= 100 or len(part) == 1 for part in parts)


def test_distinct_chunks_give_the_texts_back():
    # Invented texts: usual and unusual spaces, empty and missing ones.
    texts = ["a b a", None, " a  b", "", "b", "a\t b a", "a b\nc", "x\u3000y z"]
    chunks, which, ends = word_chunks.distinct_chunks(pa.array(texts))
    in_order = chunks.take(pa.array(which)).to_pylist()
    assert ["".join(in_order[a:b]) for a, b in zip([0, *ends], ends)] == [text or "" for text in texts]


def test_many_words_share_a_call_of_the_model():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        library = Tokenizer.from_str(file.read())
    asked = []

    class Model:
        def tokenize(self, words):
            asked.append(words)
            return library.model.tokenize(words)

    # Invented chunks.
    chunks = [f" {a}{b}{mark}" for a in "abcdefgh" for b in "stuvwxyz" for mark in ("", "!", "_$")] * 2
    ids, lengths = token_files._piece_encoder(Model())(chunks)
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == [
        x.ids for x in library.encode_batch(chunks, add_special_tokens=False)
    ]
    words = [word for call in asked for word in call.split("ÿ") if word]
    assert len(words) == len(set(words)) == 66
    assert len(asked) < 10


def test_plain_words_go_to_the_model_once():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        library = Tokenizer.from_str(file.read())
    asked = []

    class Model:
        def tokenize(self, word):
            asked.append(word)
            return library.model.tokenize(word)

    # Invented chunks.
    chunks = [" naïve", " naïve,", "naïve.\nNaïve?!", " Ёлка;", " Ёлка", "a\nb\nc."]
    ids, lengths = token_files._piece_encoder(Model())(chunks)
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == [
        x.ids for x in library.encode_batch(chunks, add_special_tokens=False)
    ]
    assert len(asked) == len(set(asked))
