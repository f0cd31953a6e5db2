"""The corpus operators applied to whole tables, ``(spark, root) -> DataFrame``.

``root`` holds ``documents``, ``pages``, ``conversations``, ``embeddings`` and ``labels`` as
``<name>.parquet``.  Texts and token ids are returned as digests, which are small enough to
compare between runs; the operators themselves return the full output.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    byte_bpe,
    chat_windows,
    exact_duplicates,
    merkle_manifest,
    minhash_duplicates,
    near_duplicates,
    packing,
    page_text,
    phrase_mining,
    secret_scan,
    token_files,
    top_k_search,
    toxicity,
)
from shoplens.session import run_dir
from shoplens.sources.tables import read_table

# Credentials of these kinds are reported with counts of their own.
BASE_KINDS = ("assign", "access", "hex")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates.find_near_duplicates(read_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share four fifths of their two-word shingles, and which of each component stays."""
    return minhash_duplicates.find_similar_documents(read_table(spark, root, "documents"), shingle_words=2)


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest id."""
    return exact_duplicates.find_exact_duplicates(read_table(spark, root, "documents"), keep="largest")


def byte_bpe_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = byte_bpe.read_vocabulary(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    converted = byte_bpe.encode_and_decode(read_table(spark, root, "documents"), vocabulary)
    return converted.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, root, "pages")
    texts = pages.select("page_id", "url", page_text.extract_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def held_out(doc_id: Column) -> Column:
    """Whether labels of a document are kept back from learning: one id in three."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held = held_out(F.col("doc_id"))
    model = toxicity.fit_toxicity(docs, labels, ~held)
    scored = docs.select("doc_id", held.alias("held_out"), toxicity.toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def chat_window_digests(conversations: DataFrame) -> DataFrame:
    """Cut ``conversations`` into training windows, read them back, and digest each one."""
    windows = chat_windows.chat_windows(conversations)
    read = chat_windows.read_windows(windows)
    sizes = windows.groupBy("conv_id").agg(F.sum(F.length("text")).cast("long").alias("formatted_chars"))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("loss_texts", "")
    return read.join(sizes, read["conv_id"].eqNullSafe(sizes["conv_id"])).select(
        read["conv_id"],
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence and offset that every piece of every document is packed at."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials found in every document, as ``kind:start:end`` and counted by kind."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(kind) for kind in BASE_KINDS],
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def stored_token_ids(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files, read them back, and digest each document's ids."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        tokenizer = file.read()
    path = run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), path, tokenizer)
    stored = token_files.read_token_files(spark, path, packed=True)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches, by inner product, of every vector whose id is divisible by 20."""
    vectors = read_table(spark, root, "embeddings")
    whole = vectors.select("vec_id", top_k_search.quantize(F.col("embedding")).alias("vector"))
    found = top_k_search.top_k_inner_products(whole, F.col("vec_id") % 20 == 0)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proofs of all documents, and whether they show a changed text.

    In one document of five the capital letters A-Z are turned into small ones after the manifest
    is built.  ``verified`` tells whether the document, as it is then, still leads to the root.
    """
    docs = read_table(spark, root, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = merkle_manifest.row_digest(*others, F.col("text"))
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    current = F.when(changed, merkle_manifest.row_digest(*others, lowered)).otherwise(leaf)
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), current.alias("current"))
    manifest = merkle_manifest.merkle_manifest(leaves, "leaf", "source", "doc_id")
    return manifest.select(
        "row.doc_id",
        "row.leaf",
        "subroot",
        "root",
        merkle_manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        merkle_manifest.folded_root(F.col("row.current"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    found = phrase_mining.find_collocations(read_table(spark, root, "documents"))
    return found.withColumn("rank", F.col("rank").cast("int"))
