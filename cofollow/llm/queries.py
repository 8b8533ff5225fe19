"""The operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads whole tables and returns one row per
document, conversation turn or vector, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    fingerprints,
    language,
    line_dedup,
    near_dedup,
    packing,
    phrases,
    repeats,
    search,
    secrets,
)
from cofollow.sources.tables import read_table


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its component of near duplicates."""
    return near_dedup.near_groups(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    coded = bpe.encode_texts(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _span_list(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    counts = [F.expr(f"size(filter(base, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in secrets.KINDS]
    return found.select("doc_id", *counts, F.sha2(_span_list("base"), 256).alias("base_sha256"), _span_list("found").alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw a quarter of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of near duplicates and its component of them."""
    return embedding_dedup.vector_groups(read_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 4096 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The places of ``docs`` in training sequences, with checksums of their tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = packing.token_pieces(docs, os.path.join(folder, "word_bpe_49k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that stand elsewhere."""
    left = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines that resemble an earlier one."""
    left = line_dedup.remove_similar_lines(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand phrases of each language whose words belong together most."""
    return phrases.set_phrases(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how like it is to an edited text's and to the next document's."""
    found = fingerprints.fingerprints(read_table(spark, data_dir, "documents"))
    text = {c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")}
    return found.withColumns(text)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
