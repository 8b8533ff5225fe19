"""Exact duplicates: documents whose texts are equal up to runs of white space.

Copies are combined where they lie, then by digest and salt, then by digest alone.
A group of any size so reaches its last reducer as at most :data:`SALTS` rows. Every
stage groups by the content itself beside the digest, so texts are compared whole and
a digest shared by different texts would merge nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.llm.storage import stored

SALTS = 16


def normalised(text):
    """``text`` with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(content):
    """The SHA-256 of ``content`` in UTF-8."""
    return F.sha2(F.encode(content, "UTF-8"), 256)


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs (doc_id, text)``: its group of equal texts.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. ``keep_id`` is the
    smallest ``doc_id`` among equal texts. Null and empty texts are equal to each other.
    Repeated rows count each; a row without ``doc_id`` counts but is never the one kept,
    unless no row of its group has an id: then ``keep_id`` is null and ``kept`` is false.
    Other columns are ignored, and an empty table gives an empty result.
    """
    content = docs.select("doc_id", normalised(F.col("text")).alias("content"))
    content = content.withColumn("digest", text_digest("content"))
    placed = content.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(SALTS)))
    salted = placed.groupBy("salt", "digest", "content").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n"))
    whole = salted.groupBy("digest", "content").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    check = F.xxhash64("content").alias("check")
    groups = whole.select("digest", check, "keep_id", "group_size")
    rows = content.select("doc_id", "digest", check)
    return rows.join(groups, ["digest", "check"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of equal texts, one with the smallest ``doc_id``.

    All columns stay. A row without ``doc_id`` cannot be named as a copy and stays. Of different
    texts that share a ``doc_id`` only those go that are copies themselves.
    """
    key = ["doc_id", "text_sha256"]
    named = exact_groups(docs).where("doc_id is not null").groupBy(*key)
    named = named.agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
    several = stored(named.where("n > 1 or not kept"), "exact_copies")
    rows = docs.select("doc_id", text_digest(normalised(F.col("text"))).alias("text_sha256"), F.struct("*").alias("row"))
    single = rows.join(several.select(*key), key, "left_anti")
    first = rows.join(several.where("kept").select(*key), key, "left_semi").dropDuplicates(key)
    return single.select("row.*").unionAll(first.select("row.*"))
