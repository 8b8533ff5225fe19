"""Streaming jobs over follow rows and posts.

Sources are folders (or files) of Parquet rows read with ``readStream``; each
new file becomes part of a micro-batch, oldest first. No row is ever dropped
for lateness: distinct edges and counts do not depend on event time, so there
is no watermark, and the deduplication state keeps every key seen. That state
lives in RocksDB on the executors' local disks and is checkpointed with the
query, so it is not bounded by executor memory and survives a restart.

Outputs:

* distinct edges: a Parquet file sink in append mode; the sink's own log makes
  each micro-batch's files visible exactly once.
* counts and recommendations: upsert logs (see :mod:`cofollow.sources.commits`)
  written from ``foreachBatch`` under the micro-batch id, so a batch replayed
  after a failure finds its version committed and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cofollow.functions.text import tokenize
from cofollow.plans.refresh import apply_edge_batch
from cofollow.sources import commits as C

FOLLOW_SCHEMA = "follower_id bigint, followee_id bigint, followed_at timestamp, ingested_at timestamp, client string"
POST_SCHEMA = "post_id bigint, author_id bigint, posted_at timestamp, lang string, body string"

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prefer_rocksdb(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session chose a provider."""
    current = spark.conf.get(STATE_PROVIDER, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)


def read_follow_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Follow rows as a stream; rows with a null end are skipped."""
    reader = spark.readStream.schema(FOLLOW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source).where(F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull())


def read_post_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Posts as a stream."""
    reader = spark.readStream.schema(POST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(writer, checkpoint: str, until_caught_up: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
    return writer.start()


def distinct_edges_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    until_caught_up: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each distinct follow to ``output`` the first time it arrives."""
    _prefer_rocksdb(spark)
    edges = read_follow_stream(spark, source, files_per_batch).select("follower_id", "followee_id").dropDuplicates(
        ["follower_id", "followee_id"]
    )
    writer = edges.writeStream.format("parquet").outputMode("append").option("path", output)
    return _start(writer, checkpoint, until_caught_up)


def _upsert_sink(root: str, keys: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        C.write_upserts(batch.sparkSession, root, int(batch_id), batch, keys)

    return write


def follower_counts_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    until_caught_up: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep ``account_id -> n_followers`` (distinct followers so far) in an upsert log at ``output``."""
    _prefer_rocksdb(spark)
    counts = (
        read_follow_stream(spark, source, files_per_batch)
        .select("follower_id", "followee_id")
        .dropDuplicates(["follower_id", "followee_id"])
        .groupBy(F.col("followee_id").alias("account_id"))
        .agg(F.count(F.lit(1)).alias("n_followers"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_upsert_sink(output, ["account_id"]))
    return _start(writer, checkpoint, until_caught_up)


def word_count_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    until_caught_up: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep ``word -> n`` over every arriving post in an upsert log at ``output``."""
    _prefer_rocksdb(spark)
    counts = (
        read_post_stream(spark, source, files_per_batch)
        .select(F.explode(tokenize("body")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_upsert_sink(output, ["word"]))
    return _start(writer, checkpoint, until_caught_up)


def who_to_follow_stream(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    k: int = 10,
    until_caught_up: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep each user's top-``k`` list current in ``store`` as follow rows arrive.

    Every micro-batch goes through :func:`cofollow.plans.refresh.apply_edge_batch`,
    which rescores only pairs that new follows change and rewrites only changed lists.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_edge_batch(batch.sparkSession, store, batch, int(batch_id), k)

    writer = read_follow_stream(spark, source, files_per_batch).writeStream.foreachBatch(apply)
    return _start(writer, checkpoint, until_caught_up)


def read_counts(spark: SparkSession, output: str, keys: list[str], schema: str) -> DataFrame:
    """The current table of a counts upsert log."""
    return C.read_upserts(spark, output, keys, schema)

