"""Streaming jobs over the data folder: each reads its table as a stream until caught up.

Outputs and checkpoints go to fresh folders under ``spark.checkpoint.dir``;
each job returns its output table once the stream has processed every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cofollow.jobs import graph as graph_sql
from cofollow.jobs import text as text_sql
from cofollow.plans.refresh import read_recommendations
from cofollow.streaming import streams as S
from cofollow.workdir import fresh_dir


def _source(data_dir: str, name: str) -> str:
    # The file stream source treats a plain path as a folder; a one-name glob
    # lets it read a table stored either as a single file or as a folder.
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def streaming_distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct follow once, emitted when first seen."""
    base = fresh_dir(spark, "stream_distinct_edges")
    query = S.distinct_edges_stream(spark, _source(data_dir, "follow_edges"), f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/out")


def streaming_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct followers per account, kept current while follow rows stream in."""
    base = fresh_dir(spark, "stream_follower_counts")
    query = S.follower_counts_stream(spark, _source(data_dir, "follow_edges"), f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    return S.read_counts(spark, f"{base}/out", ["account_id"], "account_id bigint, n_followers bigint")


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies kept current while posts stream in."""
    base = fresh_dir(spark, "stream_word_count")
    query = S.word_count_stream(spark, _source(data_dir, "posts"), f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    return S.read_counts(spark, f"{base}/out", ["word"], "word string, n bigint")


def streaming_who_to_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who-to-follow kept current while follow rows stream in."""
    base = fresh_dir(spark, "stream_who_to_follow")
    query = S.who_to_follow_stream(spark, _source(data_dir, "follow_edges"), f"{base}/store", f"{base}/checkpoint")
    query.awaitTermination()
    return read_recommendations(spark, f"{base}/store")


# DuckDB statements stating each stream's final output table as SQL.
# Tests run them as views named after the tables and compare results.

STREAMING_DISTINCT_EDGES_SQL = graph_sql.DISTINCT_EDGES_SQL

STREAMING_FOLLOWER_COUNTS_SQL = graph_sql.FOLLOWER_COUNTS_SQL

STREAMING_WORD_COUNT_SQL = text_sql.WORD_COUNT_SQL

STREAMING_WHO_TO_FOLLOW_SQL = graph_sql.WHO_TO_FOLLOW_SQL
