"""Daily refresh jobs over the data folder's tables, each keeping a store current.

Each call takes a store folder (a fresh one under ``spark.checkpoint.dir`` when
none is given), applies every batch not yet committed there and returns the
stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cofollow.jobs import graph as graph_sql
from cofollow.jobs import text as text_sql
from cofollow.plans import refresh as RF
from cofollow.sources.tables import read_table
from cofollow.workdir import fresh_dir


def merge_follow_edges(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The deduplicated edge table with each edge's earliest follow and ingest times."""
    path = store or fresh_dir(spark, "edge_store")
    return RF.merge_follow_batches(spark, read_table(spark, data_dir, "follow_edges"), path)


def refresh_word_count(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The stored post word counts after merging every posting day."""
    path = store or fresh_dir(spark, "word_count_store")
    return RF.merge_word_count_batches(spark, read_table(spark, data_dir, "posts"), path)


def refresh_recommendations(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The stored who-to-follow table after applying every ingest day."""
    path = store or fresh_dir(spark, "recommendation_store")
    return RF.refresh_recommendation_batches(spark, read_table(spark, data_dir, "follow_edges"), path)


# DuckDB statements over the same tables, stating each job's final table as SQL.
# Tests run them as views named after the tables and compare results.

MERGE_FOLLOW_EDGES_SQL = """SELECT follower_id, followee_id,
       min(followed_at) AS first_followed_at, min(ingested_at) AS first_ingested_at
FROM follow_edges WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL GROUP BY 1, 2"""

REFRESH_WORD_COUNT_SQL = text_sql.WORD_COUNT_SQL

REFRESH_RECOMMENDATIONS_SQL = graph_sql.WHO_TO_FOLLOW_SQL
