"""Operators over the edge table ``(follower_id, followee_id)``.

A follow table as delivered is a bag: rows repeat, the same edge is re-followed
later, and a deleted target leaves a null followee. :func:`distinct_edges` turns
it into the graph as a set, which every other operator takes as input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOLLOWER = "follower"
FOLLOWEE = "followee"


def clean_edges(follows: DataFrame, follower: str = "follower_id", followee: str = "followee_id") -> DataFrame:
    """Project a follow table to ``(follower_id, followee_id)``, dropping rows with a null end."""
    return follows.where(F.col(follower).isNotNull() & F.col(followee).isNotNull()).select(
        F.col(follower).alias("follower_id"), F.col(followee).alias("followee_id")
    )


def distinct_edges(follows: DataFrame, follower: str = "follower_id", followee: str = "followee_id") -> DataFrame:
    """The graph as a set: one row per distinct non-null follow.

    Self-follows and id 0 are ordinary edges. Spark plans this as a partial
    aggregate before the shuffle, so repeated deliveries collapse map-side.
    """
    return clean_edges(follows, follower, followee).distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """The transposed graph: every edge keyed by the account it points at."""
    return edges.select(F.col("followee_id").alias("follower_id"), F.col("follower_id").alias("followee_id"))


def tag_neighbors(edges: DataFrame) -> DataFrame:
    """Each edge at both ends, tagged with its direction, in one scan.

    ``(f, g)`` gives ``(g, f, 'follower')`` and ``(f, g, 'followee')``.
    """
    return edges.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("followee_id").alias("account_id"),
                    F.col("follower_id").alias("neighbor_id"),
                    F.lit(FOLLOWER).alias("relation"),
                ),
                F.struct(
                    F.col("follower_id").alias("account_id"),
                    F.col("followee_id").alias("neighbor_id"),
                    F.lit(FOLLOWEE).alias("relation"),
                ),
            )
        )
    )


def split_neighbors(neighbors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Back from tagged neighbors to edges.

    Returns ``(scoring_edges, followed_edges)``: the first from ``follower``
    rows (who follows each account, the input of pair scoring), the second from
    ``followee`` rows (what each account follows, the input of exclusion).
    """
    scoring = neighbors.where(F.col("relation") == FOLLOWER).select(
        F.col("neighbor_id").alias("follower_id"), F.col("account_id").alias("followee_id")
    )
    followed = neighbors.where(F.col("relation") == FOLLOWEE).select(
        F.col("account_id").alias("follower_id"), F.col("neighbor_id").alias("followee_id")
    )
    return scoring, followed


def edges_from_neighbors(neighbors: DataFrame) -> DataFrame:
    """Every edge a set of tagged neighbors records, from either end, once."""
    scoring, followed = split_neighbors(neighbors)
    return scoring.unionByName(followed).distinct()


def follower_lists(edges: DataFrame) -> DataFrame:
    """Inverted index: each followed account with its followers, ascending and distinct."""
    return edges.groupBy(F.col("followee_id").alias("account_id")).agg(
        F.sort_array(F.collect_set("follower_id")).alias("followers")
    )


def adjacency_from_edges(edges: DataFrame) -> DataFrame:
    """Each user with the accounts it follows, ascending, and the same as adjacency text."""
    grouped = edges.groupBy(F.col("follower_id").alias("user_id")).agg(
        F.sort_array(F.collect_set("followee_id")).alias("followees")
    )
    return grouped.withColumn(
        "line",
        F.concat_ws(" ", F.col("user_id").cast("string"), F.transform("followees", lambda x: x.cast("string"))),
    )


def neighbor_index(edges: DataFrame) -> DataFrame:
    """Per account, its followers and its followees side by side, both ascending.

    An account missing from one side gets an empty array there, never null.
    """
    tagged = tag_neighbors(edges)
    return tagged.groupBy("account_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("relation") == FOLLOWER, F.col("neighbor_id")))).alias("followers"),
        F.sort_array(F.collect_set(F.when(F.col("relation") == FOLLOWEE, F.col("neighbor_id")))).alias("followees"),
    )


def follower_counts(edges: DataFrame) -> DataFrame:
    """In-degree of each followed account over a distinct edge table."""
    return edges.groupBy(F.col("followee_id").alias("account_id")).agg(F.count(F.lit(1)).alias("n_followers"))


def followee_counts(edges: DataFrame) -> DataFrame:
    """Out-degree of each following user over a distinct edge table."""
    return edges.groupBy(F.col("follower_id").alias("user_id")).agg(F.count(F.lit(1)).alias("n_followees"))


def top_followed_accounts(edges: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` accounts with most followers, ranked, ties broken by lower id.

    ``orderBy().limit()`` plans as a distributed top-n: every partition keeps
    its own best ``n`` before one task merges them, so only ``n`` rows per
    partition move.
    """
    top = follower_counts(edges).orderBy(F.desc("n_followers"), F.asc("account_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("n_followers"), F.asc("account_id")))
    return top.withColumn("follower_rank", rank.cast("int"))


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``account_a < account_b`` that follow each other.

    Each side of the join carries only one orientation of the pair, so the join
    matches every mutual pair once and never emits self-follows.
    """
    low = edges.where(F.col("follower_id") < F.col("followee_id")).select(
        F.col("follower_id").alias("account_a"), F.col("followee_id").alias("account_b")
    )
    high = edges.where(F.col("follower_id") > F.col("followee_id")).select(
        F.col("followee_id").alias("account_a"), F.col("follower_id").alias("account_b")
    )
    return low.join(high, ["account_a", "account_b"], "inner")


def self_follows(follows: DataFrame) -> DataFrame:
    """Accounts with rows that follow themselves, with how many rows say so."""
    return (
        follows.where(F.col("follower_id") == F.col("followee_id"))
        .groupBy(F.col("follower_id").alias("account_id"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def duplicate_edges(follows: DataFrame) -> DataFrame:
    """Follows that occur in more than one row, with row counts and distinct event times."""
    return (
        follows.where(F.col("followee_id").isNotNull() & F.col("follower_id").isNotNull())
        .groupBy("follower_id", "followee_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("followed_at").alias("n_distinct_times"),
        )
        .where(F.col("n_rows") > 1)
    )
