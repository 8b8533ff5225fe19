"""Ranking candidates, cutting to top-k, capping neighbor lists, and gathering lists.

Per-user ranking is a ``row_number`` window. With a ``rec_rank <= k`` filter on
top, Spark plans a partial ``WindowGroupLimit`` before the shuffle, so even a
user with candidates in every partition ships at most ``k`` rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cofollow.functions.text import format_list, format_rec
from cofollow.operators.edges import FOLLOWEE, FOLLOWER
from cofollow.workdir import settled

ENTRY_TYPE = "struct<rec_rank:int,candidate_id:bigint,n_common:bigint>"


def candidate_order(score: str = "n_common") -> Window:
    """Within a user: highest score first, then lowest candidate id."""
    return Window.partitionBy("user_id").orderBy(F.desc(score), F.asc("candidate_id"))


def rank_candidates(scores: DataFrame, score: str = "n_common") -> DataFrame:
    """Add ``rec_rank``: 1, 2, ... per user in :func:`candidate_order`; no shared ranks."""
    return scores.withColumn("rec_rank", F.row_number().over(candidate_order(score)).cast("int"))


def number_within(
    df: DataFrame, by: list[str], order: list[Column], out: str, partitions: int | None = None
) -> DataFrame:
    """Number the rows of each ``by`` group 1, 2, ... in ``order``, without one task per group.

    A window keeps each group in one task, and one group may be as large as the
    whole table. Here the rows are range-partitioned on ``by`` then ``order``,
    so a large group is split over consecutive partitions, and sorted within
    each. A row's number is its position in its partition's run of the group
    plus the lengths of the group's runs in earlier partitions; run lengths
    form a small table with one row per group and partition. ``order`` must
    make rows unique within a group.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in by] + list(order)
    ordered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    # Range bounds are sampled: rows and run lengths must come from one evaluation.
    ordered = settled(ordered, "numbered")
    runs = ordered.groupBy(*by, "_part").agg(F.count(F.lit(1)).alias("_len"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("_before", F.coalesce(F.sum("_len").over(earlier), F.lit(0)))
    numbered = ordered.join(offsets.select(*by, "_part", "_first", "_before"), [*by, "_part"], "inner")
    position = (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("int")
    return numbered.withColumn(out, position).drop("_part", "_seq", "_first", "_before")


def rank_candidates_spread(scores: DataFrame, score: str = "n_common", partitions: int | None = None) -> DataFrame:
    """Like :func:`rank_candidates`, but no user's candidates need fit in one task (see :func:`number_within`)."""
    return number_within(scores, ["user_id"], [F.desc(score), F.asc("candidate_id")], "rec_rank", partitions)


def top_k(ranked: DataFrame, k: int = 10) -> DataFrame:
    """Keep ranks up to ``k``; ties at the cut are not extended."""
    return ranked.where(F.col("rec_rank") <= k)


def rank_top_k(scores: DataFrame, k: int = 10, score: str = "n_common") -> DataFrame:
    """:func:`rank_candidates` and :func:`top_k` in one step."""
    return top_k(rank_candidates(scores, score), k)


def cap_neighbors(neighbors: DataFrame, n: int = 10, scope: str = "both") -> DataFrame:
    """Keep at most ``n`` tagged neighbor rows per account, before scoring.

    Rows are kept in the order neighbor id ascending, then ``'followee'`` before
    ``'follower'``. ``scope='both'`` caps followers and followees together, the
    way a size-limited index behaves; ``scope='followers'`` caps only the
    follower rows, so every exclusion survives.
    """
    order = Window.partitionBy("account_id").orderBy(F.asc("neighbor_id"), F.asc("relation"))
    if scope == "both":
        return neighbors.withColumn("_pos", F.row_number().over(order)).where(F.col("_pos") <= n).drop("_pos")
    if scope == "followers":
        kept = (
            neighbors.where(F.col("relation") == FOLLOWER)
            .withColumn("_pos", F.row_number().over(order))
            .where(F.col("_pos") <= n)
            .drop("_pos")
        )
        return kept.unionByName(neighbors.where(F.col("relation") == FOLLOWEE))
    raise ValueError(f"scope must be 'both' or 'followers', not {scope!r}")


def recommendation_lists(recs: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """One row per user holding its ranked list ``recs`` (ascending ``rec_rank``).

    ``users`` (one ``user_id`` column) adds a row with an empty list for each
    user without candidates. The lists are gathered by one aggregate over the
    union of both inputs rather than by a join; each list holds at most ``k``
    entries.
    """
    entries = recs.select(
        "user_id", F.struct("rec_rank", "candidate_id", "n_common").alias("entry")
    )
    if users is not None:
        blank = users.select("user_id").distinct().select("user_id", F.lit(None).cast(ENTRY_TYPE).alias("entry"))
        entries = entries.unionByName(blank)
    return entries.groupBy("user_id").agg(F.sort_array(F.collect_list("entry")).alias("recs"))


def render_recs(recs: DataFrame) -> DataFrame:
    """Text form of :func:`recommendation_lists`: ``recs`` as ``id(n) `` items and ``line`` as ``user<TAB>recs``."""
    text = format_list(F.transform("recs", lambda r: format_rec(r["candidate_id"], r["n_common"])))
    return recs.select(
        "user_id",
        text.alias("recs"),
    ).withColumn("line", F.concat(F.col("user_id").cast("string"), F.lit("\t"), F.col("recs")))
