"""Keeping stored results current as rows arrive in batches.

Arrivals are grouped into batches by a batch key: the UTC day of
``ingested_at`` or ``posted_at`` for daily runs, or a micro-batch id for
streams. A store records how many rows each day had when it was applied. A
day that has grown since, because rows of a committed day arrived later, is
applied again as a whole, which every merge here bears: earliest times by
``min``, a day's word counts replaced, and recommendations recomputed from
the merged edge set. A run applies every pending day in one commit; days are
recorded last, so a run that was stopped is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.operators.edges import clean_edges
from cofollow.operators.pairs import cofollower_pairs, common_counts, exclude_followed
from cofollow.operators.ranking import rank_top_k
from cofollow.operators.words import word_count_by
from cofollow.plans.topk import top_candidates
from cofollow.sources import commits as C
from cofollow.workdir import settled

MICROS_PER_DAY = 86_400_000_000

EDGE_STATE_SCHEMA = "follower_id bigint, followee_id bigint, first_followed_at timestamp, first_ingested_at timestamp"
REC_SCHEMA = "user_id bigint, candidate_id bigint, n_common bigint, rec_rank int"


def utc_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("long")


BATCH_SCHEMA = "batch_key bigint, n_rows bigint"


def _pending_batches(spark: SparkSession, keyed: DataFrame, log: str, part: str = "") -> DataFrame:
    """``(batch_key, n_rows)`` of the batches that are new or have grown since their commit in ``log``."""
    applied = C.read_upserts(spark, log, ["batch_key"], BATCH_SCHEMA, part)
    found = keyed.groupBy("batch_key").agg(F.count(F.lit(1)).alias("n_rows"))
    return settled(found.join(applied, ["batch_key", "n_rows"], "left_anti"), "pending_batches")


def _next_version(spark: SparkSession, root: str) -> int:
    versions = C.complete_versions(spark, root)
    return versions[-1][0] + 1 if versions else 0


def _commit(spark: SparkSession, root: str, rows: DataFrame, keys: DataFrame) -> None:
    C.write_upserts(spark, root, _next_version(spark, root), rows, keys)


# --- deduplicated edge table ------------------------------------------------


def merge_follow_batches(spark: SparkSession, follows: DataFrame, store: str) -> DataFrame:
    """Merge follow rows of every pending ingest day into the edge store; return the store.

    The store holds one row per ``(follower_id, followee_id)`` with the
    earliest non-null ``followed_at`` and the earliest ``ingested_at`` seen.
    Rows with a null followee are not merged.
    """
    keyed = follows.where(F.col("followee_id").isNotNull()).withColumn("batch_key", utc_day("ingested_at"))
    batches = _pending_batches(spark, keyed, f"{store}/batches")
    keys, times = ["follower_id", "followee_id"], ["first_followed_at", "first_ingested_at"]
    old = C.read_upserts(spark, f"{store}/edges", keys, EDGE_STATE_SCHEMA)
    if batches.isEmpty():
        return old
    arrived = keyed.join(batches, "batch_key", "left_semi").groupBy(*keys).agg(
        F.min("followed_at").alias("first_followed_at"), F.min("ingested_at").alias("first_ingested_at")
    )
    both = arrived.join(old.select(*keys, *[F.col(t).alias(f"old_{t}") for t in times], F.lit(True).alias("known")), keys, "left")
    earliest = {t: F.least(t, f"old_{t}") for t in times}
    same = F.col("known").isNotNull()
    for t in times:
        same = same & earliest[t].eqNullSafe(F.col(f"old_{t}"))
    changed = settled(both.where(~same).select(*keys, *[earliest[t].alias(t) for t in times]), "changed_edges")
    _commit(spark, f"{store}/edges", changed, changed.select(*keys))
    _commit(spark, f"{store}/batches", batches, batches.select("batch_key"))
    return C.read_upserts(spark, f"{store}/edges", keys, EDGE_STATE_SCHEMA)


# --- word counts --------------------------------------------------------------


def merge_word_count_batches(spark: SparkSession, posts: DataFrame, store: str, text_col: str = "body") -> DataFrame:
    """Count the words of every pending posting day; return the store's counts over all days.

    The store keeps each day's counts, so a day that has grown is counted anew and replaced.
    """
    keyed = posts.withColumn("batch_key", utc_day("posted_at"))
    batches = _pending_batches(spark, keyed, f"{store}/batches")
    if not batches.isEmpty():
        counts = word_count_by(keyed.join(batches, "batch_key", "left_semi"), text_col, ["batch_key"])
        _commit(spark, f"{store}/days", counts, batches.select("batch_key"))
        _commit(spark, f"{store}/batches", batches, batches.select("batch_key"))
    days = C.read_upserts(spark, f"{store}/days", ["batch_key"], "batch_key bigint, word string, n bigint")
    return days.groupBy("word").agg(F.sum("n").alias("n"))


# --- recommendations -----------------------------------------------------------


# Up to this share of users with new follows, scores are changed pair by pair; beyond it, all
# lists are made anew, which costs less then.
CHANGED_SHARE = 0.1


def changed_lists(edges: DataFrame, movers: DataFrame, current: DataFrame, k: int) -> DataFrame:
    """New lists of all users whose scores the follows of ``movers`` can have changed.

    ``edges`` is the graph with the new follows, ``current`` the stored lists. Only scores with a
    mover at one end change. A mover's own list is made from all its scores. Anyone else keeps
    its list, into which movers with a higher score than before can move up: no score ever falls,
    and what the user follows has not changed.
    """
    scores = settled(common_counts(cofollower_pairs(edges, users=movers)), "changed_scores")
    turned = scores.select(F.col("candidate_id").alias("user_id"), F.col("user_id").alias("candidate_id"), "n_common")
    others = turned.join(movers, "user_id", "left_anti")
    open_scores = exclude_followed(scores.unionByName(others), edges)
    kept = current.drop("rec_rank").join(others.select("user_id").distinct(), "user_id", "left_semi")
    best = open_scores.unionByName(kept).groupBy("user_id", "candidate_id").agg(F.max("n_common").alias("n_common"))
    return rank_top_k(best, k)


def apply_edge_batch(
    spark: SparkSession, store: str, new_rows: DataFrame, version: int, k: int = 10, batches: DataFrame | None = None
) -> None:
    """Apply one batch of follow rows to a stored who-to-follow table.

    Everything that the batch changes goes into one version of the store, which counts only once
    it is complete: the edges it adds, the lists that differ from before, and the days applied
    (``batches``). A user whose list became empty is written as deleted. A run that stops
    in between leaves the store as it was, and is repeated with all rows that are there by then.
    """
    if any(v == version for v, _ in C.complete_versions(spark, store)):
        return
    folder = C.new_version(store, version)
    known = C.read_appended(spark, store, "edges")
    incoming = clean_edges(new_rows).distinct()
    fresh = incoming if known is None else incoming.join(known, ["follower_id", "followee_id"], "left_anti")
    fresh.write.parquet(f"{folder}/edges")
    fresh = spark.read.schema(fresh.schema).parquet(f"{folder}/edges")
    edges = fresh if known is None else known.unionByName(fresh)

    current = C.read_upserts(spark, store, ["user_id"], REC_SCHEMA)
    movers = fresh.select(F.col("follower_id").alias("user_id")).distinct()
    few = known is not None and movers.count() <= CHANGED_SHARE * known.select("follower_id").distinct().count()
    lists = changed_lists(edges, movers, current, k) if few else top_candidates(edges, edges, k)
    row_cols = ["user_id", "candidate_id", "n_common", "rec_rank"]
    lists = settled(lists.select(*row_cols), "new_lists")
    # Lists not made anew stay; movers may have lost theirs.
    seen = current.join(lists.select("user_id").unionByName(movers).distinct(), "user_id", "left_semi") if few else current
    changed = (
        lists.withColumn("_new", F.lit(1))
        .join(seen.withColumn("_old", F.lit(1)), row_cols, "full_outer")
        .where(F.col("_new").isNull() | F.col("_old").isNull())
        .select("user_id")
        .distinct()
    )
    changed = settled(changed, "changed_users")
    C.write_changes(spark, folder, version, lists.join(changed, "user_id", "left_semi"), changed)
    if batches is not None:
        C.write_changes(spark, folder, version, batches, ["batch_key"], "batch_")
    C.mark_done(spark, folder, version)


def read_recommendations(spark: SparkSession, store: str) -> DataFrame:
    """The current who-to-follow table of a store."""
    return C.read_upserts(spark, store, ["user_id"], REC_SCHEMA)


def refresh_recommendation_batches(spark: SparkSession, follows: DataFrame, store: str, k: int = 10) -> DataFrame:
    """Apply every pending ingest day of ``follows`` to the store in one commit; return the table."""
    keyed = follows.where(F.col("followee_id").isNotNull()).withColumn("batch_key", utc_day("ingested_at"))
    batches = _pending_batches(spark, keyed, store, "batch_")
    if not batches.isEmpty():
        rows = keyed.join(batches, "batch_key", "left_semi")
        apply_edge_batch(spark, store, rows, _next_version(spark, store), k, batches)
    return read_recommendations(spark, store)
