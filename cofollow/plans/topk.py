"""Exact top-k candidates without listing the pairs of heavy accounts.

The score of ``v`` for ``u`` is the number of accounts ("vias") both belong to as
followers. A via with ``d`` followers yields ``d(d - 1)`` pairs. Those of ordinary vias are
listed and counted. Of heavy ones (more than ``heavy_degree`` followers), however many there
are, only what a bound on scores leaves open is listed:

* Each user meets the ``first`` followers with the lowest ids of every heavy via it follows.
  Ties rank by lower id, so these are the best of all that share this via alone.
* These candidates and those met on ordinary vias get their full scores. The ``k``-th best is
  what any other candidate has to beat.
* A candidate not met so far shares only heavy vias with the user, so it scores at most their
  number. Most users follow too few for that to matter, and are done.
* For the others, a candidate that shares ``m`` of ``h`` heavy vias shares one of the
  ``h - m + 1`` that have the fewest followers. Only those are expanded, and only to
  followers with enough heavy vias of their own from there on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cofollow.operators.pairs import (
    HUB_BLOCK,
    count_meetings,
    exclude_followed,
    meetings,
    member_lists,
    pair_join_partitions,
    shared_followees,
)
from cofollow.operators.ranking import rank_top_k
from cofollow.workdir import settled

# Vias with more followers than this are heavy: their pairs are not listed. Listing one more pair
# costs a few bytes, while every heavy via has to be compared for all candidates.
HEAVY_DEGREE = 16_384
# Followers of a heavy via that every follower of it is compared with.
FIRST = 128

REC_COLUMNS = ["user_id", "candidate_id", "n_common", "rec_rank"]


def _only(df: DataFrame, users: DataFrame | None) -> DataFrame:
    return df if users is None else df.join(users.select("user_id"), "user_id", "left_semi")


def plain_top_candidates(scoring: DataFrame, followed: DataFrame, k: int = 10, users: DataFrame | None = None) -> DataFrame:
    """:func:`top_candidates` by listing every pair, for edges without heavy vias."""
    return rank_top_k(count_meetings(shared_followees(scoring), followed, users, k=k), k).select(*REC_COLUMNS)


def top_candidates(
    scoring: DataFrame,
    followed: DataFrame,
    k: int = 10,
    heavy_degree: int = HEAVY_DEGREE,
    first: int = FIRST,
    users: DataFrame | None = None,
) -> DataFrame:
    """Each user's ``k`` best candidates: ``(user_id, candidate_id, n_common, rec_rank)``.

    ``scoring`` is a distinct edge table whose followees are the vias; ``followed`` is the edge
    table of exclusions (a user is never offered an account it follows there). ``users``
    restricts the result to those users.
    """
    members = scoring.select(F.col("follower_id").alias("member_id"), F.col("followee_id").alias("via_id"))
    degree = members.groupBy("via_id").agg(F.count(F.lit(1)).alias("d"))
    heavy_vias = settled(degree.where(F.col("d") > heavy_degree), "heavy_vias")
    if heavy_vias.isEmpty():
        return plain_top_candidates(scoring, followed, k, users)

    heavy = settled(members.join(heavy_vias, "via_id"), "heavy_members")
    lowest = Window.partitionBy("via_id").orderBy("member_id")
    firsts = heavy.withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= first)
    firsts = settled(firsts.select("via_id", "member_id", "d"), "first_followers")
    reached = firsts.groupBy("via_id").agg(F.max("member_id").alias("reached"))
    # Heavy vias of each account, those with the fewest followers first.
    via = F.struct("d", "via_id")
    sets = heavy.join(reached, "via_id").groupBy("member_id").agg(
        F.array_sort(F.collect_list(via)).alias("heavy"), F.min("reached").alias("reached")
    )
    sets = settled(sets.withColumn("vias", F.col("heavy.via_id")), "heavy_sets")

    light = scoring.join(heavy_vias.select(F.col("via_id").alias("followee_id")), "followee_id", "left_anti")
    lists = settled(member_lists(light.select("follower_id", "followee_id"), sets), "member_lists")
    followers = member_lists(heavy.select(F.col("member_id").alias("follower_id"), F.col("via_id").alias("followee_id")), sets)
    lowest_ids = firsts.join(sets.select("member_id", "vias"), "member_id").groupBy("via_id", "vias").agg(F.collect_list("member_id").alias("members"))
    # What heavy vias add to a score is in what the lists have in common.
    met = settled(meetings(lists, lists).unionByName(meetings(followers, lowest_ids, 0)), "meetings")
    best = rank_top_k(count_meetings(met, followed, users, k=k), k)
    best = settled(best.select(*REC_COLUMNS), "first_candidates")

    n = pair_join_partitions(scoring)
    blocks = F.ceil(F.col("d") / F.lit(HUB_BLOCK)).cast("int")
    every_block = F.explode(F.sequence(F.lit(0), blocks - 1))
    own_block = lambda account: F.pmod(F.xxhash64(account), blocks).cast("int")
    last = best.where(F.col("rec_rank") == k).select("user_id", F.col("n_common").alias("least"), F.col("candidate_id").alias("last"))
    # All that is left comes after `reached`, so it loses ties with lists that end before.
    wanted = F.coalesce(F.col("least") + (F.col("last") <= F.col("reached")).cast("int"), F.lit(1))
    undone = _only(sets.withColumnRenamed("member_id", "user_id"), users).join(last, "user_id", "left")
    undone = undone.withColumn("wanted", wanted).where(F.size("heavy") >= F.col("wanted"))
    rarest = F.explode(F.slice("heavy", F.lit(1), F.size("heavy") - F.col("wanted").cast("int") + 1)).alias("via")
    left = undone.select("user_id", "wanted", rarest).select("user_id", "wanted", "via.*")
    left = left.select("user_id", "wanted", "via_id", own_block("user_id").alias("left_block"), every_block.alias("right_block"))
    right = sets.select(F.col("member_id").alias("candidate_id"), F.size("heavy").alias("h"), F.posexplode("heavy").alias("place", "via"))
    right = right.select("candidate_id", (F.col("h") - F.col("place")).alias("onward"), "via.*")
    right = right.select("candidate_id", "onward", "via_id", own_block("candidate_id").alias("right_block"), every_block.alias("left_block"))
    keys = ["via_id", "left_block", "right_block"]
    more = left.repartition(n, *keys).join(right.repartition(n, *keys), keys)
    more = more.where("onward >= wanted and user_id <> candidate_id").select("user_id", "candidate_id").distinct()
    more = exclude_followed(_with_heavy(more.withColumn("n_common", F.lit(0).cast("long")), sets), followed)
    # A candidate found both ways keeps its higher score, the full one.
    found = best.drop("rec_rank").unionByName(more).groupBy("user_id", "candidate_id").agg(F.max("n_common").alias("n_common"))
    return rank_top_k(found, k).select(*REC_COLUMNS)


def _with_heavy(scores: DataFrame, sets: DataFrame) -> DataFrame:
    """``scores`` raised by the number of heavy vias that both accounts follow."""
    for side in ("user", "candidate"):
        scores = scores.join(sets.select(F.col("member_id").alias(f"{side}_id"), F.col("vias").alias(f"{side}_vias")), f"{side}_id", "left")
    shared = F.coalesce(F.size(F.array_intersect("user_vias", "candidate_vias")), F.lit(0))
    shared = F.when(F.col("user_vias").isNull() | F.col("candidate_vias").isNull(), 0).otherwise(shared)
    return scores.select("user_id", "candidate_id", (F.col("n_common") + shared).alias("n_common"))
