"""Worked examples and edge cases of who-to-follow, on graphs built in the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cofollow.operators.edges import distinct_edges, neighbor_index, tag_neighbors
from cofollow.operators.ranking import cap_neighbors
from tests.graphs import edges_of

# Five users; each maps to the accounts it follows.
FIVE = {1: [3, 4, 5], 2: [1, 3, 5], 3: [1, 2, 4, 5], 4: [1, 2, 3, 5], 5: [3]}
# Six users.
SIX = {1: [2, 3, 4], 2: [4, 5, 3], 3: [1, 2, 4, 6], 4: [3, 5, 6, 2], 5: [1, 3, 4], 6: [5, 2, 1]}


def _index_entries(lines):
    out = {}
    for account, line in lines:
        key, _, rest = line.partition("\t")
        assert int(key) == account
        assert rest == "" or rest.endswith(" ")
        out[account] = sorted(int(t) for t in rest.split())
    return out


def test_neighbor_index_lists(spark):
    edges = distinct_edges(edges_of(spark, {1: [1, 2], 3: [1]}))
    got = {r["account_id"]: (list(r["followers"]), list(r["followees"])) for r in neighbor_index(edges).collect()}
    assert got == {1: ([1, 3], [1, 2]), 2: ([1], []), 3: ([], [1])}


TWELVE_FOLLOW_ONE = {u: [99] for u in range(1, 13)}


def test_cap_order_puts_followee_before_follower(spark):
    # Account 5 has neighbor 1 both ways and neighbors 20..30 as followers.
    graph = {5: [1], 1: [5], **{u: [5] for u in range(20, 31)}}
    edges = distinct_edges(edges_of(spark, graph))
    kept = cap_neighbors(tag_neighbors(edges), 10, "both").where(F.col("account_id") == 5).collect()
    got = sorted((r["neighbor_id"], r["relation"]) for r in kept)
    assert got[:2] == [(1, "followee"), (1, "follower")]
    assert len(got) == 10 and max(n for n, _ in got) == 27


def test_spread_ranking_splits_a_long_list(spark):
    from cofollow.operators.ranking import rank_candidates, rank_candidates_spread

    # User 1 has 3,000 candidates; users 2 and 3 a few, with tied scores.
    rows = [(1, v, v % 7) for v in range(2, 3002)] + [(2, 5, 1), (2, 4, 1), (2, 9, 3), (3, 1, 1)]
    scores = spark.createDataFrame(rows, "user_id bigint, candidate_id bigint, n_common bigint").repartition(5)
    spread = rank_candidates_spread(scores, partitions=7)
    window = rank_candidates(scores)
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, window.collect()))
