"""Properties on seeded random graphs, checked against brute-force set arithmetic.

Many small graphs are packed into one edge table with disjoint id ranges, so
one Spark run checks all of them.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cofollow.operators.edges import distinct_edges, tag_neighbors
from cofollow.operators.pairs import cofollower_pairs, common_counts

GRAPHS = 40
SPAN = 1000


def _random_graphs(seed: int):
    rng = random.Random(seed)
    rows = []
    for g in range(GRAPHS):
        base = g * SPAN
        users = rng.randint(2, 12)
        density = rng.random()
        for u in range(users):
            for f in range(users):
                if rng.random() < density * 0.6:
                    rows.append((base + u, base + f))
                    if rng.random() < 0.2:
                        rows.append((base + u, base + f))
        if g % 5 == 0:
            hub = base + 999
            rows.extend((base + u, hub) for u in range(users))
    return rows


def _brute_force(rows, k=10):
    out = defaultdict(set)
    for u, f in rows:
        out[u].add(f)
    result = {}
    for u in out:
        scored = []
        for v in out:
            if v == u or v in out[u]:
                continue
            n = len(out[u] & out[v])
            if n:
                scored.append((-n, v))
        scored.sort()
        if scored:
            result[u] = [(v, -n) for n, v in scored[:k]]
    return result


def _by_user(df):
    out = defaultdict(list)
    for r in df.collect():
        out[r["user_id"]].append((r["rec_rank"], r["candidate_id"], r["n_common"]))
    return {u: [(c, n) for _, c, n in sorted(v)] for u, v in out.items()}


@pytest.fixture(scope="module", params=[1, 2])
def graph(request, spark):
    rows = _random_graphs(request.param)
    return rows, distinct_edges(spark.createDataFrame(rows, "follower_id bigint, followee_id bigint"))


def test_hub_blocks_change_nothing(graph):
    _, edges = graph
    plain = sorted(map(tuple, cofollower_pairs(edges, hub_block=None).collect()))
    assert sorted(map(tuple, cofollower_pairs(edges, hub_block=2).collect())) == plain
    assert sorted(map(tuple, cofollower_pairs(edges, hub_block=3).collect())) == plain


def test_scores_are_symmetric(graph):
    _, edges = graph
    scores = {(r[0], r[1]): r[2] for r in common_counts(cofollower_pairs(edges)).collect()}
    assert all(scores[(v, u)] == n for (u, v), n in scores.items())


@pytest.mark.parametrize("heavy_degree", [2, 4, 8])
def test_heavy_accounts_scored_without_pairs(graph, heavy_degree):
    from cofollow.plans.topk import top_candidates

    rows, edges = graph
    got = _by_user(top_candidates(edges, edges, 10, heavy_degree=heavy_degree))
    assert got == _brute_force(rows)


@pytest.mark.parametrize("first", [1, 3, 40])
def test_fifty_hubs(spark, first):
    """Most follows go to fifty hubs, so lists are decided by how many of them users share."""
    from cofollow.plans.topk import top_candidates

    rng = random.Random(first)
    rows = [(u, 1000 + int(50 * rng.random() ** 2)) for u in range(150) for _ in range(rng.randrange(1, 14))]
    rows += [(u, 2000 + rng.randrange(60)) for u in range(150)] + [(u, rng.randrange(150)) for u in range(0, 150, 3)]
    edges = distinct_edges(spark.createDataFrame(rows, "follower_id bigint, followee_id bigint"))
    assert _by_user(top_candidates(edges, edges, 5, heavy_degree=6, first=first)) == _brute_force(rows, 5)


def test_heavy_scoring_for_some_users_only(graph, spark):
    from cofollow.plans.topk import top_candidates

    rows, edges = graph
    chosen = spark.createDataFrame([(u,) for u in range(0, 40 * SPAN, 7)], "user_id bigint")
    got = _by_user(top_candidates(edges, edges, 10, heavy_degree=3, users=chosen))
    expected = {u: v for u, v in _brute_force(rows).items() if u % 7 == 0}
    assert got == expected
