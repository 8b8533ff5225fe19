"""Scores counted from lists of followers against scores counted pair by pair."""

from __future__ import annotations

import pyarrow as pa
import pytest

from cofollow.operators import pairs
from cofollow.operators.pairs import cofollower_pairs, common_counts, count_meetings, exclude_followed, shared_followees
from tests.conftest import rows_of
from tests.graphs import EDGE_SCHEMA

COLUMNS = ["user_id", "candidate_id", "n_common"]


@pytest.fixture(scope="module")
def edges(spark):
    rows = {(u, v) for u in range(30) for v in range(40) if (u * v + u) % 7 < 2} | {(u, 50) for u in range(30)} | {(3, v) for v in range(40)}
    return spark.createDataFrame(sorted(rows), EDGE_SCHEMA)


@pytest.mark.parametrize("task_pairs", [40, 2_000_000])
def test_lists_give_the_scores_of_pairs(edges, task_pairs):
    pairs = exclude_followed(common_counts(cofollower_pairs(edges)), edges)
    lists = count_meetings(shared_followees(edges), edges, task_pairs=task_pairs)
    assert rows_of(lists.select(COLUMNS)) == rows_of(pairs.select(COLUMNS))


def test_counting_keeps_users_whole_across_batches(monkeypatch):
    monkeypatch.setattr(pairs, "CHUNK", 5)
    lists = [(1, None, [2, 3, 4], 1), (1, None, [3, 4, 1], 1), (1, None, [4], None), (2, 0, [9, 8], 1), (2, 0, [8], 1), (2, 1, [7], 1), (3, None, [5, 6], 1)]
    schema = pa.schema({"user_id": pa.int64(), "part": pa.int32(), "candidates": pa.list_(pa.int64()), "n": pa.int32(), "extra": pa.int32()})
    expected = [(1, 3, 2, None, 1), (1, 2, 1, None, 2), (2, 8, 2, 0, 1), (2, 9, 1, 0, 2), (2, 7, 1, 1, 1), (3, 5, 1, None, 1), (3, 6, 1, None, 2)]
    for size in (1, 2, 3, 7):
        batches = [pa.RecordBatch.from_pylist([dict(zip(schema.names, (*r, 0))) for r in lists[i : i + size]], schema) for i in range(0, 7, size)]
        for k in (None, 1):
            found = [tuple(r.values()) for b in pairs._counting(k, pa.int64())(iter(batches)) for r in b.to_pylist()]
            assert found == [r for r in expected if k is None or r[-1] <= k]


def test_a_task_gets_a_list_once_for_all_its_users():
    members = list(range(100))
    met = pa.RecordBatch.from_pylist([{"users": members, "candidates": members, "n": 1, "extra": 0}])
    dealt = [r for b in pairs._dealing(4, {7: 3})(iter([met])) for r in b.to_pylist()]
    whole, large = [r for r in dealt if r["part"] is None], [r for r in dealt if r["part"] is not None]
    assert len(whole) == len({r["task"] for r in whole}) == 4
    assert sorted(u for r in whole for u in r["users"]) == [u for u in members if u != 7]
    assert all(r["candidates"] == members for r in whole)
    assert len(large) == 3 and all(r["users"] == [7] for r in large)
    assert sorted(c for r in large for c in r["candidates"]) == members
