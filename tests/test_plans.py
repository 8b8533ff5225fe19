"""Physical plans: built-in expressions only, no Cartesian products, pushed-down scans."""

from __future__ import annotations

import os

import pytest

from cofollow.jobs import graph, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_who_to_follow_plan(spark, sf):
    plan = _plan(graph.who_to_follow(spark, sf))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "WindowGroupLimit" in plan


def test_scan_reads_two_columns_with_pushed_filters(spark, sf):
    explained = graph.distinct_edges(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<follower_id:bigint,followee_id:bigint>" in explained
    assert "IsNotNull(followee_id)" in explained


def test_word_count_has_partial_aggregate(spark, sf):
    plan = _plan(text.post_word_counts(spark, sf))
    assert plan.count("HashAggregate") >= 2
    assert "PythonUDF" not in plan


def test_top_words_is_distributed_top_n(spark, sf):
    plan = _plan(text.top_words(spark, sf))
    assert "TakeOrderedAndProject" in plan or "WindowGroupLimit" in plan
