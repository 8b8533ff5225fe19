"""Results that must not depend on ordinary session settings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cofollow.jobs.text import word_count
from cofollow.operators.ranking import rank_candidates, rank_candidates_spread
from cofollow.plans.topk import top_candidates
from tests.conftest import rows_of


@pytest.fixture
def setting(spark):
    """Set one option for a test and put it back afterwards."""
    before = {}

    def change(key, value):
        before[key] = spark.conf.get(key)
        spark.conf.set(key, value)

    yield change
    for key, value in before.items():
        spark.conf.set(key, value)


def follows(spark):
    """Sixty accounts, fifty of them followed by most others."""
    ids = spark.range(60).select(F.col("id").alias("follower_id"))
    pairs = ids.crossJoin(spark.range(50).select(F.col("id").alias("followee_id")))
    return pairs.where(F.pmod(F.xxhash64("follower_id", "followee_id"), F.lit(5)) > 0)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_hub_scores_do_not_depend_on_ansi_mode(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    edges = follows(spark).unionAll(spark.createDataFrame([(100, 200), (101, 200), (100, 1)], "a long, b long"))
    plain = rows_of(top_candidates(edges, edges, 5, heavy_degree=10**6))
    assert rows_of(top_candidates(edges, edges, 5, heavy_degree=10)) == plain
    assert [r for r in plain if r[0] == 101] == [(101, 100, 1, 1)]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_spread_ranks_do_not_depend_on_exchange_reuse(spark, setting, reuse):
    setting("spark.sql.exchange.reuse", reuse)
    scores = spark.range(40_000).select(
        (F.col("id") % 3).alias("user_id"), F.col("id").alias("candidate_id"), (F.xxhash64("id") % 50).alias("n_common")
    )
    columns = ["user_id", "candidate_id", "rec_rank"]
    assert rows_of(rank_candidates_spread(scores).select(columns)) == rows_of(rank_candidates(scores).select(columns))


def test_word_count_keeps_a_leading_byte_order_mark(spark, tmp_path):
    spark.createDataFrame([("\ufeffword b",)], "body string").write.parquet(str(tmp_path / "posts.parquet"))
    assert rows_of(word_count(spark, str(tmp_path))) == sorted([("b", 1), ("\ufeffword", 1)], key=repr)
