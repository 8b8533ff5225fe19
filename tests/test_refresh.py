"""Stores kept current by batches and streams: restarts, reruns and partial updates."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cofollow.jobs.recommender import committed_attempt, run
from cofollow.operators.edges import distinct_edges
from cofollow.plans import refresh as RF
from cofollow.sources import commits as C
from cofollow.streaming import streams as S
from cofollow.workdir import fresh_dir

FOLLOW_SCHEMA = "follower_id bigint, followee_id bigint, followed_at timestamp, ingested_at timestamp, client string"
DAY = dt.timedelta(days=1)
T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _follow_rows():
    """Three ingest days; a late row on day 3 carries an older follow time."""
    return [
        (1, 9, T0, T0, "web"),
        (2, 9, T0, T0, None),
        (1, 9, T0, T0, "web"),
        (3, 8, None, T0, "api"),
        (2, 8, T0 + DAY, T0 + DAY, "ios"),
        (4, None, T0 + DAY, T0 + DAY, None),
        (3, 9, T0 + DAY, T0 + DAY, None),
        (1, 9, T0 - 30 * DAY, T0 + 2 * DAY, "late"),
        (4, 8, T0 + 2 * DAY, T0 + 2 * DAY, None),
        (4, 4, T0 + 2 * DAY, T0 + 2 * DAY, None),
    ]


@pytest.fixture()
def follows(spark):
    return spark.createDataFrame(_follow_rows(), FOLLOW_SCHEMA)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _expected_merge(rows):
    out = {}
    for f, g, fa, ia, _ in rows:
        if g is None:
            continue
        a, b = out.get((f, g), (None, None))
        a = fa if a is None else (a if fa is None else min(a, fa))
        b = ia if b is None else min(b, ia)
        out[(f, g)] = (a, b)
    return sorted((f, g, a, b) for (f, g), (a, b) in out.items())


def test_merge_in_two_runs_and_rerun(spark, follows):
    store = fresh_dir(spark, "test-edge-store")
    first_days = follows.where(F.col("ingested_at") < F.lit(T0 + DAY))
    RF.merge_follow_batches(spark, first_days, store)
    table = RF.merge_follow_batches(spark, follows, store)
    assert _sorted(table) == _expected_merge(_follow_rows())
    versions = C.complete_versions(spark, f"{store}/edges")
    assert len(versions) == 2
    again = RF.merge_follow_batches(spark, follows, store)
    assert _sorted(again) == _expected_merge(_follow_rows())
    assert len(C.complete_versions(spark, f"{store}/edges")) == 2


def test_word_count_store(spark):
    posts = spark.createDataFrame(
        [(1, 7, T0, "en", "a b"), (2, 7, T0 + DAY, None, "a"), (2, 7, T0 + DAY, None, "a"), (3, 8, T0, "en", None)],
        "post_id bigint, author_id bigint, posted_at timestamp, lang string, body string",
    )
    store = fresh_dir(spark, "test-word-store")
    RF.merge_word_count_batches(spark, posts.where(F.col("post_id") == 1), store)
    table = RF.merge_word_count_batches(spark, posts, store)
    assert _sorted(table) == [("a", 3), ("b", 1)]


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, FOLLOW_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_distinct_edges_and_counts_streams(spark, follows):
    base = fresh_dir(spark, "test-stream-counts")
    landing = f"{base}/landing"
    rows = _follow_rows()
    _land(spark, rows[:5], landing, "a")
    _land(spark, rows[5:], landing, "b")
    for _ in range(2):
        S.distinct_edges_stream(spark, f"{landing}/*", f"{base}/edges", f"{base}/ck1", files_per_batch=1).awaitTermination()
        S.follower_counts_stream(spark, f"{landing}/*", f"{base}/counts", f"{base}/ck2", files_per_batch=1).awaitTermination()
    edges = _sorted(spark.read.parquet(f"{base}/edges"))
    assert edges == _sorted(distinct_edges(follows))
    counts = _sorted(S.read_counts(spark, f"{base}/counts", ["account_id"], "account_id bigint, n_followers bigint"))
    assert counts == [(4, 1), (8, 3), (9, 3)]


def test_two_step_run_resumes_from_the_index(spark):
    base = fresh_dir(spark, "test-two-step")
    lines = spark.createDataFrame(
        [("f", 1, "1 3 4 5"), ("f", 2, "2 1 3 5"), ("f", 3, "3 1 2 4 5"), ("f", 4, "4 1 2 3 5"), ("f", 5, "5 3"),
         ("f", 6, "6 x")],
        "file_name string, line_no bigint, value string",
    )
    first = run(spark, lines, f"{base}/mid", f"{base}/out1")
    assert committed_attempt(spark, f"{base}/mid") is not None
    # A second run must not read its input again: this one fails if read.
    poisoned = lines.withColumn("value", F.raise_error(F.lit("input was read again")))
    second = run(spark, poisoned, f"{base}/mid", f"{base}/out2")
    expected = [(1, "2(2) "), (2, "4(3) "), (3, ""), (4, ""), (5, "1(1) 2(1) 4(1) ")]
    assert _sorted(first) == expected
    assert _sorted(second) == expected
    assert [r["value"] for r in spark.read.text(f"{base}/out1").collect()] == [
        "1\t2(2) ", "2\t4(3) ", "3\t", "4\t", "5\t1(1) 2(1) 4(1) "
    ]
    quarantined = spark.read.parquet(f"{committed_attempt(spark, f'{base}/mid')}/quarantine").collect()
    assert [r["line_no"] for r in quarantined] == [6]


DAYS = [dt.datetime(2024, 5, 1, 8), dt.datetime(2024, 5, 1, 20), dt.datetime(2024, 5, 2, 8)]


def test_late_posts_of_a_committed_day_are_counted(spark):
    posts = spark.createDataFrame([("a b", DAYS[0]), ("a", DAYS[2]), ("a c", DAYS[1])], "body string, posted_at timestamp")
    store = fresh_dir(spark, "late_posts")
    for part, expected in ((posts.limit(2), {"a": 2, "b": 1}), (posts, {"a": 3, "b": 1, "c": 1}), (posts, {"a": 3, "b": 1, "c": 1})):
        assert {r.word: r.n for r in RF.merge_word_count_batches(spark, part, store).collect()} == expected


def _random_follows(seed, users, accounts, n):
    draw = random.Random(seed)
    return [(draw.randrange(users), 1000 + draw.randrange(accounts) if draw.random() < 0.8 else draw.randrange(users)) for _ in range(n)]
