"""Approximate word statistics against exact counts."""

from __future__ import annotations

import os
import random

import pytest

from cofollow.jobs import text
from cofollow.operators.sketches import approx_top_words, heavy_hitters
from cofollow.operators.words import word_count


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_words_within_two_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    exact = text.post_word_counts(spark, path).count()
    est = text.approx_distinct_words(spark, path).first()["n_words_est"]
    assert abs(est - exact) <= 0.02 * exact


def _check_top(exact: dict[str, int], rows, n_tokens: int, n: int = 100):
    e = 0.001 * n_tokens
    counts = sorted(exact.values(), reverse=True)
    c100 = counts[n - 1] if len(counts) >= n else 0
    got = {r["word"]: r["n_est"] for r in rows}
    assert len(got) <= n
    for w, est in got.items():
        assert abs(est - exact[w]) <= e
        assert exact[w] >= c100 - 2 * e
    for w, c in exact.items():
        if c >= c100 + 2 * e:
            assert w in got
    ranks = sorted(rows, key=lambda r: r["word_rank"])
    assert [r["word_rank"] for r in ranks] == list(range(1, len(ranks) + 1))
    keys = [(-r["n_est"], r["word"].encode("utf-8")) for r in ranks]
    assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_words_bounds(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    exact = {r["word"]: r["n"] for r in text.post_word_counts(spark, path).collect()}
    rows = text.approx_top_words(spark, path).collect()
    _check_top(exact, rows, sum(exact.values()))


def test_summary_prunes_and_never_overcounts(spark):
    rng = random.Random(5)
    # Made-up text: a few frequent words over a long tail of rare ones.
    words = [f"w{int(rng.paretovariate(1.1))}" for _ in range(60_000)]
    df = spark.createDataFrame([(" ".join(words[i : i + 50]),) for i in range(0, len(words), 50)], "body string")
    df = df.repartition(6)
    exact = {r["word"]: r["n"] for r in word_count(df, "body").collect()}
    capacity = 20
    summary = {r["word"]: r["n_est"] for r in heavy_hitters(
        df.selectExpr("explode(regexp_extract_all(body, '[^ ]+', 0)) AS word"), capacity
    ).collect()}
    bound = len(words) / (capacity + 1)
    for w, est in summary.items():
        assert est <= exact[w]
        assert exact[w] - est <= bound
    for w, c in exact.items():
        if c > bound:
            assert w in summary
    rows = approx_top_words(df, "body", n=10, capacity=capacity).collect()
    assert len(rows) == 10
