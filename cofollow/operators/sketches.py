"""Approximate word statistics for corpora too large to count exactly.

* :func:`approx_distinct_words` uses Spark's HyperLogLog++ aggregate: each
  partition keeps a fixed-size register array and only those arrays move.
* :func:`approx_top_words` keeps a Misra-Gries summary of at most ``capacity``
  counters per partition (Arrow batches counted with pandas), then adds the
  summaries up by word. Each partition undercounts a word by at most
  ``N_p / (capacity + 1)``, so the merged estimate is off by at most
  ``N / (capacity + 1)`` over ``N`` tokens, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cofollow.operators.words import tokens, utf8_order

SUMMARY_SCHEMA = "word string, n_est bigint"


def approx_distinct_words(df: DataFrame, text_col: str, rsd: float = 0.005) -> DataFrame:
    """One row ``n_words_est``: estimated distinct words, relative standard deviation ``rsd``."""
    words = tokens(df, text_col)
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("n_words_est"))


def _misra_gries(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            if batch.empty:
                continue
            counters = counters.add(batch["word"].value_counts(), fill_value=0).astype("int64")
            if len(counters) > 2 * capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        if len(counters) > capacity:
            cut = counters.nlargest(capacity + 1).iloc[-1]
            counters = counters[counters > cut] - cut
        yield pd.DataFrame({"word": counters.index.astype(object), "n_est": counters.to_numpy(dtype="int64")})

    return summarize


def heavy_hitters(words: DataFrame, capacity: int = 1000) -> DataFrame:
    """Mergeable frequent-word summary ``(word, n_est)`` of a ``word`` column.

    ``n_est`` never exceeds the true count and falls short by at most
    ``N / (capacity + 1)``.
    """
    summaries = words.select("word").mapInPandas(_misra_gries(capacity), SUMMARY_SCHEMA)
    return summaries.groupBy("word").agg(F.sum("n_est").alias("n_est"))


def approx_top_words(df: DataFrame, text_col: str, n: int = 100, capacity: int = 1000) -> DataFrame:
    """About the ``n`` most frequent words with counts within ``N / (capacity + 1)``.

    Ranked by estimate, then by UTF-8 bytes.
    """
    estimates = heavy_hitters(tokens(df, text_col), capacity)
    order = [F.desc("n_est"), F.asc(utf8_order())]
    top = estimates.orderBy(*order).limit(n)
    return top.withColumn("word_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
