"""Word pairs that stand side by side more often than chance explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cofollow.functions.text import tokenize
from cofollow.workdir import settled

#: A likelihood ratio that chance exceeds once in a thousand cases.
SIGNIFICANT = 10.83


def word_collocations(texts: DataFrame, text: str, key: str, least: int = 2, significant: float = SIGNIFICANT) -> DataFrame:
    """``(first_word, second_word, n_pair, score)`` of the significant pairs of successive words.

    Rows equal in ``key`` are copies and count once. ``score`` is the log-likelihood ratio of the
    pair against words that follow each other at random; only pairs that occur more often than
    expected are returned. Pairs are counted before anything is joined, so a frequent word weighs
    no more than the number of its different neighbours.
    """
    once = texts.select(key, text).dropDuplicates([key]).select(tokenize(text).alias("words")).where(F.size("words") > 1)
    ahead = F.arrays_zip(
        F.slice("words", F.lit(1), F.size("words") - 1).alias("first_word"), F.slice("words", F.lit(2), F.size("words") - 1).alias("second_word")
    )
    pairs = once.select(F.inline(ahead)).toDF("first_word", "second_word")
    counts = settled(pairs.groupBy("first_word", "second_word").agg(F.count("*").alias("n_pair")), "word_pairs")
    total = float(counts.agg(F.coalesce(F.sum("n_pair"), F.lit(0))).first()[0])
    firsts = counts.groupBy("first_word").agg(F.sum("n_pair").cast("double").alias("a"))
    seconds = counts.groupBy("second_word").agg(F.sum("n_pair").cast("double").alias("b"))
    k, a, b, n = F.col("n_pair").cast("double"), F.col("a"), F.col("b"), F.lit(total)

    def part(count: Column, expected: Column) -> Column:
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    score = 2 * (
        part(k, a * b / n)
        + part(a - k, a * (n - b) / n)
        + part(b - k, (n - a) * b / n)
        + part(n - a - b + k, (n - a) * (n - b) / n)
    )
    often = counts.where(F.col("n_pair") >= least).join(firsts, "first_word").join(seconds, "second_word").where(k > a * b / n)
    return often.select("first_word", "second_word", "n_pair", score.alias("score")).where(F.col("score") > significant)
