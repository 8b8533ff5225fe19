"""Word counting over text columns.

A word is a maximal run of characters other than space, tab, LF, CR and form
feed, compared by exact code points: case, punctuation and Unicode form are
kept as written. Null text has no words. Counting is a ``groupBy`` whose
partial aggregate runs before the shuffle, so a frequent word costs one row
per partition on the wire, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cofollow.functions.text import tokenize


def tokens(df: DataFrame, text_col: str, keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns and ``word``."""
    keep = keep or []
    return df.select(*keep, F.explode(tokenize(text_col)).alias("word"))


def count_tokens(words: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences per word (and per ``by`` group): ``(..., word, n)``."""
    by = by or []
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def word_count(df: DataFrame, text_col: str) -> DataFrame:
    """``(word, n)`` over every row of ``df``; repeated rows count each time."""
    return count_tokens(tokens(df, text_col))


def word_count_by(df: DataFrame, text_col: str, by: list[str]) -> DataFrame:
    """``(*by, word, n)``: word counts within each group; null group keys form one group."""
    return count_tokens(tokens(df, text_col, by), by)


def utf8_order(word: str = "word") -> F.Column:
    """Order words by their UTF-8 bytes as unsigned values."""
    return F.encode(F.col(word), "UTF-8")


def top_words(counts: DataFrame, n: int = 100, count_col: str = "n") -> DataFrame:
    """The ``n`` most frequent words, ranked by count, then by UTF-8 bytes.

    ``orderBy().limit()`` keeps the top ``n`` in every partition before one
    task merges them; the rank is then numbered over those ``n`` rows.
    """
    order = [F.desc(count_col), F.asc(utf8_order())]
    top = counts.orderBy(*order).limit(n)
    return top.withColumn("word_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def word_count_lines(counts: DataFrame) -> DataFrame:
    """``(word, line)`` with ``line = word<TAB>n``."""
    return counts.select("word", F.concat(F.col("word"), F.lit("\t"), F.col("n").cast("string")).alias("line"))
