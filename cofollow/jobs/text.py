"""Word-count jobs over ``posts.body`` and ``documents.text``.

Words are maximal runs of characters other than space, tab, LF, CR and form
feed, kept exactly as written. Every row counts, re-delivered copies included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.operators import collocations as C
from cofollow.operators import sketches as S
from cofollow.operators import words as W
from cofollow.sources.lines import read_lines, write_lines
from cofollow.sources.tables import read_table
from cofollow.workdir import fresh_dir, settled


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw posts."""
    return read_table(spark, data_dir, "posts")


def post_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, n)`` over every post body."""
    return W.word_count(posts(spark, data_dir), "body")


def word_count(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Count post words, write ``word<TAB>n`` lines to a new folder, and return the counts."""
    path = out_path or fresh_dir(spark, "word_count")
    counts = settled(post_word_counts(spark, data_dir), "word_counts")
    write_lines(W.word_count_lines(counts), path)
    return counts


def word_count_lines(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Post word counts as ``word<TAB>n`` lines, written in UTF-8 byte order of the word."""
    path = out_path or fresh_dir(spark, "word_count_lines")
    counts = settled(post_word_counts(spark, data_dir), "word_counts")
    write_lines(W.word_count_lines(counts), path, order_by=[W.utf8_order()])
    return counts.select("word", F.concat(F.col("word"), F.lit("\t"), F.col("n").cast("string")).alias("line"))


def count_text_files(spark: SparkSession, path: str, out_path: str | None = None) -> DataFrame:
    """Count the words of a text file or folder, write ``word<TAB>n`` lines by word, and return the counts."""
    counts = settled(W.word_count(read_lines(spark, path), "value"), "word_counts")
    write_lines(W.word_count_lines(counts), out_path or fresh_dir(spark, "text_file_words"), order_by=[W.utf8_order()])
    return counts


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(post_id, word)`` row per token occurrence."""
    return W.tokens(posts(spark, data_dir), "body", ["post_id"])


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent post words."""
    return W.top_words(post_word_counts(spark, data_dir), 100)


def word_count_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per detected language; null language is one group."""
    return W.word_count_by(posts(spark, data_dir), "body", ["lang"])


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the shared document collection."""
    return W.word_count(read_table(spark, data_dir, "documents"), "text")


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct post words."""
    return S.approx_distinct_words(posts(spark, data_dir), "body")


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the hundred most frequent post words, from one pass with bounded memory."""
    return S.approx_top_words(posts(spark, data_dir), "body", 100)


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of neighbouring post words that recur more often than chance explains."""
    return C.word_collocations(posts(spark, data_dir), "body", "post_id")


# DuckDB statements over the same tables, stating each job's result as SQL.
# Tests run them as views named after the tables and compare results.

# Tokens: maximal runs of characters other than space, tab, LF, CR, form feed.
_POST_TOKENS = r"""toks AS (SELECT post_id, lang, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM posts)"""

POST_TOKENS_SQL = f"WITH {_POST_TOKENS} SELECT post_id, word FROM toks"

WORD_COUNT_SQL = f"WITH {_POST_TOKENS} SELECT word, count(*) AS n FROM toks GROUP BY 1"

WORD_COUNT_LINES_SQL = f"WITH {_POST_TOKENS} SELECT word, word || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM toks GROUP BY 1"

TOP_WORDS_SQL = f"""WITH {_POST_TOKENS}, c AS (SELECT word, count(*) AS n FROM toks GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY n DESC, encode(word)) AS INTEGER) AS word_rank FROM c)
SELECT * FROM r WHERE word_rank <= 100"""

WORD_COUNT_BY_LANG_SQL = f"WITH {_POST_TOKENS} SELECT lang, word, count(*) AS n FROM toks GROUP BY 1, 2"

DOCUMENT_WORD_COUNT_SQL = r"""SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents) GROUP BY 1"""

WORD_COLLOCATIONS_SQL = r"""WITH w AS (
  SELECT post_id, unnest(w) AS x, generate_subscripts(w, 1) AS i FROM (
    SELECT post_id, regexp_extract_all(any_value(body), '[^ \t\n\r\f]+') AS w FROM posts GROUP BY 1)),
pairs AS (SELECT x, lead(x) OVER (PARTITION BY post_id ORDER BY i) AS y FROM w),
p AS MATERIALIZED (SELECT x, y, count(*)::DOUBLE AS k FROM pairs WHERE y IS NOT NULL GROUP BY ALL),
t AS (
  SELECT p.*, a.a, b.b, (SELECT sum(k) FROM p) AS n
  FROM p JOIN (SELECT x, sum(k) AS a FROM p GROUP BY 1) a USING (x) JOIN (SELECT y, sum(k) AS b FROM p GROUP BY 1) b USING (y)),
s AS (
  SELECT *, 2 * (k * ln(k * n / (a * b))
    + CASE WHEN a > k THEN (a - k) * ln((a - k) * n / (a * (n - b))) ELSE 0 END
    + CASE WHEN b > k THEN (b - k) * ln((b - k) * n / ((n - a) * b)) ELSE 0 END
    + CASE WHEN n - a - b + k > 0 THEN (n - a - b + k) * ln((n - a - b + k) * n / ((n - a) * (n - b))) ELSE 0 END) AS score
  FROM t)
SELECT x AS first_word, y AS second_word, k::BIGINT AS n_pair, score FROM s WHERE k >= 2 AND k > a * b / n AND score > 10.83"""
