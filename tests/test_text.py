"""Tokenizing, word counting and parsing of the text forms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cofollow.operators.words import top_words, word_count, word_count_by
from cofollow.sources.adjacency import adjacency_edges, adjacency_line_errors, parse_adjacency


def _counts(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    return {r["word"]: r["n"] for r in word_count(df, "body").collect()}


@pytest.mark.parametrize(
    "text,expected",
    [
        ("one two three two three three", {"one": 1, "two": 2, "three": 3}),
        ("The the the,", {"The": 1, "the": 1, "the,": 1}),
        ("  a\tb\r\na\f ", {"a": 2, "b": 1}),
        ("a\x0bb c\xa0d", {"a\x0bb": 1, "c\xa0d": 1}),
        ("x　y café café", {"x　y": 1, "café": 1, "café": 1}),
        ("", {}),
        (None, {}),
    ],
    ids=["sample", "case-and-punctuation", "separators", "other-spaces", "unicode-forms", "empty", "null"],
)
def test_word_count_cases(spark, text, expected):
    assert _counts(spark, [text]) == expected


def test_repeated_rows_count_each_time(spark):
    assert _counts(spark, ["a b", "a b", None]) == {"a": 2, "b": 2}


def test_word_count_by_group_keeps_null_group(spark):
    df = spark.createDataFrame([("en", "a a"), (None, "a"), (None, "b")], "lang string, body string")
    got = {(r["lang"], r["word"]): r["n"] for r in word_count_by(df, "body", ["lang"]).collect()}
    assert got == {("en", "a"): 2, (None, "a"): 1, (None, "b"): 1}


def test_top_words_ties_by_utf8_bytes(spark):
    df = spark.createDataFrame([("b a B é z",)], "body string")
    got = [(r["word"], r["word_rank"]) for r in top_words(word_count(df, "body"), 3).collect()]
    assert sorted(got, key=lambda x: x[1]) == [("B", 1), ("a", 2), ("b", 3)]


def _lines(spark, values):
    rows = [("f.txt", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_adjacency_parsing_and_errors(spark):
    # Made-up export lines covering the malformed forms.
    values = ["1 2 3", "1-345", "1 x", "1 2.5", "", "   ", "+5 007", "7", "2\t3  3\r", "9" * 25 + " 1", "١ 2"]
    lines = _lines(spark, values)
    errors = {r["line_no"] for r in adjacency_line_errors(lines).collect()}
    assert errors == {2, 3, 4, 10, 11}
    edges = sorted(tuple(r) for r in adjacency_edges(lines, on_error="drop").collect())
    assert edges == [(1, 2), (1, 3), (2, 3), (5, 7)]
    users = {r["user_id"]: list(r["followees"]) for r in parse_adjacency(lines, on_error="drop").collect()}
    assert users[7] == []


def test_adjacency_strict_mode_fails(spark):
    with pytest.raises(Exception, match="malformed adjacency line"):
        parse_adjacency(_lines(spark, ["1 2", "1 x"]), on_error="fail").collect()


def test_adjacency_rejects_unknown_mode(spark):
    with pytest.raises(ValueError):
        parse_adjacency(_lines(spark, ["1 2"]), on_error="skip")


def test_unknown_column_is_reported(spark):
    df = spark.createDataFrame([("a",)], "body string")
    with pytest.raises(AnalysisException):
        word_count(df, "text").collect()


def test_tokens_never_empty(spark):
    df = spark.createDataFrame([(" \t a  b \n",)], "body string")
    words = word_count(df, "body").where(F.length("word") == 0).count()
    assert words == 0


def test_text_files_round_trip(spark):
    from cofollow.operators.words import word_count_lines
    from cofollow.sources.lines import read_lines, write_key_value
    from cofollow.workdir import fresh_dir

    base = fresh_dir(spark, "test-text")
    # Made-up adjacency export: CRLF endings, a blank line and a bad line.
    src = spark.createDataFrame([("1 2 3\r",), ("",), ("2 3",), ("x 1",)], "value string")
    src.coalesce(1).write.text(f"{base}/in")
    lines = read_lines(spark, f"{base}/in")
    assert lines.where(F.col("file_name").endswith(".txt")).count() == 4
    edges = sorted(tuple(r) for r in adjacency_edges(lines, on_error="drop").collect())
    assert edges == [(1, 2), (1, 3), (2, 3)]
    counts = word_count(spark.createDataFrame([("b a a",)], "body string"), "body")
    write_key_value(counts, "word", "n", f"{base}/counts", ordered=True)
    assert [r["value"] for r in spark.read.text(f"{base}/counts").collect()] == ["a\t2", "b\t1"]
    assert sorted(r["line"] for r in word_count_lines(counts).collect()) == ["a\t2", "b\t1"]
