"""Adjacency text: ``user f1 f2 ...`` lines to edges.

A line splits into tokens at runs of space, tab, LF, CR and form feed. It is
valid when every token is an optional sign and ASCII digits whose value fits
in 64 bits; the first token is the user, the others are accounts it follows.
Blank lines are skipped. A line with any bad token is an error: by default the
job fails on it, and with ``on_error='drop'`` the whole line is left out and
can be written to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.functions.text import parse_id, tokenize

ERROR_MODES = ("fail", "drop")


def _parsed(lines: DataFrame, value: str = "value") -> DataFrame:
    tokens = tokenize(value)
    ids = F.transform(tokens, parse_id)
    return lines.withColumn("_ids", ids).withColumn("_n", F.size("_ids"))


def _is_valid(ids: str = "_ids") -> F.Column:
    return F.forall(F.col(ids), lambda x: x.isNotNull())


def adjacency_line_errors(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines with tokens of which at least one is not a 64-bit decimal id, unchanged."""
    parsed = _parsed(lines, value)
    return parsed.where((F.col("_n") > 0) & ~_is_valid()).drop("_ids", "_n")


def parse_adjacency(lines: DataFrame, on_error: str = "fail", value: str = "value") -> DataFrame:
    """Typed adjacency rows ``(user_id, followees)`` from lines of text.

    ``followees`` keeps the line's order and repeats; a user alone on a line
    gets an empty list. With ``on_error='fail'`` a bad line raises when the
    plan runs.
    """
    if on_error not in ERROR_MODES:
        raise ValueError(f"on_error must be one of {ERROR_MODES}, not {on_error!r}")
    parsed = _parsed(lines, value).where(F.col("_n") > 0)
    if on_error == "drop":
        parsed = parsed.where(_is_valid())
    else:
        parsed = parsed.withColumn(
            "_ids",
            F.when(_is_valid(), F.col("_ids")).otherwise(
                F.raise_error(F.concat(F.lit("malformed adjacency line: "), F.col(value)))
            ),
        )
    return parsed.select(
        F.get("_ids", 0).alias("user_id"),
        F.slice("_ids", 2, F.greatest(F.col("_n") - 1, F.lit(0))).alias("followees"),
    )


def to_edges(adjacency: DataFrame) -> DataFrame:
    """One edge per listed followee; an empty list gives no row."""
    return adjacency.select("user_id", F.explode("followees").alias("followee_id")).select(
        F.col("user_id").alias("follower_id"), "followee_id"
    )


def adjacency_edges(lines: DataFrame, on_error: str = "fail", value: str = "value") -> DataFrame:
    """The distinct edge set of a collection of adjacency lines."""
    return to_edges(parse_adjacency(lines, on_error, value)).distinct()
