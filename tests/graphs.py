"""Helpers that build small edge tables and read results back as plain Python."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.operators.ranking import recommendation_lists, render_recs

EDGE_SCHEMA = "follower_id bigint, followee_id bigint"


def edges_of(spark: SparkSession, graph: dict[int, list[int]]) -> DataFrame:
    """Edge rows of ``{user: [followees]}``, repeats kept."""
    rows = [(u, f) for u, fs in graph.items() for f in fs]
    return spark.createDataFrame(rows, EDGE_SCHEMA)


def lines_by_user(recs: DataFrame, edges: DataFrame) -> dict[int, str]:
    """``{user: "id(n) id(n) "}`` for every following user, as the text output renders it."""
    users = edges.select(F.col("follower_id").alias("user_id")).distinct()
    rendered = render_recs(recommendation_lists(recs, users))
    return {r["user_id"]: r["recs"] for r in rendered.collect()}


def recs_by_user(recs: DataFrame) -> dict[int, list[tuple[int, int]]]:
    """``{user: [(candidate, n_common), ...]}`` in rank order."""
    out: dict[int, list[tuple[int, int, int]]] = {}
    for r in recs.collect():
        out.setdefault(r["user_id"], []).append((r["rec_rank"], r["candidate_id"], r["n_common"]))
    return {u: [(c, n) for _, c, n in sorted(v)] for u, v in out.items()}
