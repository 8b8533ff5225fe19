"""The two-step recommender run: adjacency lines in, signed index in between, lines out.

Step 1 (indexing) parses the input, quarantines bad lines and writes the
signed index of the edge set into a new attempt folder under the intermediate
folder, marking the attempt complete last. Step 2 (recommending) reads only that folder, so a run
stopped after step 1 resumes from the index without rereading the input. The
final folder gets ``user<TAB>recs`` lines ordered by user.

The signed form cannot hold ids of 0 or less; such edges are kept beside the
index in ``other_edges`` (Parquet) so the result stays exact.

Command line::

    python -m cofollow.jobs.recommender INPUT INTERMEDIATE FINAL [--k 10]

``INPUT`` is a lines table (Parquet with ``file_name``, ``line_no``, ``value``)
or, with ``--text``, a folder of plain-text adjacency files.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.operators.edges import split_neighbors
from cofollow.operators.ranking import recommendation_lists, render_recs
from cofollow.plans.topk import top_candidates
from cofollow.sources import adjacency as A
from cofollow.sources import signed_index as SI
from cofollow.sources.commits import hadoop_fs
from cofollow.sources.lines import read_lines, write_lines
from cofollow.workdir import fresh_dir

INDEX = "index"
OTHER_EDGES = "other_edges"
QUARANTINE = "quarantine"


def committed_attempt(spark: SparkSession, intermediate: str) -> str | None:
    """The folder of a completed index step under ``intermediate``, if any.

    Each attempt writes into its own ``attempt-<id>`` folder and finishes by
    writing ``done``; Spark's output committer adds ``_SUCCESS`` to a folder
    only when its write completed.
    """
    fs, pattern = hadoop_fs(spark, f"{intermediate}/attempt-*/done/_SUCCESS")
    found = fs.globStatus(pattern)
    if not found:
        return None
    done = sorted(str(status.getPath().toString()) for status in found)
    return done[0].rsplit("/", 2)[0]


def index_step(spark: SparkSession, lines: DataFrame, intermediate: str) -> str:
    """Write the signed index of the valid lines' edge set, quarantining bad lines.

    Returns the attempt folder. Skipped when ``intermediate`` already holds a
    completed attempt; an attempt cut short is left as it is and ignored.
    """
    done = committed_attempt(spark, intermediate)
    if done is not None:
        return done
    attempt = f"{intermediate}/attempt-{uuid.uuid4().hex}"
    cols = [c for c in ("file_name", "line_no", "value") if c in lines.columns]
    A.adjacency_line_errors(lines).select(*cols).write.parquet(f"{attempt}/{QUARANTINE}")
    edges = A.adjacency_edges(lines, on_error="drop")
    SI.unstorable(edges).write.parquet(f"{attempt}/{OTHER_EDGES}")
    SI.signed_index_lines(edges).select(F.col("line").alias("value")).write.text(f"{attempt}/{INDEX}")
    spark.createDataFrame([(attempt,)], "value string").coalesce(1).write.text(f"{attempt}/done")
    return attempt


def recommend_step(spark: SparkSession, attempt: str, final: str, k: int = 10) -> DataFrame:
    """Recommend from the stored index and write ``user<TAB>recs`` lines ordered by user.

    Every user that follows someone gets a line, empty when nobody qualifies.
    Returns ``(user_id, recs)`` as written.
    """
    stored = spark.read.text(f"{attempt}/{INDEX}").select(F.lit(INDEX).alias("file_name"), "value")
    scoring, followed = split_neighbors(SI.parse_signed_index(stored))
    other = spark.read.parquet(f"{attempt}/{OTHER_EDGES}")
    return _write_recommendations(scoring.unionByName(other), followed.unionByName(other), final, k)


def _write_recommendations(scoring: DataFrame, followed: DataFrame, final: str, k: int) -> DataFrame:
    users = followed.select(F.col("follower_id").alias("user_id")).distinct()
    rows = render_recs(recommendation_lists(top_candidates(scoring, followed, k), users))
    write_lines(rows, final, order_by=[F.col("user_id")])
    parts = F.split(F.col("value"), "\t", 2)
    return followed.sparkSession.read.text(final).select(
        F.get(parts, 0).cast("long").alias("user_id"), F.get(parts, 1).alias("recs")
    )


def run(spark: SparkSession, lines: DataFrame, intermediate: str, final: str, k: int = 10) -> DataFrame:
    """Both steps; the index step is skipped when its output is already complete."""
    attempt = index_step(spark, lines, intermediate)
    return recommend_step(spark, attempt, final, k)


def who_to_follow_from_adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-step run over the ``adjacency_lines`` table, into fresh folders."""
    base = fresh_dir(spark, "who_to_follow_run")
    lines = spark.read.parquet(f"{data_dir.rstrip('/')}/adjacency_lines.parquet")
    return run(spark, lines, f"{base}/intermediate", f"{base}/final", 10)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Who-to-follow from adjacency lines, in two steps.")
    parser.add_argument("input")
    parser.add_argument("intermediate")
    parser.add_argument("final")
    parser.add_argument("--k", type=int, default=10)
    parser.add_argument("--text", action="store_true", help="input is a folder of plain-text files")
    args = parser.parse_args(argv)
    from cofollow.session import get_session

    spark = get_session("who_to_follow")
    lines = read_lines(spark, args.input) if args.text else spark.read.parquet(args.input)
    run(spark, lines, args.intermediate, args.final, args.k)


if __name__ == "__main__":
    main()


# DuckDB statement stating the two-step run's final lines as SQL, over the
# adjacency_lines table; tests compare the run with it.
WHO_TO_FOLLOW_FROM_ADJACENCY_LINES_SQL = r"""WITH toks AS (
  SELECT regexp_extract_all(value, '[^ \t\n\r\f]+') AS t FROM adjacency_lines),
checked AS (
  SELECT t, len(t) AS n,
    list_bool_and(list_transform(t, lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)) AS ok
  FROM toks),
valid AS (SELECT list_transform(t, lambda x: CAST(x AS BIGINT)) AS ids FROM checked WHERE n > 0 AND ok),
edges AS (SELECT DISTINCT ids[1] AS follower_id, unnest(ids[2:]) AS followee_id FROM valid),
scores AS (
  SELECT a.follower_id AS user_id, b.follower_id AS candidate_id, count(*) AS n_common
  FROM edges a JOIN edges b ON a.followee_id = b.followee_id AND a.follower_id <> b.follower_id GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_common DESC, candidate_id) AS rec_rank
  FROM scores s WHERE NOT EXISTS (
    SELECT 1 FROM edges e WHERE e.follower_id = s.user_id AND e.followee_id = s.candidate_id)),
lists AS (
  SELECT user_id, string_agg(CAST(candidate_id AS VARCHAR) || '(' || CAST(n_common AS VARCHAR) || ') ', '' ORDER BY rec_rank) AS recs
  FROM ranked WHERE rec_rank <= 10 GROUP BY 1),
users AS (SELECT DISTINCT follower_id AS user_id FROM edges)
SELECT u.user_id, coalesce(l.recs, '') AS recs FROM users u LEFT JOIN lists l ON u.user_id = l.user_id"""
