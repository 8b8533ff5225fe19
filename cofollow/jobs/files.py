"""Text-file jobs: adjacency exports in, signed indexes and rendered lists out.

Jobs that validate input write the lines they reject to a quarantine folder
(Parquet, with ``file_name``, ``line_no`` and ``value``) before going on with
the rest. Text outputs go to folders that must not exist yet; each job returns
the rows it wrote, read back from those folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.functions.text import format_list
from cofollow.operators.edges import distinct_edges, edges_from_neighbors, follower_lists, tag_neighbors
from cofollow.operators.edges import split_neighbors
from cofollow.operators.ranking import cap_neighbors, recommendation_lists, render_recs
from cofollow.plans.recommend import recommend_from_neighbors, who_to_follow
from cofollow.plans.topk import top_candidates
from cofollow.sources import adjacency as A
from cofollow.sources import signed_index as SI
from cofollow.sources.lines import read_lines, write_lines
from cofollow.sources.tables import read_table
from cofollow.workdir import fresh_dir, settled


def _graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_edges(read_table(spark, data_dir, "follow_edges"))


def quarantine(rows: DataFrame, path: str) -> None:
    """Write rejected rows to ``path`` (Parquet); the folder must not exist."""
    rows.write.mode("errorifexists").parquet(path)


def read_keyed_lines(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read ``key<TAB>rest`` lines back as ``(key, line)`` with a bigint key."""
    return spark.read.text(path).select(
        F.substring_index(F.col("value"), "\t", 1).cast("long").alias(key), F.col("value").alias("line")
    )


# --- adjacency text -------------------------------------------------------


def adjacency_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency lines that a strict run would fail on."""
    return A.adjacency_line_errors(read_table(spark, data_dir, "adjacency_lines"))


def adjacency_lines_to_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse adjacency lines into a distinct edge table, quarantining bad lines.

    Writes ``<out>/quarantine`` (rejected lines) and ``<out>/edges`` (Parquet)
    and returns the written edges.
    """
    out = out_dir or fresh_dir(spark, "adjacency_edges")
    lines = read_table(spark, data_dir, "adjacency_lines")
    quarantine(A.adjacency_line_errors(lines).select("file_name", "line_no", "value"), f"{out}/quarantine")
    A.adjacency_edges(lines, on_error="drop").write.mode("errorifexists").parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/edges")


def signed_index_from_adjacency_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The indexing job alone: valid adjacency lines to complete signed index lines."""
    out = out_dir or fresh_dir(spark, "signed_index")
    lines = read_table(spark, data_dir, "adjacency_lines")
    quarantine(A.adjacency_line_errors(lines).select("file_name", "line_no", "value"), f"{out}/quarantine/lines")
    edges = A.adjacency_edges(lines, on_error="drop")
    quarantine(SI.unstorable(edges), f"{out}/quarantine/edges")
    write_lines(SI.signed_index_lines(edges), f"{out}/index")
    return read_keyed_lines(spark, f"{out}/index", "account_id")


# --- signed index out -----------------------------------------------------


def signed_index_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the complete signed index of ``follow_edges`` as text."""
    out = out_dir or fresh_dir(spark, "signed_index")
    edges = _graph(spark, data_dir)
    quarantine(SI.unstorable(edges), f"{out}/quarantine")
    write_lines(SI.signed_index_lines(edges), f"{out}/index")
    return read_keyed_lines(spark, f"{out}/index", "account_id")


def capped_signed_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Signed index lines holding at most ten entries per account, lowest neighbor ids first."""
    out = out_dir or fresh_dir(spark, "capped_index")
    capped = cap_neighbors(tag_neighbors(SI.storable(_graph(spark, data_dir))), 10, "both")
    write_lines(SI.signed_index_lines_from_neighbors(capped), out)
    return read_keyed_lines(spark, out, "account_id")


def follower_list_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unsigned inverted lists as ``account<TAB>followers`` lines ordered by account."""
    out = out_dir or fresh_dir(spark, "follower_lists")
    lists = follower_lists(_graph(spark, data_dir))
    rendered = lists.select(
        "account_id",
        F.concat(F.col("account_id").cast("string"), F.lit("\t"), format_list("followers")).alias("line"),
    )
    write_lines(rendered, out, order_by=[F.col("account_id")])
    return read_keyed_lines(spark, out, "account_id")


def recommendation_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Who-to-follow as ``user<TAB>recs`` lines for every following user, ordered by user."""
    out = out_dir or fresh_dir(spark, "recommendation_lines")
    edges = _graph(spark, data_dir)
    users = edges.select(F.col("follower_id").alias("user_id")).distinct()
    rows = render_recs(recommendation_lists(who_to_follow(edges, 10), users))
    write_lines(rows, out, order_by=[F.col("user_id")])
    return read_rec_lines(spark, out)


def read_rec_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``user<TAB>recs`` lines into ``(user_id, recs, line)``."""
    keyed = read_keyed_lines(spark, path, "user_id")
    return keyed.select(
        "user_id", F.substring(F.col("line"), F.instr(F.col("line"), "\t") + 1, 1 << 30).alias("recs"), "line"
    )


# --- signed index in ------------------------------------------------------


def _index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_lines")


def index_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed index lines that cannot be parsed."""
    return SI.index_line_errors(_index_lines(spark, data_dir))


def parse_signed_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load a stored index into tagged neighbor rows, quarantining invalid committed lines."""
    out = out_dir or fresh_dir(spark, "index_quarantine")
    lines = _index_lines(spark, data_dir)
    quarantine(SI.index_line_errors(lines).select("file_name", "line_no", "value"), out)
    return SI.parse_signed_index(lines)


def edges_from_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edges a stored index records, from either end, once each."""
    return edges_from_neighbors(SI.parse_signed_index(_index_lines(spark, data_dir)))


def index_mirror_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored index entries whose mirror entry at the other end is missing."""
    return SI.mirror_gaps(SI.parse_signed_index(_index_lines(spark, data_dir)))



def recommend_from_stored_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recommend from a stored index alone, as stored, quarantining invalid committed lines."""
    out = out_dir or fresh_dir(spark, "index_quarantine")
    lines = _index_lines(spark, data_dir)
    quarantine(SI.index_line_errors(lines).select("file_name", "line_no", "value"), out)
    return recommend_from_neighbors(SI.parse_signed_index(lines), 10)


def recommend_from_stored_index_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The recommendation step's own text output from a stored index.

    One ``user<TAB>recs`` line per account that is the user of a scored pair or
    lists an account it follows, empty when every candidate is excluded;
    written ordered by user.
    """
    out = out_dir or fresh_dir(spark, "stored_index_recs")
    _recommend_from_lines(_index_lines(spark, data_dir), out)
    return read_rec_lines(spark, out)


def recommend_from_index_folder(
    spark: SparkSession, index: str, final: str, rejected: str | None = None, k: int = 10
) -> DataFrame:
    """Recommend from any folder of signed index text files, as :func:`recommend_from_stored_index`.

    Files in subfolders count; files and folders whose names start with ``_`` or ``.`` are skipped.
    Invalid lines go to ``rejected`` (a fresh folder if not given), ``user<TAB>recs`` lines ordered
    by user to ``final``. Both must not exist yet. Returns one row for each user and candidate.
    """
    lines = read_lines(spark, index)
    quarantine(SI.index_line_errors(lines), rejected or fresh_dir(spark, "index_quarantine"))
    return _recommend_from_lines(lines, final, k)


def _recommend_from_lines(lines: DataFrame, final: str, k: int = 10) -> DataFrame:
    """Recommend from signed index ``lines`` and write the text output to ``final``; return the ranked rows."""
    scoring, followed = split_neighbors(SI.parse_signed_index(lines))
    recs = settled(top_candidates(scoring, followed, k), "index_recommendations")
    # Users of a counted pair: followers of an account with at least two followers.
    shared = scoring.join(
        scoring.groupBy("followee_id").agg(F.count(F.lit(1)).alias("d")).where(F.col("d") >= 2),
        "followee_id",
        "left_semi",
    )
    users = shared.select(F.col("follower_id").alias("user_id")).unionByName(
        followed.select(F.col("follower_id").alias("user_id"))
    )
    write_lines(render_recs(recommendation_lists(recs, users)), final, order_by=[F.col("user_id")])
    return recs


# DuckDB statements over the same tables, stating each job's result as SQL.
# Tests run them as views named after the tables and compare results.

# Tokens: maximal runs of characters other than space, tab, LF, CR, form feed.
_TOKENS = r"regexp_extract_all(value, '[^ \t\n\r\f]+')"

_ADJACENCY_SQL = f"""toks AS (
  SELECT file_name, line_no, value, {_TOKENS} AS t FROM adjacency_lines),
checked AS (
  SELECT *, len(t) AS n,
    list_bool_and(list_transform(t, lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)) AS ok
  FROM toks),
valid AS (SELECT list_transform(t, lambda x: CAST(x AS BIGINT)) AS ids FROM checked WHERE n > 0 AND ok),
adj_edges AS (SELECT DISTINCT ids[1] AS follower_id, unnest(ids[2:]) AS followee_id FROM valid)"""

ADJACENCY_LINES_TO_EDGES_SQL = f"WITH {_ADJACENCY_SQL} SELECT * FROM adj_edges"

ADJACENCY_LINE_ERRORS_SQL = f"WITH {_ADJACENCY_SQL} SELECT file_name, line_no, value FROM checked WHERE n > 0 AND NOT ok"

_SIGNED_LINES_SQL = """storable AS (SELECT * FROM {edges} WHERE follower_id > 0 AND followee_id > 0),
ins AS (SELECT followee_id AS account_id, list_sort(list(follower_id)) AS followers FROM storable GROUP BY 1),
outs AS (SELECT follower_id AS account_id, list_sort(list(followee_id)) AS followees FROM storable GROUP BY 1),
signed AS (
  SELECT coalesce(ins.account_id, outs.account_id) AS account_id,
         list_concat(coalesce(followers, CAST([] AS BIGINT[])),
                     list_transform(coalesce(followees, CAST([] AS BIGINT[])), lambda x: -x)) AS entries
  FROM ins FULL OUTER JOIN outs ON ins.account_id = outs.account_id)
SELECT account_id, CAST(account_id AS VARCHAR) || chr(9) ||
       array_to_string(list_transform(entries, lambda x: CAST(x AS VARCHAR) || ' '), '') AS line FROM signed"""

_EDGES_SQL = (
    "edges AS (SELECT DISTINCT follower_id, followee_id FROM follow_edges "
    "WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL)"
)

SIGNED_INDEX_LINES_SQL = f"WITH {_EDGES_SQL}, " + _SIGNED_LINES_SQL.format(edges="edges")

SIGNED_INDEX_FROM_ADJACENCY_LINES_SQL = f"WITH {_ADJACENCY_SQL}, " + _SIGNED_LINES_SQL.format(edges="adj_edges")

CAPPED_SIGNED_INDEX_SQL = f"""WITH {_EDGES_SQL},
storable AS (SELECT * FROM edges WHERE follower_id > 0 AND followee_id > 0),
tagged AS (
  SELECT followee_id AS account_id, follower_id AS neighbor_id, 'follower' AS relation FROM storable
  UNION ALL SELECT follower_id, followee_id, 'followee' FROM storable),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY neighbor_id, relation) AS pos FROM tagged),
kept AS (SELECT * FROM r WHERE pos <= 10),
signed AS (
  SELECT account_id,
    list_concat(
      coalesce(list_sort(list(neighbor_id) FILTER (WHERE relation = 'follower')), CAST([] AS BIGINT[])),
      list_transform(coalesce(list_sort(list(neighbor_id) FILTER (WHERE relation = 'followee')), CAST([] AS BIGINT[])), lambda x: -x)
    ) AS entries
  FROM kept GROUP BY 1)
SELECT account_id, CAST(account_id AS VARCHAR) || chr(9) ||
       array_to_string(list_transform(entries, lambda x: CAST(x AS VARCHAR) || ' '), '') AS line FROM signed"""

FOLLOWER_LIST_LINES_SQL = f"""WITH {_EDGES_SQL},
lists AS (SELECT followee_id AS account_id, list_sort(list(follower_id)) AS followers FROM edges GROUP BY 1)
SELECT account_id, CAST(account_id AS VARCHAR) || chr(9) ||
       array_to_string(list_transform(followers, lambda x: CAST(x AS VARCHAR) || ' '), '') AS line FROM lists"""

RECOMMENDATION_LINES_SQL = f"""WITH {_EDGES_SQL}, scores AS (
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
SELECT u.user_id, coalesce(l.recs, '') AS recs, CAST(u.user_id AS VARCHAR) || chr(9) || coalesce(l.recs, '') AS line
FROM users u LEFT JOIN lists l ON u.user_id = l.user_id"""

_INDEX_SQL = f"""toks AS (
  SELECT file_name, line_no, value, {_TOKENS} AS t FROM index_lines
  WHERE NOT regexp_matches(file_name, '(^|/)[_.]')),
checked AS (
  SELECT *, len(t) AS n,
    regexp_full_match(t[1], '[0-9]+') AND TRY_CAST(t[1] AS BIGINT) > 0
    AND list_bool_and(list_transform(t[2:], lambda x: regexp_full_match(x, '[+-]?[0-9]+')
        AND TRY_CAST(x AS BIGINT) IS NOT NULL AND TRY_CAST(x AS BIGINT) <> 0
        AND TRY_CAST(x AS BIGINT) <> -9223372036854775808)) AS ok
  FROM toks),
entries AS (
  SELECT CAST(t[1] AS BIGINT) AS account_id, CAST(unnest(t[2:]) AS BIGINT) AS y FROM checked WHERE n > 0 AND ok),
neighbors AS (
  SELECT DISTINCT account_id, abs(y) AS neighbor_id, CASE WHEN y > 0 THEN 'follower' ELSE 'followee' END AS relation
  FROM entries)"""

PARSE_SIGNED_INDEX_SQL = f"WITH {_INDEX_SQL} SELECT * FROM neighbors"

INDEX_LINE_ERRORS_SQL = f"WITH {_INDEX_SQL} SELECT file_name, line_no, value FROM checked WHERE n > 0 AND NOT coalesce(ok, false)"

EDGES_FROM_STORED_INDEX_SQL = f"""WITH {_INDEX_SQL}
SELECT neighbor_id AS follower_id, account_id AS followee_id FROM neighbors WHERE relation = 'follower'
UNION
SELECT account_id, neighbor_id FROM neighbors WHERE relation = 'followee'"""

INDEX_MIRROR_GAPS_SQL = f"""WITH {_INDEX_SQL}
SELECT * FROM neighbors n WHERE NOT EXISTS (
  SELECT 1 FROM neighbors m WHERE m.account_id = n.neighbor_id AND m.neighbor_id = n.account_id
    AND m.relation <> n.relation)"""

_STORED_SCORES_SQL = f"""{_INDEX_SQL},
scores AS (
  SELECT a.neighbor_id AS user_id, b.neighbor_id AS candidate_id, count(*) AS n_common
  FROM neighbors a JOIN neighbors b ON a.account_id = b.account_id AND a.neighbor_id <> b.neighbor_id
  WHERE a.relation = 'follower' AND b.relation = 'follower' GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n_common DESC, candidate_id) AS INTEGER) AS rec_rank
  FROM scores s WHERE NOT EXISTS (
    SELECT 1 FROM neighbors x WHERE x.relation = 'followee' AND x.account_id = s.user_id AND x.neighbor_id = s.candidate_id))"""

RECOMMEND_FROM_STORED_INDEX_SQL = f"WITH {_STORED_SCORES_SQL} SELECT * FROM ranked WHERE rec_rank <= 10"

RECOMMEND_FROM_STORED_INDEX_LINES_SQL = f"""WITH {_STORED_SCORES_SQL},
lists AS (
  SELECT user_id, string_agg(CAST(candidate_id AS VARCHAR) || '(' || CAST(n_common AS VARCHAR) || ') ', '' ORDER BY rec_rank) AS recs
  FROM ranked WHERE rec_rank <= 10 GROUP BY 1),
users AS (
  SELECT user_id FROM scores UNION SELECT account_id FROM neighbors WHERE relation = 'followee')
SELECT u.user_id, coalesce(l.recs, '') AS recs, CAST(u.user_id AS VARCHAR) || chr(9) || coalesce(l.recs, '') AS line
FROM users u LEFT JOIN lists l ON u.user_id = l.user_id"""
