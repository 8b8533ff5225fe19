"""Graph jobs over the ``follow_edges`` table.

``follow_edges`` holds one row per follow event as delivered: repeated rows,
re-follows at later times, self-follows, and null followees for deleted
accounts. Every job here first reduces it to the distinct non-null edge set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cofollow.operators import edges as E
from cofollow.operators.pairs import cofollower_pairs as _pairs
from cofollow.operators.pairs import count_meetings
from cofollow.operators.pairs import pair_fanout as _fanout
from cofollow.operators.pairs import shared_followees
from cofollow.operators.ranking import cap_neighbors, recommendation_lists as _lists, render_recs
from cofollow.plans import recommend as R
from cofollow.sources.tables import read_table

FOLLOW_COLUMNS = ["follower_id", "followee_id"]


def follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw follow rows."""
    return read_table(spark, data_dir, "follow_edges")


def graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct non-null edge set of ``follow_edges``."""
    return E.distinct_edges(follows(spark, data_dir))


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each follow once, however often it was delivered or repeated."""
    return graph(spark, data_dir)


def reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transposed graph."""
    return E.reverse_edges(graph(spark, data_dir))


def tagged_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge at both ends, tagged ``follower`` or ``followee``."""
    return E.tag_neighbors(graph(spark, data_dir))


def follower_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each followed account with its sorted followers."""
    return E.follower_lists(graph(spark, data_dir))


def adjacency_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user with its sorted followees, also as adjacency text."""
    return E.adjacency_from_edges(graph(spark, data_dir))


def neighbor_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, its followers and followees side by side."""
    return E.neighbor_index(graph(spark, data_dir))


def follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree per account."""
    return E.follower_counts(graph(spark, data_dir))


def followee_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree per user."""
    return E.followee_counts(graph(spark, data_dir))


def top_followed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most-followed accounts."""
    return E.top_followed_accounts(graph(spark, data_dir), 100)


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of accounts that follow each other."""
    return E.mutual_follows(graph(spark, data_dir))


def self_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that follow themselves, with their row counts."""
    return E.self_follows(follows(spark, data_dir))


def duplicate_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follows present in more than one row."""
    return E.duplicate_edges(follows(spark, data_dir))


def pair_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many co-follower pairs each followed account adds to scoring."""
    return _fanout(graph(spark, data_dir))


def capped_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most ten tagged neighbor rows per account, lowest neighbor ids first."""
    return cap_neighbors(E.tag_neighbors(graph(spark, data_dir)), 10, "both")


def cofollower_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs of distinct users following the same account, once per account."""
    return _pairs(graph(spark, data_dir))


def common_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared followed accounts per ordered pair of users."""
    return count_meetings(shared_followees(graph(spark, data_dir))).drop("part", "place")


def unfollowed_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored pairs whose candidate the user does not follow."""
    return R.scored_candidates(graph(spark, data_dir))


def ranked_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible candidate of every user with its rank."""
    return R.ranked_candidates(graph(spark, data_dir))


def who_to_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten best accounts not yet followed, by shared followees."""
    return R.who_to_follow(graph(spark, data_dir), 10)


def who_to_follow_top_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's three best accounts not yet followed."""
    return R.who_to_follow(graph(spark, data_dir), 3)


def recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per following user with its ranked list, empty when nobody qualifies."""
    edges = graph(spark, data_dir)
    users = edges.select("follower_id").withColumnRenamed("follower_id", "user_id").distinct()
    return _lists(R.who_to_follow(edges, 10), users)


def recommendation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered lists ``(user_id, recs, line)`` for every following user."""
    return render_recs(recommendation_lists(spark, data_dir))


def who_to_follow_by_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts ranked by shared followers, excluding the user's own follows."""
    return R.who_to_follow_by_followers(graph(spark, data_dir), 10)


def recommend_from_capped_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations from an index capped at ten entries per account, both directions together."""
    return R.recommend_from_capped_index(graph(spark, data_dir), 10, "both", 10)


def recommend_with_follower_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations pairing only each account's ten lowest-id followers; exclusions complete."""
    return R.recommend_from_capped_index(graph(spark, data_dir), 10, "followers", 10)


def cap_changed_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ten rows that differ between exact scoring and the capped index."""
    edges = graph(spark, data_dir)
    return R.cap_changed_recommendations(
        R.who_to_follow(edges, 10), R.recommend_from_capped_index(edges, 10, "both", 10)
    )


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each who-to-follow row with the followed accounts the user and candidate share."""
    edges = graph(spark, data_dir)
    return R.recommendation_reasons(R.who_to_follow(edges, 10), edges)


def approx_who_to_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who-to-follow with hub followers sampled, so hub work grows linearly."""
    return R.approx_who_to_follow(graph(spark, data_dir), 10)




# DuckDB statements over the same tables, stating each job's result as SQL.
# Tests run them as views named after the tables and compare results.

EDGES_SQL = (
    "edges AS (SELECT DISTINCT follower_id, followee_id FROM follow_edges "
    "WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL)"
)

DISTINCT_EDGES_SQL = f"WITH {EDGES_SQL} SELECT * FROM edges"

REVERSE_EDGES_SQL = f"WITH {EDGES_SQL} SELECT followee_id AS follower_id, follower_id AS followee_id FROM edges"

TAGGED_NEIGHBORS_SQL = f"""WITH {EDGES_SQL}
SELECT followee_id AS account_id, follower_id AS neighbor_id, 'follower' AS relation FROM edges
UNION ALL
SELECT follower_id, followee_id, 'followee' FROM edges"""

FOLLOWER_LISTS_SQL = f"""WITH {EDGES_SQL}
SELECT followee_id AS account_id, list_sort(list(follower_id)) AS followers FROM edges GROUP BY 1"""

ADJACENCY_FROM_EDGES_SQL = f"""WITH {EDGES_SQL}, lists AS (
  SELECT follower_id AS user_id, list_sort(list(followee_id)) AS followees FROM edges GROUP BY 1)
SELECT user_id, followees, CAST(user_id AS VARCHAR) || ' ' || array_to_string(followees, ' ') AS line FROM lists"""

NEIGHBOR_INDEX_SQL = f"""WITH {EDGES_SQL},
ins AS (SELECT followee_id AS account_id, list_sort(list(follower_id)) AS followers FROM edges GROUP BY 1),
outs AS (SELECT follower_id AS account_id, list_sort(list(followee_id)) AS followees FROM edges GROUP BY 1)
SELECT coalesce(ins.account_id, outs.account_id) AS account_id,
       coalesce(followers, CAST([] AS BIGINT[])) AS followers,
       coalesce(followees, CAST([] AS BIGINT[])) AS followees
FROM ins FULL OUTER JOIN outs ON ins.account_id = outs.account_id"""

FOLLOWER_COUNTS_SQL = f"""WITH {EDGES_SQL}
SELECT followee_id AS account_id, count(*) AS n_followers FROM edges GROUP BY 1"""

FOLLOWEE_COUNTS_SQL = f"""WITH {EDGES_SQL}
SELECT follower_id AS user_id, count(*) AS n_followees FROM edges GROUP BY 1"""

TOP_FOLLOWED_ACCOUNTS_SQL = f"""WITH {EDGES_SQL}, c AS (
  SELECT followee_id AS account_id, count(*) AS n_followers FROM edges GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY n_followers DESC, account_id) AS INTEGER) AS follower_rank FROM c)
SELECT * FROM r WHERE follower_rank <= 100"""

MUTUAL_FOLLOWS_SQL = f"""WITH {EDGES_SQL}
SELECT a.follower_id AS account_a, a.followee_id AS account_b FROM edges a
JOIN edges b ON a.follower_id = b.followee_id AND a.followee_id = b.follower_id
WHERE a.follower_id < a.followee_id"""

SELF_FOLLOWS_SQL = """SELECT follower_id AS account_id, count(*) AS n_rows FROM follow_edges
WHERE follower_id = followee_id GROUP BY 1"""

DUPLICATE_EDGES_SQL = """SELECT follower_id, followee_id, count(*) AS n_rows, count(DISTINCT followed_at) AS n_distinct_times
FROM follow_edges WHERE followee_id IS NOT NULL AND follower_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1"""

PAIR_FANOUT_SQL = f"""WITH {EDGES_SQL}
SELECT followee_id AS via_id, count(*) AS n_followers, count(*) * (count(*) - 1) AS n_pairs FROM edges GROUP BY 1"""

TAGGED_SQL = f"""{EDGES_SQL}, tagged AS (
  SELECT followee_id AS account_id, follower_id AS neighbor_id, 'follower' AS relation FROM edges
  UNION ALL SELECT follower_id, followee_id, 'followee' FROM edges)"""

CAPPED_NEIGHBORS_SQL = f"""WITH {TAGGED_SQL}, r AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY neighbor_id, relation) AS pos FROM tagged)
SELECT account_id, neighbor_id, relation FROM r WHERE pos <= 10"""

COFOLLOWER_PAIRS_SQL = f"""WITH {EDGES_SQL}
SELECT a.follower_id AS user_id, b.follower_id AS candidate_id, a.followee_id AS via_id
FROM edges a JOIN edges b ON a.followee_id = b.followee_id AND a.follower_id <> b.follower_id"""

SCORES_SQL = f"""{EDGES_SQL}, scores AS (
  SELECT a.follower_id AS user_id, b.follower_id AS candidate_id, count(*) AS n_common
  FROM edges a JOIN edges b ON a.followee_id = b.followee_id AND a.follower_id <> b.follower_id
  GROUP BY 1, 2),
eligible AS (
  SELECT * FROM scores s WHERE NOT EXISTS (
    SELECT 1 FROM edges e WHERE e.follower_id = s.user_id AND e.followee_id = s.candidate_id)),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n_common DESC, candidate_id) AS INTEGER) AS rec_rank
  FROM eligible)"""

COMMON_COUNTS_SQL = f"WITH {SCORES_SQL} SELECT * FROM scores"

UNFOLLOWED_CANDIDATES_SQL = f"WITH {SCORES_SQL} SELECT * FROM eligible"

RANKED_CANDIDATES_SQL = f"WITH {SCORES_SQL} SELECT * FROM ranked"

WHO_TO_FOLLOW_SQL = f"WITH {SCORES_SQL} SELECT * FROM ranked WHERE rec_rank <= 10"

RECOMMENDATION_REASONS_SQL = f"""WITH {SCORES_SQL},
top AS (SELECT * FROM ranked WHERE rec_rank <= 10)
SELECT t.user_id, t.candidate_id, t.n_common, t.rec_rank, list_sort(list(a.followee_id)) AS shared
FROM top t
JOIN edges a ON a.follower_id = t.user_id
JOIN edges b ON b.follower_id = t.candidate_id AND b.followee_id = a.followee_id
GROUP BY 1, 2, 3, 4"""

WHO_TO_FOLLOW_TOP_3_SQL = f"WITH {SCORES_SQL} SELECT * FROM ranked WHERE rec_rank <= 3"

RECOMMENDATION_LISTS_SQL = f"""WITH {SCORES_SQL},
users AS (SELECT DISTINCT follower_id AS user_id FROM edges),
lists AS (
  SELECT user_id, list({{'rec_rank': rec_rank, 'candidate_id': candidate_id, 'n_common': n_common}} ORDER BY rec_rank) AS recs
  FROM ranked WHERE rec_rank <= 10 GROUP BY 1)
SELECT u.user_id, coalesce(l.recs, []) AS recs FROM users u LEFT JOIN lists l ON u.user_id = l.user_id"""

WHO_TO_FOLLOW_BY_FOLLOWERS_SQL = f"""WITH {EDGES_SQL}, scores AS (
  SELECT a.followee_id AS user_id, b.followee_id AS candidate_id, count(*) AS n_common
  FROM edges a JOIN edges b ON a.follower_id = b.follower_id AND a.followee_id <> b.followee_id
  GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n_common DESC, candidate_id) AS INTEGER) AS rec_rank
  FROM scores s WHERE NOT EXISTS (
    SELECT 1 FROM edges e WHERE e.follower_id = s.user_id AND e.followee_id = s.candidate_id))
SELECT * FROM ranked WHERE rec_rank <= 10"""

CAPPED_SCORES_SQL = f"""{TAGGED_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY neighbor_id, relation) AS pos FROM tagged),
capped AS (SELECT account_id, neighbor_id, relation FROM r WHERE pos <= 10),
cscores AS (
  SELECT a.neighbor_id AS user_id, b.neighbor_id AS candidate_id, count(*) AS n_common
  FROM capped a JOIN capped b ON a.account_id = b.account_id AND a.neighbor_id <> b.neighbor_id
  WHERE a.relation = 'follower' AND b.relation = 'follower' GROUP BY 1, 2),
cranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n_common DESC, candidate_id) AS INTEGER) AS rec_rank
  FROM cscores s WHERE NOT EXISTS (
    SELECT 1 FROM capped c WHERE c.relation = 'followee' AND c.account_id = s.user_id AND c.neighbor_id = s.candidate_id))"""

RECOMMEND_FROM_CAPPED_INDEX_SQL = f"WITH {CAPPED_SCORES_SQL} SELECT * FROM cranked WHERE rec_rank <= 10"

RECOMMEND_WITH_FOLLOWER_CAP_SQL = f"""WITH {EDGES_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY followee_id ORDER BY follower_id) AS pos FROM edges),
kept AS (SELECT follower_id, followee_id FROM r WHERE pos <= 10),
scores AS (
  SELECT a.follower_id AS user_id, b.follower_id AS candidate_id, count(*) AS n_common
  FROM kept a JOIN kept b ON a.followee_id = b.followee_id AND a.follower_id <> b.follower_id GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n_common DESC, candidate_id) AS INTEGER) AS rec_rank
  FROM scores s WHERE NOT EXISTS (
    SELECT 1 FROM edges e WHERE e.follower_id = s.user_id AND e.followee_id = s.candidate_id))
SELECT * FROM ranked WHERE rec_rank <= 10"""

CAP_CHANGED_RECOMMENDATIONS_SQL = f"""WITH {SCORES_SQL}, {CAPPED_SCORES_SQL.replace(EDGES_SQL + ", ", "", 1)},
x AS (SELECT * FROM ranked WHERE rec_rank <= 10),
c AS (SELECT * FROM cranked WHERE rec_rank <= 10)
SELECT coalesce(x.user_id, c.user_id) AS user_id, coalesce(x.candidate_id, c.candidate_id) AS candidate_id,
       x.n_common AS exact_n, x.rec_rank AS exact_rank, c.n_common AS capped_n, c.rec_rank AS capped_rank
FROM x FULL OUTER JOIN c ON x.user_id = c.user_id AND x.candidate_id = c.candidate_id
WHERE x.n_common IS DISTINCT FROM c.n_common OR x.rec_rank IS DISTINCT FROM c.rec_rank"""
