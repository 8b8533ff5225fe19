"""Every job against its SQL statement, run by DuckDB over the same tables.

Runs at sf0.01 and on the small table copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from cofollow.jobs import files, graph, incremental, recommender, streams, text
from tests.conftest import duck, rows_of, sql_rows

CASES = [
    ("distinct_edges", graph.distinct_edges, graph.DISTINCT_EDGES_SQL),
    ("reverse_edges", graph.reverse_edges, graph.REVERSE_EDGES_SQL),
    ("tagged_neighbors", graph.tagged_neighbors, graph.TAGGED_NEIGHBORS_SQL),
    ("follower_lists", graph.follower_lists, graph.FOLLOWER_LISTS_SQL),
    ("adjacency_from_edges", graph.adjacency_from_edges, graph.ADJACENCY_FROM_EDGES_SQL),
    ("neighbor_index", graph.neighbor_index, graph.NEIGHBOR_INDEX_SQL),
    ("follower_counts", graph.follower_counts, graph.FOLLOWER_COUNTS_SQL),
    ("followee_counts", graph.followee_counts, graph.FOLLOWEE_COUNTS_SQL),
    ("top_followed_accounts", graph.top_followed_accounts, graph.TOP_FOLLOWED_ACCOUNTS_SQL),
    ("mutual_follows", graph.mutual_follows, graph.MUTUAL_FOLLOWS_SQL),
    ("self_follows", graph.self_follows, graph.SELF_FOLLOWS_SQL),
    ("duplicate_edges", graph.duplicate_edges, graph.DUPLICATE_EDGES_SQL),
    ("pair_fanout", graph.pair_fanout, graph.PAIR_FANOUT_SQL),
    ("capped_neighbors", graph.capped_neighbors, graph.CAPPED_NEIGHBORS_SQL),
    ("cofollower_pairs", graph.cofollower_pairs, graph.COFOLLOWER_PAIRS_SQL),
    ("common_counts", graph.common_counts, graph.COMMON_COUNTS_SQL),
    ("unfollowed_candidates", graph.unfollowed_candidates, graph.UNFOLLOWED_CANDIDATES_SQL),
    ("ranked_candidates", graph.ranked_candidates, graph.RANKED_CANDIDATES_SQL),
    ("who_to_follow", graph.who_to_follow, graph.WHO_TO_FOLLOW_SQL),
    ("who_to_follow_top_3", graph.who_to_follow_top_3, graph.WHO_TO_FOLLOW_TOP_3_SQL),
    ("recommendation_reasons", graph.recommendation_reasons, graph.RECOMMENDATION_REASONS_SQL),
    ("recommendation_lists", graph.recommendation_lists, graph.RECOMMENDATION_LISTS_SQL),
    ("who_to_follow_by_followers", graph.who_to_follow_by_followers, graph.WHO_TO_FOLLOW_BY_FOLLOWERS_SQL),
    ("recommend_from_capped_index", graph.recommend_from_capped_index, graph.RECOMMEND_FROM_CAPPED_INDEX_SQL),
    ("recommend_with_follower_cap", graph.recommend_with_follower_cap, graph.RECOMMEND_WITH_FOLLOWER_CAP_SQL),
    ("cap_changed_recommendations", graph.cap_changed_recommendations, graph.CAP_CHANGED_RECOMMENDATIONS_SQL),
    ("adjacency_lines_to_edges", files.adjacency_lines_to_edges, files.ADJACENCY_LINES_TO_EDGES_SQL),
    ("adjacency_line_errors", files.adjacency_line_errors, files.ADJACENCY_LINE_ERRORS_SQL),
    ("signed_index_lines", files.signed_index_lines, files.SIGNED_INDEX_LINES_SQL),
    ("signed_index_from_adjacency_lines", files.signed_index_from_adjacency_lines,
     files.SIGNED_INDEX_FROM_ADJACENCY_LINES_SQL),
    ("capped_signed_index", files.capped_signed_index, files.CAPPED_SIGNED_INDEX_SQL),
    ("follower_list_lines", files.follower_list_lines, files.FOLLOWER_LIST_LINES_SQL),
    ("recommendation_lines", files.recommendation_lines, files.RECOMMENDATION_LINES_SQL),
    ("parse_signed_index", files.parse_signed_index, files.PARSE_SIGNED_INDEX_SQL),
    ("index_line_errors", files.index_line_errors, files.INDEX_LINE_ERRORS_SQL),
    ("edges_from_stored_index", files.edges_from_stored_index, files.EDGES_FROM_STORED_INDEX_SQL),
    ("index_mirror_gaps", files.index_mirror_gaps, files.INDEX_MIRROR_GAPS_SQL),
    ("recommend_from_stored_index", files.recommend_from_stored_index, files.RECOMMEND_FROM_STORED_INDEX_SQL),
    ("recommend_from_stored_index_lines", files.recommend_from_stored_index_lines,
     files.RECOMMEND_FROM_STORED_INDEX_LINES_SQL),
    ("who_to_follow_from_adjacency_lines", recommender.who_to_follow_from_adjacency_lines,
     recommender.WHO_TO_FOLLOW_FROM_ADJACENCY_LINES_SQL),
    ("post_tokens", text.post_tokens, text.POST_TOKENS_SQL),
    ("word_count", text.word_count, text.WORD_COUNT_SQL),
    ("word_count_lines", text.word_count_lines, text.WORD_COUNT_LINES_SQL),
    ("top_words", text.top_words, text.TOP_WORDS_SQL),
    ("word_count_by_lang", text.word_count_by_lang, text.WORD_COUNT_BY_LANG_SQL),
    ("document_word_count", text.document_word_count, text.DOCUMENT_WORD_COUNT_SQL),
    ("merge_follow_edges", incremental.merge_follow_edges, incremental.MERGE_FOLLOW_EDGES_SQL),
    ("refresh_word_count", incremental.refresh_word_count, incremental.REFRESH_WORD_COUNT_SQL),
    ("refresh_recommendations", incremental.refresh_recommendations, incremental.REFRESH_RECOMMENDATIONS_SQL),
    ("streaming_distinct_edges", streams.streaming_distinct_edges, streams.STREAMING_DISTINCT_EDGES_SQL),
    ("streaming_follower_counts", streams.streaming_follower_counts, streams.STREAMING_FOLLOWER_COUNTS_SQL),
    ("streaming_word_count", streams.streaming_word_count, streams.STREAMING_WORD_COUNT_SQL),
    ("streaming_who_to_follow", streams.streaming_who_to_follow, streams.STREAMING_WHO_TO_FOLLOW_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    path, con = folder
    expected = sql_rows(con, sql)
    got = rows_of(job(spark, path))
    assert len(got) == len(expected), name
    assert got == expected, name
