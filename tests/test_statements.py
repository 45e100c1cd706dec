"""Every query with a reference SQL statement must exactly match its result in DuckDB."""

from functools import partial

import pytest

from postloom.operators import postings
from postloom.queries import all_queries, streams
from postloom.queries.statements import list_sql_queries, load_statement
from postloom.streaming.replay import Replay
from tests.awkward import write_minimal_dataset
from tests.comparison import assert_same_table, run_sql

# Queries that switch join strategy when a lookup table is too large to broadcast.
QUERIES_WITH_LOOKUPS = [
    "frequent_phrases",
    "hashtag_groups",
    "hashtag_keywords",
    "hashtag_pairs",
    "markov_sentences",
    "migrate_spool",
    "noun_descriptions",
    "pattern_shapes",
    "repost_origins",
    "search_hashtag_posts",
    "search_patterns",
    "search_phrase",
    "search_ranked",
    "search_words",
]

QUERIES_WITH_POSTING_LISTS = """
    apply_delete_notices backfill_days collect_and_index daily_index_stream hashtag_index
    inverted_index mention_index merge_word_index origin_index pattern_index
    pattern_index_without_dots publish_day purge_flooding_authors refresh_late_days run_daily
    run_daily_tsv weekly_indexes word_index word_index_sharded
""".split()

QUERIES_WITH_WATERMARKS = [
    "author_sessions_stream",
    "daily_index_stream",
    "deleted_posts_stream",
    "distinct_posts_stream",
    "hashtag_windows_stream",
]


def assert_query_matches_statement(spark, data_dir: str, name: str) -> int:
    """Assert that a query matches its reference SQL and return the row count."""
    expected = run_sql(load_statement(name), data_dir)
    assert_same_table(all_queries()[name](spark, data_dir), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, awkward_data, name):
    assert assert_query_matches_statement(spark, awkward_data, name) > 0


@pytest.mark.slow
@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_query_matches_without_broadcasts(spark, awkward_data, no_broadcasts, name):
    assert assert_query_matches_statement(spark, awkward_data, name) > 0


@pytest.mark.slow
@pytest.mark.parametrize("name", QUERIES_WITH_POSTING_LISTS)
def test_query_matches_with_sharded_aggregation(spark, awkward_data, monkeypatch, name):
    monkeypatch.setattr(postings, "POSTS_PER_SHARD", 1)
    assert assert_query_matches_statement(spark, awkward_data, name) > 0


@pytest.mark.slow
@pytest.mark.parametrize("name", QUERIES_WITH_WATERMARKS)
def test_stream_matches_with_smaller_micro_batches(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(streams, "Replay", partial(Replay, least_stretches=5))
    assert assert_query_matches_statement(spark, awkward_data, name) > 0


@pytest.mark.parametrize(
    "name",
    [
        "word_index",
        "run_daily_tsv",
        "weekly_indexes",
        "collect_and_index",
        "search_ranked",
    ],
)
def test_query_returns_no_rows_without_indexable_input(spark, tmp_path, name):
    write_minimal_dataset(tmp_path)
    assert assert_query_matches_statement(spark, str(tmp_path), name) == 0
