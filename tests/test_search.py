"""Searches use the published indexes with predicate pushdown and partition pruning."""

import pytest

from postloom.schemas import SEARCHES
from postloom.search.published import PublishedSearch
from postloom.search.words import searched_words
from postloom.sources.warehouse import WORD_INDEX
from tests.builders import digest, make_df, make_daily_job, post, collect_sorted_rows

SUNDAY = "20130106"
MONDAY = "20130107"
TUESDAY = "20130108"
ROWS = [
    post(1, "big data is fun", SUNDAY, hash="t"),
    post(2, "big data is big", MONDAY, hash="t", name="ann", rtcnt=3),
    post(3, "data", TUESDAY),
]
SEARCH_QUERIES = [
    ("words", "Big data"),
    ("phrase", "is big"),
    ("pattern", "big * is"),
    ("hashtag", "t"),
]


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    job = make_daily_job(
        spark, tmp_path_factory.mktemp("search"), ROWS, backup_path=None
    )
    job.run(job.raw.partitions())
    return PublishedSearch(job.raw, job.warehouse)


@pytest.fixture
def searches(spark):
    return make_df(
        spark,
        [(n, *query, MONDAY, None) for n, query in enumerate(SEARCH_QUERIES)],
        SEARCHES,
    )


def get_input_partitions(df, table: str) -> set[str]:
    return {
        file.split("yymmdd=")[1][:8] for file in df.inputFiles() if f"/{table}/" in file
    }


def test_word_and_date_filters_are_pushed_down_to_index_scan(published, searches):
    postings = published.postings(WORD_INDEX, searched_words(searches))
    assert (
        "PushedFilters: [In(word, [big,data])"
        in postings._jdf.queryExecution().toString()
    )
    assert get_input_partitions(postings, WORD_INDEX) == {MONDAY, TUESDAY}


def test_only_raw_partitions_with_hits_are_read(published, searches):
    for search in published.words, published.phrase, published.hashtag:
        assert get_input_partitions(search(searches), "raw") == {MONDAY}


@pytest.mark.parametrize("most_words", [0, 100])
def test_filter_and_join_strategies_return_same_hits(
    published, searches, monkeypatch, most_words
):
    monkeypatch.setattr("postloom.search.published._MOST_WORDS_IN_FILTER", most_words)
    assert collect_sorted_rows(published.words(searches)) == [
        (0, MONDAY, digest(2), "ann", 3)
    ]
    assert collect_sorted_rows(published.phrase(searches)) == [
        (1, MONDAY, digest(2), 1)
    ]
    assert collect_sorted_rows(published.pattern(searches)) == [
        (2, 1, "big", "data", "is", 1, 3)
    ]
    assert collect_sorted_rows(published.hashtag(searches), "id", "n_hits") == [
        (digest(2), 1)
    ]
