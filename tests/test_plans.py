"""Properties of the physical plans that keep the jobs fast on large inputs."""

from unittest import mock

import pytest

from postloom import execution
from postloom.operators.indexes import pattern_index, word_index
from postloom.operators.ingest import to_raw
from postloom.operators.text import sentence_table
from postloom.queries import all_queries
from postloom.sources.dataset import load
from postloom.sources.feed import decode_lines


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def test_feed_lines_are_decoded_once_and_not_shuffled(spark, data_dir):
    plan = get_physical_plan(
        to_raw(decode_lines(load(spark, data_dir, "stream_lines")))
    )
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan


def test_sentence_table_prunes_columns_and_avoids_shuffle(spark, data_dir):
    plan = get_physical_plan(sentence_table(load(spark, data_dir, "raw_posts")))
    assert (
        "ReadSchema: struct<id:string,hash:string,rtcnt:int,mess:string,yymmdd:string>"
        in plan
    )
    assert "Exchange" not in plan


@pytest.mark.parametrize("work_digits", [1, 3])
def test_index_of_large_partitions_aggregates_in_two_stages(
    spark, data_dir, work_digits
):
    plan = get_physical_plan(
        pattern_index(sentence_table(load(spark, data_dir, "raw_posts")), work_digits)
    )
    final_shuffle, partial_shuffle = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert "_piece#" in partial_shuffle
    assert "_piece#" not in final_shuffle


def test_index_of_small_partitions_uses_single_shuffle(spark, data_dir):
    plan = get_physical_plan(
        pattern_index(sentence_table(load(spark, data_dir, "raw_posts")), 0)
    )
    assert plan.count("Exchange") == 1


def test_only_small_index_is_clustered_by_day_before_write(
    spark, data_dir, monkeypatch
):
    with mock.patch(
        "postloom.sources.tables.cluster_by", wraps=execution.cluster_by
    ) as cluster_spy:
        all_queries()["word_index"](spark, data_dir)
        assert cluster_spy.call_count == 1
        monkeypatch.setattr(execution, "_SMALL_INPUT_BYTES", 0)
        all_queries()["word_index"](spark, data_dir)
        assert cluster_spy.call_count == 1


def test_lexicon_is_broadcast_only_when_small(spark, data_dir, request):
    sentences = sentence_table(load(spark, data_dir, "raw_posts"))
    lexicon = load(spark, data_dir, "lexicon")
    assert "Broadcast" in get_physical_plan(word_index(sentences, lexicon))
    request.getfixturevalue("no_broadcasts")
    assert "Broadcast" not in get_physical_plan(word_index(sentences, lexicon))


@pytest.mark.parametrize(
    "name",
    [
        "clean_text",
        "cleaning_losses",
        "drop_null_text",
        "lexicon_coverage",
        "next_word_table",
        "noun_descriptions",
        "pattern_index_without_dots",
        "search_phrase",
        "term_counts",
        "trending_terms",
        "word_positions",
    ],
)
def test_text_is_cleaned_once_without_python_udfs(spark, data_dir, capsys, name):
    all_queries()[name](spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("https?://") == 1
    assert not any(
        node in plan for node in ("Python", "CartesianProduct", "NestedLoop")
    )


def test_pattern_search_reads_stored_index_without_posting_lists(spark, data_dir):
    result = all_queries()["search_patterns"](spark, data_dir)
    assert any("/pattern_index/" in file for file in result.inputFiles())
    assert not any(
        text in get_physical_plan(result) for text in ("https?://", "id:string")
    )


@pytest.mark.parametrize(
    "name", ["sample_postings", "search_hashtag_posts", "trending_terms"]
)
def test_rank_limit_is_applied_before_shuffle(spark, data_dir, name):
    lines = get_physical_plan(all_queries()[name](spark, data_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)
