"""Check that jobs avoid unnecessary shuffle and I/O. All posts and accounts are synthetic."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from postloom import execution
from postloom.analysis.chain import markov_sentences
from postloom.graphs.communities import find_communities
from postloom.graphs.pagerank import pagerank
from postloom.operators import joins, postings
from postloom.plans.index_updates import merge_new_entries, weekly_entries
from postloom.queries import jobs, staging
from postloom.schemas import DELIVERIES, LEXICON, SEARCHES
from postloom.search.published import PublishedSearch
from postloom.search.words import search_words
from postloom.sources.scratch import ScratchTables, materialize
from postloom.sources.warehouse import PATTERN_INDEX, WORD_INDEX, Warehouse
from tests.builders import (
    delivery,
    digest,
    make_df,
    make_daily_job,
    post,
    posts,
    collect_sorted_rows,
)
from tests.costs import measure_job_metrics, measure_max_task_shuffle_rows

EDGES_SCHEMA = "source string, target string, weight long"
DAY = "20130102"
N_IDS = 20_000


@pytest.fixture
def lexicon(spark):
    return make_df(spark, [("w0", "noun"), ("w1", "noun")], LEXICON)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse with a word index of 200 adjectives, each with 100 unique post IDs."""
    posting_lists = [
        ",".join(sorted(digest((n, i)) for i in range(100))) for n in range(200)
    ]
    common_fields = {"yymmdd": DAY, "cnt": 100, "rtcnt": 1, "adj": True, "noun": False}
    rows = [
        {"word": f"w{n}", "id": ids} | common_fields
        for n, ids in enumerate(posting_lists)
    ]
    seeded_warehouse = Warehouse(spark, str(tmp_path))
    index = seeded_warehouse.tables[WORD_INDEX]
    index.replace(make_df(spark, rows, index.schema))
    return seeded_warehouse


def test_community_detection_does_not_broadcast_nodes(spark):
    edges = make_df(spark, [("a", "b", 2), ("c", "d", 1)], EDGES_SCHEMA)
    with mock.patch.object(F, "broadcast", wraps=F.broadcast) as broadcast_spy:
        actual = collect_sorted_rows(find_communities(edges), "node", "community")
    assert actual == [("a", "a"), ("b", "a"), ("c", "c"), ("d", "c")]
    assert not broadcast_spy.called


def merge_single_new_post(warehouse, lexicon) -> list[tuple]:
    schema = "word string, yymmdd string, cnt long, id string, rtcnt long"
    new_entries = make_df(warehouse.spark, [("w0", DAY, 1, digest(1), 2)], schema)
    with ScratchTables() as scratch:
        merged = merge_new_entries(
            warehouse, WORD_INDEX, [DAY], new_entries, lexicon, scratch
        )
        return collect_sorted_rows(merged, "word", "cnt", "rtcnt", "adj", "noun", "id")


def test_merge_does_not_shuffle_unchanged_entries(warehouse, lexicon, no_broadcasts):
    metrics = measure_job_metrics(
        warehouse.spark, lambda: merge_single_new_post(warehouse, lexicon)
    )
    assert 0 < metrics.shuffled_bytes < 4 * N_IDS


def test_saturated_bitmap_filter_does_not_change_merge_result(warehouse, lexicon):
    def match_all_rows(df, *_):
        return df, df.limit(0)

    expected = merge_single_new_post(warehouse, lexicon)
    assert expected[0][:5] == ("w0", 101, 3, False, True)
    assert expected[1][:5] == ("w1", 100, 1, True, False)
    with mock.patch("postloom.plans.index_updates.split_by_keys", match_all_rows):
        assert merge_single_new_post(warehouse, lexicon) == expected


def test_packing_round_trips_valid_and_malformed_posting_lists(spark):
    single_id = digest(1)
    many_ids = ",".join(map(digest, range(N_IDS)))
    posting_lists = [
        single_id,
        many_ids,
        single_id.upper(),
        f"{single_id}\n",
        f"{single_id},",
        f"{many_ids},x",
        single_id * 2,
        "0a",
        "",
        None,
    ]
    df = make_df(spark, [(ids,) for ids in posting_lists], "id string")
    assert collect_sorted_rows(
        postings.unpack_lists(postings.pack_lists(df).repartition(2))
    ) == collect_sorted_rows(df)


def test_weekly_rollup_with_skewed_term_does_not_explode_other_lists(
    warehouse, monkeypatch
):
    monkeypatch.setattr(postings, "POSTS_PER_SHARD", 450)
    daily = warehouse.term_index()
    later_days = F.explode(F.lit(["20130103", "20130104", "20130105", "20130106"]))
    daily = daily.union(daily.filter("term = 'w0'").withColumn("yymmdd", later_days))
    weekly = weekly_entries(daily)
    assert (
        measure_job_metrics(warehouse.spark, weekly.collect).shuffled_bytes < 24 * N_IDS
    )
    assert collect_sorted_rows(weekly, "term", "id") == collect_sorted_rows(
        warehouse.term_index(), "term", "id"
    )
    assert collect_sorted_rows(
        weekly.filter("n_days > 1"), "term", "n_days", "rtcnt"
    ) == [("w0", 5, 5)]


def test_word_search_avoids_fan_out_on_common_word(spark):
    rows = [(DAY, digest(n), "the") for n in range(500)] + [(DAY, digest(7), "rare3")]
    postings_df = make_df(spark, rows, "yymmdd string, id string, word string")
    searches = make_df(
        spark, [(n, "words", f"the rare{n}") for n in range(40)], SEARCHES
    )
    hits = search_words(postings_df, searches)
    assert measure_job_metrics(spark, hits.collect).shuffled_rows < 2 * len(rows)
    assert collect_sorted_rows(hits) == [(3, DAY, digest(7))]


@pytest.mark.parametrize("work_digits", [0, 1])
def test_inverted_index_shuffles_fewer_bytes_than_hex_encoded_ids(
    spark, monkeypatch, work_digits
):
    monkeypatch.setattr(execution, "_SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(postings, "POSTS_PER_SHARD", 250)
    rows = [("long" if n < 300 else f"w{n // 100}", digest(n), 1) for n in range(N_IDS)]
    occurrences = make_df(spark, rows, "word string, id string, rtcnt int")
    index = postings.inverted_index(occurrences, ["word"], work_digits=work_digits)
    assert measure_job_metrics(spark, index.collect).shuffled_bytes < 30 * N_IDS
    entries = collect_sorted_rows(index)
    assert entries[0] == ("long", 300, ",".join(sorted(map(digest, range(300)))), 300)
    assert [entry[1] for entry in entries[1:]] == [100] * 197


def test_two_node_rank_sink_does_not_slow_pagerank_convergence(spark):
    rows = [(f"fan{n}", "star", 1) for n in range(2_000)]
    edges = make_df(
        spark, [*rows, ("a", "b", 1), ("b", "a", 1), ("c", "a", 1)], EDGES_SCHEMA
    )
    scores = {}
    metrics = measure_job_metrics(
        spark,
        lambda: scores.update(collect_sorted_rows(pagerank(edges), "node", "score")),
    )
    assert metrics.shuffles < 130
    assert scores["a"] / scores["c"] == pytest.approx(2.7 / (1 - 0.85**2), rel=1e-8)
    assert sum(scores.values()) == pytest.approx(1)


def test_merge_report_shuffles_packed_posting_lists(
    spark, tmp_path, lexicon, no_broadcasts
):
    tables = {
        "raw_posts": posts(spark, [post(n, f"w{n % 20}") for n in range(N_IDS)]),
        "statuses": make_df(spark, [delivery("w0 new")], DELIVERIES),
        "lexicon": lexicon,
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    report = jobs.merge_word_index(spark, str(tmp_path))
    assert measure_job_metrics(spark, report.collect).shuffled_bytes < 20 * N_IDS
    changed = collect_sorted_rows(
        report.filter("action != 'kept'"), "word", "cnt", "action"
    )
    assert changed == [("new", 1, "inserted"), ("w0", 1_001, "updated")]


def test_stages_large_raw_table_compactly_without_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(execution, "_SMALL_INPUT_BYTES", 0)
    posts(spark, map(post, range(N_IDS))).write.parquet(f"{tmp_path}/raw_posts.parquet")
    metrics = measure_job_metrics(
        spark, lambda: staging.stage_raw_posts(spark, str(tmp_path))
    )
    assert metrics.shuffled_rows == 0
    assert 16 * N_IDS < metrics.written_bytes < 24 * N_IDS


def test_markov_walks_do_not_shuffle_full_chain_per_step(spark, no_broadcasts):
    rows = [post(n, " ".join(f"w{n}x{i}" for i in range(52))) for n in range(100)]
    rows += [post(-n, "big data is fun") for n in range(1, 6)]
    walks = []
    metrics = measure_job_metrics(
        spark,
        lambda: walks.extend(collect_sorted_rows(markov_sentences(posts(spark, rows)))),
    )
    assert metrics.shuffled_rows < 6 * 5_000
    assert walks == [("big", "data", "big data is fun", 4, 1.0)]


def test_phrase_search_avoids_fan_out_on_common_word(spark, tmp_path):
    rows = [post(n, "the end") for n in range(500)] + [
        post(-1, "the rare3"),
        post(-2, "rare3 the"),
    ]
    job = make_daily_job(spark, tmp_path, rows, backup_path=None)
    job.build({WORD_INDEX: [DAY]})
    searches = make_df(
        spark, [(n, "phrase", f"the rare{n}") for n in range(40)], SEARCHES
    )
    searcher = PublishedSearch(job.raw, job.warehouse)
    hits = []
    metrics = measure_job_metrics(
        spark, lambda: hits.extend(collect_sorted_rows(searcher.phrase(searches)))
    )
    assert metrics.shuffled_rows < 2 * len(rows)
    assert hits == [(3, DAY, digest(-1), 1)]


@pytest.mark.parametrize(("name", "n_terms"), [(WORD_INDEX, 400), (PATTERN_INDEX, 398)])
def test_indexing_highly_compressible_text_bounds_task_size(
    spark, tmp_path, monkeypatch, name, n_terms
):
    monkeypatch.setattr(execution, "_SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(postings, "_OCCURRENCES_PER_TASK", 1_000)
    text = " ".join(f"w{n}" for n in range(400))
    job = make_daily_job(
        spark, tmp_path, [post(n, text) for n in range(50)], backup_path=None
    )
    assert (
        0
        < measure_max_task_shuffle_rows(spark, lambda: job.build({name: [DAY]}))
        < 2_000
    )
    expected_ids = ",".join(sorted(map(digest, range(50))))
    assert (
        collect_sorted_rows(job.warehouse.read(name), "cnt", "id")
        == [(50, expected_ids)] * n_terms
    )


def test_phrase_search_with_many_candidates_bounds_task_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "_WANTED_KEYS_PER_TASK", 100)
    monkeypatch.setattr("postloom.search.phrases._POST_BYTES_PER_TASK", 8 << 10)
    texts = ["big data big data", "data big", "small data"]
    rows = [post(n, texts[n % 3]) for n in range(3_000)]
    job = make_daily_job(spark, tmp_path, rows + rows[:30], backup_path=None)
    job.build({WORD_INDEX: [DAY]})
    searches = materialize(make_df(spark, [(1, "phrase", "big data")], SEARCHES))
    # The search query fits under this broadcast threshold, but its 2,000 candidates do not.
    with execution.session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "16k"
    ):
        hits = PublishedSearch(job.raw, job.warehouse).phrase(searches)
        assert 0 < measure_max_task_shuffle_rows(spark, hits.collect) < 400
    assert collect_sorted_rows(hits) == sorted(
        (1, DAY, digest(n), 2) for n in range(0, 3_000, 3)
    )


@pytest.mark.parametrize(
    ("per_task", "method"), [(100, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_filter_by_keys_uses_hash_join_only_for_small_partitions(
    spark, monkeypatch, no_broadcasts, per_task, method
):
    monkeypatch.setattr(joins, "_WANTED_KEYS_PER_TASK", per_task)
    even_keys = [(n,) for n in range(0, 600, 2)]
    duplicates = [(4,)] * 500
    df = make_df(spark, [(n,) for n in range(600)] + duplicates + [(None,)], "key int")
    result = joins.filter_by_keys(
        df, make_df(spark, even_keys * 2 + [(None,)], "key int")
    )
    assert method in result._jdf.queryExecution().executedPlan().toString()
    assert sorted(collect_sorted_rows(result)) == sorted(even_keys + duplicates)
