"""Skew-handling helpers return the same rows as the equivalent plain operations."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postloom.execution import session_setting
from postloom.graphs.hashtags import hashtag_pairs
from postloom.operators.joins import join_lookup
from postloom.operators.ordering import rank_by_count, with_preceding_max
from postloom.operators.tracking import TrackedTerms, filter_track
from tests.builders import make_df, post, posts, collect_sorted_rows


@pytest.fixture
def sides(spark):
    keys = [
        "hot" if i % 3 == 0 else None if i % 50 == 1 else f"k{i}" for i in range(3_000)
    ]
    skewed_df = make_df(spark, enumerate(keys), "number int, key string")
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("k2", 4), ("unused", 5)]
    return skewed_df, make_df(spark, lookup_rows, "key string, value int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(sides, no_broadcasts, how):
    df, lookup = sides
    assert collect_sorted_rows(
        join_lookup(df, lookup, "key", how)
    ) == collect_sorted_rows(df.join(lookup, "key", how))


@pytest.mark.parametrize("copies", [False, True])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, sides, no_broadcasts, copies
):
    df, lookup = sides
    if copies:
        df = spark.range(3_000, numPartitions=100).selectExpr("'hot' AS key")
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined = join_lookup(df, lookup, "key").select(
            F.spark_partition_id().alias("task")
        )
        sizes = [size for _, size in joined.groupBy("task").count().collect()]
    assert max(sizes) < sum(sizes) / 4


def test_hot_tag_pairs_are_spread_across_partitions(spark, no_broadcasts):
    raw = posts(
        spark, [post(number, hash=f"zzz t{number // 2}") for number in range(1_600)]
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        partition_ids = hashtag_pairs(raw).select(F.spark_partition_id().alias("task"))
        sizes = [size for _, size in partition_ids.groupBy("task").count().collect()]
    assert sum(sizes) == 800
    assert max(sizes) < 200


def test_join_lookup_rejects_full_outer_join(sides):
    with pytest.raises(ValueError, match="replicated"):
        join_lookup(*sides, "key", "full")


@pytest.mark.parametrize("group", [[], ["key"]])
def test_preceding_max_matches_unbounded_window(spark, group):
    rng = random.Random(1)
    rows = [
        (i % 2, rng.randrange(-200, 200), i if rng.random() < 0.2 else None)
        for i in range(300)
    ]
    rows = make_df(spark, rows, "key int, position long, value int")
    ordered_window = Window.partitionBy(*group).orderBy("position")
    preceding_window = ordered_window.rangeBetween(Window.unboundedPreceding, -1)
    result = with_preceding_max(rows, group, "position", {"best": "value"}, span=7)
    expected = rows.withColumn("best", F.max("value").over(preceding_window))
    assert collect_sorted_rows(result, *expected.columns) == collect_sorted_rows(
        expected
    )


def test_splitting_skewed_groups_preserves_ranks(spark):
    rows = [
        ("hot" if i % 2 else f"k{i % 30}", str(i**3), i % 7 // 3 + 1)
        for i in range(600)
    ]
    rows = make_df(spark, rows, "key string, label string, n long")
    result = rank_by_count(rows, ["key"], "n", "label", rows_per_task=50)
    assert collect_sorted_rows(result) == collect_sorted_rows(
        rank_by_count(rows, ["key"], "n", "label")
    )


def test_tracked_terms_match_as_literal_substrings(spark):
    terms = [
        "Big",
        "big",
        "big data",
        "big day",
        ".",
        "%",
        "c++",
        " a ",
        "É",
        "😀",
        "",
        None,
    ]
    texts = [
        None,
        "",
        "BIG DATA.",
        "BIG DATA.",
        "ambiguous",
        "is a café",
        "c++ 😀",
        "big da",
        "e",
    ]
    tracked = TrackedTerms(make_df(spark, [(term,) for term in terms], "term string"))
    matched_df = filter_track(
        make_df(spark, enumerate(texts), "seq int, text string"), tracked
    )

    valid_terms = {term.lower() for term in terms if term}
    counts = [
        sum(term in (text or "").lower() for term in valid_terms) for text in texts
    ]
    assert collect_sorted_rows(matched_df, "seq", "n_terms") == [
        (seq, n) for seq, n in enumerate(counts) if n
    ]


def test_track_filter_is_disabled_without_terms(spark):
    tracked = TrackedTerms(make_df(spark, [("",), (None,)], "term string"))
    statuses = make_df(spark, [(1, "text"), (2, None)], "seq int, text string")
    assert collect_sorted_rows(filter_track(statuses, tracked)) == [
        (1, "text", 0),
        (2, None, 0),
    ]
