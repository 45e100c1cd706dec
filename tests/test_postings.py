import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from postloom.operators import postings
from postloom.operators.postings import (
    IndexLayout,
    inverted_index,
    merge_index_entries,
    work_digits_for,
)
from tests.builders import digest, make_df, post, posts, collect_sorted_rows


@pytest.fixture
def occurrences(spark):
    """Occurrences split evenly across three keys, one of which is null."""
    keys = ["hot", None, "cold"]
    rows = [(keys[i % 3], i % 2, digest(i // 2), i % 5 or None) for i in range(600)]
    return make_df(spark, rows, "key string, side int, post string, weight int")


def build_inverted_index(occurrences, keys=("key",), **options):
    return inverted_index(occurrences, keys, "post", "weight", **options)


@pytest.mark.parametrize("digits", [0, 1, 3])
def test_index_deduplicates_ids_and_sums_all_weights(occurrences, digits):
    rows = occurrences.collect()
    entries = build_inverted_index(occurrences, work_digits=digits).collect()
    assert len(entries) == 3
    for key, cnt, posting_list, rtcnt in entries:
        ids = sorted({row.post for row in rows if row.key == key})
        assert (cnt, posting_list) == (len(ids), ",".join(ids))
        assert rtcnt == sum(row.weight or 0 for row in rows if row.key == key)


def test_duplicated_input_doubles_only_weights(occurrences):
    doubled = build_inverted_index(occurrences.union(occurrences).repartition(5))
    expected = build_inverted_index(occurrences).withColumn("rtcnt", 2 * F.col("rtcnt"))
    assert collect_sorted_rows(doubled) == collect_sorted_rows(expected)


@pytest.mark.parametrize("digits", [0, 1, 3])
def test_arbitrary_ids_are_sorted_by_code_point(spark, digits):
    ids = ["b", "a b", "a", "é", "Z", "\U0001f600", "\uff21", " ", None]
    df = make_df(
        spark, [("k", value, 1) for value in ids], "key string, post string, weight int"
    )
    expected = ("k", 8, ",".join(sorted(ids[:-1])), 9)
    assert collect_sorted_rows(build_inverted_index(df, work_digits=digits)) == [
        expected
    ]


@pytest.mark.parametrize("posts_per_shard", [1_000_000, 20, 1])
def test_merged_entries_match_index_built_on_coarser_key(
    occurrences, monkeypatch, posts_per_shard
):
    monkeypatch.setattr(postings, "POSTS_PER_SHARD", posts_per_shard)
    fine_grained = build_inverted_index(occurrences, ["key", "side"])
    assert collect_sorted_rows(
        merge_index_entries(fine_grained, ["side"])
    ) == collect_sorted_rows(build_inverted_index(occurrences, ["side"]))

    overlapping = merge_index_entries(
        fine_grained.union(fine_grained.filter("side = 0")), ["key"]
    )
    assert collect_sorted_rows(overlapping.drop("rtcnt")) == collect_sorted_rows(
        build_inverted_index(occurrences).drop("rtcnt")
    )


@pytest.mark.parametrize("digits", [0, 1, 3])
def test_entries_depend_on_layout_not_work_digits(spark, digits):
    ids = ["0a", "0a", "0b", "f1"]
    df = make_df(
        spark, [("k", value, 2) for value in ids], "key string, id string, rtcnt int"
    )

    def collect_entries(*layout_args):
        return collect_sorted_rows(
            IndexLayout(*layout_args).entries(df, ["key"], digits)
        )

    assert collect_entries("whole") == [("k", 3, "0a,0b,f1", 8)]
    assert collect_entries("counts") == [("k", 3, None, 8)]
    assert collect_entries("sharded") == [
        ("k", 0, 2, "0a,0b", 6),
        ("k", 15, 1, "f1", 2),
    ]
    assert [row[1] for row in collect_entries("sharded", 2)] == [10, 11, 241]


def test_oversized_posting_list_is_rejected(occurrences, monkeypatch):
    monkeypatch.setattr(postings, "MAX_LIST_BYTES", 200 * 33)
    assert len(build_inverted_index(occurrences).collect()) == 3
    monkeypatch.setattr(postings, "MAX_LIST_BYTES", 200 * 33 - 1)
    with pytest.raises(SparkRuntimeException, match="'sharded' or the 'counts' layout"):
        build_inverted_index(occurrences).collect()


@pytest.mark.parametrize(
    ("n_posts", "digits"), [(2, 0), (3, 1), (32, 1), (33, 2), (513, 3)]
)
def test_largest_daily_partition_determines_work_digits(
    spark, monkeypatch, n_posts, digits
):
    monkeypatch.setattr(postings, "POSTS_PER_SHARD", 2)
    rows = [post(i) for i in range(n_posts)] + [
        post(i, day="20130103") for i in range(2)
    ]
    assert work_digits_for(posts(spark, rows)) == digits
