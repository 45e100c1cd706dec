"""Tests for partitioned tables, their TSV format, and recovery from interrupted writes."""

from pathlib import Path
from threading import Barrier
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postloom.execution import session_setting
from postloom.sources.journal import BatchLabel, Journal
from postloom.sources.locations import Location
from postloom.sources.scratch import ScratchTables, scratch_path
from postloom.sources.tables import PartitionedTable, raw_table
from postloom.sources.tsv import raw_tsv_table
from tests.builders import data_files, digest, post, posts, collect_sorted_rows
from tests.faults import (
    InjectedFailure,
    fail_during_partition_overwrite,
    fail_on_nth_call,
)

MONDAY, TUESDAY = "20130107", "20130108"


@pytest.fixture
def table(spark, tmp_path):
    table = raw_table(spark, str(tmp_path / "raw"), rows_per_file=3)
    table.append(posts(spark, [post(1, "old", MONDAY), post(2, "old", TUESDAY)]))
    return table


def texts(table):
    return collect_sorted_rows(table.read(), "yymmdd", "mess")


def test_unwritten_table_is_empty(table):
    unwritten_table = table.at(f"{table.path}-other")
    assert unwritten_table.partitions() == []
    assert unwritten_table.read().dtypes == table.read().dtypes
    assert unwritten_table.read().count() == 0


def test_tsv_table_is_empty_after_empty_append(spark, tmp_path):
    table = raw_tsv_table(spark, str(tmp_path))
    table.append(posts(spark, []))
    assert table.read().collect() == []


def test_append_preserves_existing_files_and_limits_rows_per_file(spark, table):
    old_files = data_files(table.path)
    table.append(
        posts(spark, [post(i, day=MONDAY) for i in range(7)] + [post(8, day=None)])
    )
    assert old_files.items() <= data_files(table.path).items()
    assert max(pq.read_metadata(file).num_rows for file in data_files(table.path)) == 3
    assert (table.read().count(), table.partitions()) == (10, [MONDAY, TUESDAY])


def test_replace_overwrites_only_specified_partitions(spark, table):
    tuesday_files = data_files(table.folder(TUESDAY).path)
    table.replace(
        posts(spark, [post(3, "new", MONDAY), post(4, "stray", TUESDAY)]), [MONDAY]
    )
    assert texts(table) == [(MONDAY, "new"), (TUESDAY, "old")]
    table.replace(posts(spark, []), [MONDAY])
    assert texts(table) == [(TUESDAY, "old")]
    assert data_files(table.folder(TUESDAY).path) == tuesday_files


def test_read_scans_only_requested_partitions(table):
    (file,) = table.read([MONDAY, "20200101"]).inputFiles()
    assert f"yymmdd={MONDAY}" in file


def test_long_posting_lists_are_spread_across_row_groups(spark, tmp_path):
    postings_expr = "IF(id < 2000, '', repeat(md5(string(id)), 30000)) AS listed"
    entries_df = spark.range(2_100, numPartitions=1).selectExpr(
        f"'{MONDAY}' AS yymmdd", "id", postings_expr
    )
    table = PartitionedTable(spark, str(tmp_path), entries_df.schema, sort_by=["id"])
    with session_setting(spark, "spark.sql.parquet.compression.codec", "uncompressed"):
        table.replace(entries_df, [MONDAY])
    (footer,) = map(pq.read_metadata, data_files(table.path))
    row_group_sizes = [
        footer.row_group(i).total_byte_size for i in range(footer.num_row_groups)
    ]
    assert max(row_group_sizes) < 50 << 20 < sum(row_group_sizes)


def test_legacy_tsv_files_are_parsed_field_by_field(spark, tmp_path):
    # Synthetic lines that reproduce the malformed records found in legacy files.
    lines = [
        'a\t\t\t 1\t-2\t000509\t\t\t100+\t"hi" left\tright',
        "b\tnull",
        " \t",
        "c\rd",
    ]
    (tmp_path / f"yymmdd={MONDAY}").mkdir()
    (tmp_path / f"yymmdd={MONDAY}" / "0").write_bytes("\n".join(lines).encode())
    df = raw_tsv_table(spark, str(tmp_path)).read([MONDAY])
    assert collect_sorted_rows(
        df, "id", "name", "followers", "friends", "time", "rtcnt", "mess"
    ) == [
        ("a", None, None, -2, 509, None, '"hi" left'),
        ("b", "null", None, None, None, None, None),
        ("c", None, None, None, None, None, None),
        ("d", None, None, None, None, None, None),
    ]


def test_tsv_export_is_unquoted_and_limits_rows_per_file(spark, tmp_path):
    df = posts(spark, [post(1, ' "a"\tb\r\n\\', time=509)] * 3)
    raw_tsv_table(spark, str(tmp_path), rows_per_file=2).replace(df)
    line = f'{digest(1)}\t\t\t\t\t000509\t\t\t\t "a" b  \\\n'
    assert sorted(file.read_text() for file in data_files(str(tmp_path))) == [
        line,
        line * 2,
    ]


def test_labelled_append_is_idempotent(spark, table):
    df = posts(spark, [post(3, "new", MONDAY), post(4, "undated", None)])
    assert [Journal(table).append(df, "batch/1") for _ in range(2)] == [
        [MONDAY],
        [MONDAY],
    ]
    assert table.read().count() == 4
    assert not list(Path(table.path).glob("_journal/staged-*"))


@pytest.mark.parametrize(
    ("method", "call"),
    [("move_to", 2), *[("write_text", call) for call in range(1, 5)]],
)
def test_interrupted_append_is_applied_exactly_once_on_retry(
    spark, table, method, call
):
    df = posts(spark, [post(3, "new", MONDAY), post(4, "new", TUESDAY)])
    with fail_on_nth_call(Location, method, call), pytest.raises(InjectedFailure):
        Journal(table).append(df, "batch")
    Journal(table).append(df, "batch")
    assert texts(table) == [
        (day, text) for day in (MONDAY, TUESDAY) for text in ("new", "old")
    ]


def test_stream_uses_one_commit_marker_for_all_batches(spark, table):
    for batch_id in 0, 1, 1, 2, 0:
        Journal(table).append(
            posts(spark, [post(3, "new", MONDAY)]), BatchLabel("feed", batch_id)
        )
    assert texts(table).count((MONDAY, "new")) == 3
    assert [file.name for file in Path(table.path).glob("_journal/applied/*.json")] == [
        "feed.json"
    ]


def test_files_in_one_partition_are_moved_concurrently(spark, table):
    original_move = Location.move_to
    barrier = Barrier(2, timeout=60)

    def move_after_barrier(source, target):
        barrier.wait()
        original_move(source, target)

    with mock.patch.object(Location, "move_to", move_after_barrier):
        Journal(table).append(
            posts(spark, [post(i, day=MONDAY) for i in range(96)]).coalesce(1)
        )
    assert table.read().count() == 98


def test_interrupted_rewrite_is_applied_once_without_data_loss(table):
    def append_exclamation_mark(df):
        return df.withColumn("mess", F.concat("mess", F.lit("!")))

    with fail_during_partition_overwrite(MONDAY), pytest.raises(InjectedFailure):
        Journal(table).rewrite([MONDAY], append_exclamation_mark, ["once"])
    with pytest.raises(RuntimeError, match="unfinished"):
        Journal(table).require_settled([MONDAY])

    Journal(table).rewrite([MONDAY], append_exclamation_mark, ["once"])
    Journal(table).require_settled([MONDAY])
    assert texts(table) == [(MONDAY, "old!"), (TUESDAY, "old")]


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path(spark, "example").startswith(checkpoint_dir)


def test_scratch_tables_are_deleted_on_replace_or_context_exit(spark):
    with ScratchTables() as scratch:
        old_df = scratch.store(spark.range(3, numPartitions=1))
        new_df = scratch.replace(old_df, old_df.selectExpr("id + 1 AS id"))
        old_path, new_path = (
            Path(urlparse(df.inputFiles()[0]).path) for df in (old_df, new_df)
        )
        assert (old_path.exists(), collect_sorted_rows(new_df)) == (
            False,
            [(1,), (2,), (3,)],
        )
    assert not new_path.exists()
