"""Tests for table maintenance jobs: unaffected data is preserved and reruns are idempotent."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from postloom import schemas
from postloom.plans import compaction, spool
from postloom.plans.audit import audit_feed, broken_lines_table
from postloom.plans.authors import AuthorTable
from postloom.plans.corrections import apply_delete_notices, purge_flooding_authors
from postloom.plans.index_updates import (
    merge_into_word_index,
    roll_up_weeks,
    weekly_table,
)
from postloom.plans.loading import merge_raw
from postloom.queries.jobs import compact_raw
from postloom.sources.tables import raw_table
from postloom.sources.warehouse import SENTENCES, WORD_INDEX
from tests.builders import (
    at,
    data_files,
    digest,
    make_df,
    make_daily_job,
    post,
    posts,
    collect_sorted_rows,
    spool_line,
)
from tests.comparison import assert_matches_full_rebuild, assert_same_table, run_sql
from tests.faults import InjectedFailure, fail_during_partition_overwrite

SUNDAY = "20130106"
MONDAY = "20130107"
TUESDAY = "20130108"


def get_partition_files(path, day):
    return {
        file: mtime for file, mtime in data_files(str(path)).items() if day in str(file)
    }


@pytest.fixture
def fragmented(spark, tmp_path):
    """Raw table whose Monday partition has 95 rows in 12 files; a third are identical."""
    table = raw_table(spark, str(tmp_path / "raw"), rows_per_file=20)
    rows = [post(i if i % 3 else 0, day=MONDAY) for i in range(95)]
    table.append(posts(spark, rows).repartition(12), cluster=False)
    table.append(posts(spark, [post(1, day=TUESDAY)]))
    return table


@pytest.mark.parametrize("files_per_task", [20, 2])
def test_compaction_preserves_rows_and_reduces_file_count(
    fragmented, monkeypatch, files_per_task
):
    monkeypatch.setattr(compaction, "FILES_PER_TASK", files_per_task)
    rows_before = collect_sorted_rows(fragmented.read())
    tuesday_files = get_partition_files(fragmented.path, TUESDAY)
    assert compaction.compact_days(fragmented) == [MONDAY]

    row_counts = [
        pq.read_metadata(file).num_rows
        for file in get_partition_files(fragmented.path, MONDAY)
    ]
    assert 5 <= len(row_counts) < 5 + math.ceil(5 / files_per_task)
    assert 0 < min(row_counts) <= max(row_counts) <= 20
    assert collect_sorted_rows(fragmented.read()) == rows_before
    assert get_partition_files(fragmented.path, TUESDAY) == tuesday_files
    assert compaction.compact_days(fragmented) == []


def test_interrupted_compaction_completes_on_next_run(fragmented):
    rows_before = collect_sorted_rows(fragmented.read())
    with fail_during_partition_overwrite(MONDAY), pytest.raises(InjectedFailure):
        compaction.compact_days(fragmented)
    compaction.compact_days(fragmented)
    assert collect_sorted_rows(fragmented.read()) == rows_before
    assert len(get_partition_files(fragmented.path, MONDAY)) == 5


def test_compaction_preserves_partition_freshness_status(spark, tmp_path):
    rows = [post(1, "big", MONDAY), post(2, "big", TUESDAY)]
    job = make_daily_job(spark, tmp_path, rows, backup_path=None)
    job.raw.append(posts(spark, rows[:1]))
    job.run([MONDAY, TUESDAY])
    job.raw.append(posts(spark, rows[1:]))
    with job.keeping_current([MONDAY, TUESDAY]):
        assert compaction.compact_days(job.raw) == [MONDAY, TUESDAY]
    assert job.missing([MONDAY, TUESDAY])[WORD_INDEX] == [TUESDAY]


def test_tsv_tables_reject_in_place_rewrites(spark, tmp_path):
    job = make_daily_job(
        spark, tmp_path, [post(1, "text", MONDAY)], file_format="tsv", database=None
    )
    with pytest.raises(ValueError, match="Parquet"):
        compaction.compact_days(job.raw)
    with pytest.raises(ValueError, match="does not keep the ids"):
        apply_delete_notices(job, make_df(spark, [(1,)], "deleted_id long"))


def test_compact_raw_preserves_daily_aggregates(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    report_df = compact_raw(spark, data_dir)
    expected_sql = """
        SELECT yymmdd, count(*) AS n_rows, count(DISTINCT id) AS n_posts,
            sum(rtcnt)::BIGINT AS rtcnt, 1::BIGINT AS n_files, count(*) AS max_file_rows
        FROM raw_posts GROUP BY yymmdd"""
    assert_same_table(report_df, run_sql(expected_sql, data_dir))


def test_merge_raw_is_idempotent(spark, tmp_path):
    table = raw_table(spark, str(tmp_path))
    table.append(posts(spark, [post(1, "a", MONDAY)] * 2))
    incoming_df = posts(
        spark, [post(1, "a", MONDAY), post(3, day=None)] + [post(1, "a", TUESDAY)] * 3
    )
    assert collect_sorted_rows(merge_raw(table, incoming_df)) == [
        (MONDAY, digest(1), 1, "present", 2),
        (TUESDAY, digest(1), 3, "inserted", 1),
    ]
    files_before = data_files(table.path)
    assert set(collect_sorted_rows(merge_raw(table, incoming_df), "action")) == {
        ("present",)
    }
    assert data_files(table.path) == files_before
    assert collect_sorted_rows(table.read([TUESDAY]), "mess") == [("a",)]


def test_purge_overwrites_only_partitions_with_flooding_authors(spark, tmp_path):
    spam_posts = [
        post(i, "buy it now", MONDAY, name="bot", hash="ad") for i in range(2)
    ]
    normal_posts = [post(i, "hello", TUESDAY, name=f"n{i}") for i in range(10)]
    job = make_daily_job(
        spark,
        tmp_path,
        [*spam_posts, post(9, "nameless", MONDAY), *normal_posts],
        backup_path=None,
    )
    job.run([MONDAY, TUESDAY])
    unaffected_files = data_files(job.raw.path) | get_partition_files(
        job.warehouse.path, TUESDAY
    )

    report_df = purge_flooding_authors(job).filter("n_authors > 0")
    assert collect_sorted_rows(
        report_df, "table_name", "yymmdd", "rows_before", "rows_after"
    ) == [
        ("hashtag_index", MONDAY, 1, 0),
        ("pattern_index", MONDAY, 1, 0),
        ("sentences", MONDAY, 3, 1),
        ("word_index", MONDAY, 4, 1),
    ]
    assert unaffected_files.items() <= data_files(str(tmp_path)).items()


def test_deletes_propagate_to_all_copies_and_rewrite_only_affected_partitions(
    spark, tmp_path
):
    rows = [
        post(1, "stays", SUNDAY, status_id=1),
        post(2, "big regret", MONDAY, status_id=2, rtcnt=5),
        post(3, "big", MONDAY),
        post(4, "on the open day", TUESDAY, status_id=4),
        post(5, "undated", None, status_id=5),
    ]
    job = make_daily_job(spark, tmp_path, rows)
    job.run([SUNDAY, MONDAY])
    unaffected_files = get_partition_files(tmp_path, SUNDAY)
    notices_df = make_df(
        spark, [(2,), (2,), (4,), (5,), (99,), (None,)], "deleted_id long"
    )

    assert collect_sorted_rows(apply_delete_notices(job, notices_df)) == [
        ("word", MONDAY, "big", 2, 1, digest(3), None),
        ("word", MONDAY, "regret", 1, 0, None, None),
    ]
    backup = job.raw.at(job.backup_path)
    for remaining_df in job.raw.read(), backup.read(), job.warehouse.read(SENTENCES):
        assert collect_sorted_rows(remaining_df, "mess") == [("big",), ("stays",)]
    assert not job.warehouse.is_published(SENTENCES, TUESDAY)
    assert get_partition_files(tmp_path, SUNDAY) == unaffected_files

    files_before = data_files(str(tmp_path))
    assert apply_delete_notices(job, notices_df).count() == 0
    assert data_files(str(tmp_path)) == files_before


def test_corrections_persist_after_late_rows_redeliveries_and_rebuilds(spark, tmp_path):
    spam_posts = [post(i, "buy it now", MONDAY, name="bot") for i in range(2)]
    deleted_post = post(5, "regret", MONDAY, status_id=5)
    late_post = post(7, "late", MONDAY)
    same_id_posts = [
        post(6, "twin", MONDAY, status_id=status_id, rtcnt=1) for status_id in (6, 60)
    ]
    job = make_daily_job(spark, tmp_path, [*spam_posts, deleted_post, *same_id_posts])
    job.run([MONDAY])
    purge_flooding_authors(job)
    apply_delete_notices(job, make_df(spark, [(5,), (6,), (8,)], "deleted_id long"))
    assert collect_sorted_rows(job.warehouse.read(WORD_INDEX), "word", "rtcnt") == [
        ("twin", 1)
    ]
    assert not any(job.missing([MONDAY]).values())

    deleted_before_arrival = post(8, "withdrawn before it came", MONDAY, status_id=8)
    job.raw.append(
        make_df(
            spark,
            [deleted_post, deleted_before_arrival, spam_posts[0], late_post],
            schemas.STORED_RAW,
        )
    )
    for refresh in job.update, job.run:
        refresh([MONDAY])
        assert set(collect_sorted_rows(job.warehouse.entries(), "term")) == {
            ("late",),
            ("twin",),
        }
        assert set(
            collect_sorted_rows(job.raw.at(job.backup_path).read(), "status_id")
        ) == {(None,), (60,)}


@pytest.mark.parametrize("published_before", [False, True])
def test_batch_merge_does_not_mark_daily_job_complete(
    spark, tmp_path, published_before
):
    job = make_daily_job(spark, tmp_path, [post(1, "stored", MONDAY)])
    job.run([MONDAY] * published_before)
    batch_df = posts(spark, [post(2, "merged", MONDAY, rtcnt=1)])
    merge_into_word_index(job.warehouse, batch_df, job.lexicon, "batch")
    assert job.missing([MONDAY])[WORD_INDEX] == ([] if published_before else [MONDAY])
    job.raw.append(batch_df)
    job.update([MONDAY])
    assert_matches_full_rebuild(job, [MONDAY])


def test_stored_indexes_are_merged_and_rolled_up_without_raw_posts(spark, tmp_path):
    rows = [post(1, "big", day, rtcnt=1) for day in (SUNDAY, MONDAY)]
    job = make_daily_job(spark, tmp_path, rows, backup_path=None)
    job.run([SUNDAY, MONDAY])
    unaffected_files = get_partition_files(job.warehouse.path, SUNDAY)

    batch_df = posts(spark, [rows[1], post(1, "big", TUESDAY, rtcnt=1)])
    changes_df = merge_into_word_index(job.warehouse, batch_df, job.lexicon, "batch")
    assert collect_sorted_rows(changes_df) == [
        (MONDAY, "big", "updated"),
        (TUESDAY, "big", "inserted"),
    ]
    assert merge_into_word_index(job.warehouse, batch_df, job.lexicon, "batch") is None
    entries = collect_sorted_rows(
        job.warehouse.read(WORD_INDEX), "yymmdd", "cnt", "rtcnt"
    )
    assert entries == [(SUNDAY, 1, 1), (MONDAY, 1, 2), (TUESDAY, 1, 1)]
    assert get_partition_files(job.warehouse.path, SUNDAY) == unaffected_files

    weekly_index = weekly_table(spark, str(tmp_path / "weekly"))
    roll_up_weeks(job.warehouse, weekly_index, [TUESDAY])
    assert collect_sorted_rows(weekly_index.read()) == [
        ("word", MONDAY, "big", 2, 1, digest(1), 3)
    ]


def test_author_merge_is_order_independent_and_idempotent(spark, tmp_path):
    raw_df = posts(
        spark,
        [
            post(1, day=SUNDAY, name="ann", time=5, followers=10, usertz="old"),
            post(2, day=SUNDAY, name="ann", time=None, followers=-1),
            post(3, day=MONDAY, name="ann", time=1, followers=30, friends=2),
            post(4, day=TUESDAY, name="ann", time=1, usertz="new"),
            post(5, day=MONDAY, name="Ann"),
            post(6, day=MONDAY),
        ],
    )
    authors = AuthorTable(spark, str(tmp_path))
    assert authors.merge_days(raw_df, [TUESDAY, SUNDAY]) == [SUNDAY, TUESDAY]
    assert authors.merge_days(raw_df, [MONDAY, TUESDAY]) == [MONDAY]
    assert collect_sorted_rows(authors.profiles()) == [
        ("Ann", MONDAY, MONDAY, 1, None, None, None, None),
        ("ann", SUNDAY, TUESDAY, 4, "new", 30, 2, 31),
    ]


def test_spool_migration_is_incremental_and_idempotent(spark, tmp_path):
    # The last line is intentionally malformed.
    lines = [
        (1, 1, SUNDAY, spool_line("120000")),
        (2, 2, MONDAY, spool_line("235900")),
        (3, 2, MONDAY, spool_line("000100")),
        (4, 2, MONDAY, "cut\toff"),
    ]
    lines = make_df(spark, lines, schemas.SPOOL_LINES)
    raw = spool.migrated_table(spark, str(tmp_path / "raw"))
    quarantine = spool.quarantine_table(spark, str(tmp_path / "quarantine"))
    for batch_df in lines.filter("file_id = 2"), lines:
        spool.migrate_spool(batch_df, raw, quarantine)
    assert collect_sorted_rows(raw.read(), "line_id", "yymmdd") == [
        (1, SUNDAY),
        (2, SUNDAY),
        (3, MONDAY),
    ]
    assert collect_sorted_rows(quarantine.read()) == [
        (4, 2, MONDAY, "cut\toff", "short")
    ]


def test_malformed_feed_lines_are_quarantined_unchanged(spark, tmp_path):
    # The second line is intentionally truncated.
    lines = [(1, 7, at(), "{}"), (2, 7, at(), ' {"text": '), (3, 7, at(), "")]
    quarantine = broken_lines_table(spark, str(tmp_path / "quarantine"))
    for _ in range(2):
        audit_feed(make_df(spark, lines, schemas.STREAM_LINES), quarantine)
    assert Counter(collect_sorted_rows(quarantine.read(), "line_id", "line")) == {
        (2, ' {"text": '): 1
    }


def test_rejects_lines_that_close_or_extend_json_envelope(spark, tmp_path):
    # All lines except the first are intentionally malformed.
    valid_json = '{"text":"a","user":{"lang":"en"}}'
    suffixes = [
        "",
        ',"x":1',
        ',"closed":true} junk',
        f",{valid_json}",
        ",{}]} junk",
        '],"x":[1',
        "]}",
        ",",
    ]
    lines = [
        (line_id, 7, at(), valid_json + suffix)
        for line_id, suffix in enumerate(suffixes)
    ]
    lines += [
        (20, 7, at(), f"[{valid_json}]"),
        (21, 7, at(), "null"),
        (22, 7, at(), '{"x":[1'),
    ]
    quarantine = broken_lines_table(spark, str(tmp_path))
    report_df = audit_feed(make_df(spark, lines, schemas.STREAM_LINES), quarantine)
    assert collect_sorted_rows(report_df, "n_kept", "n_broken") == [(1, len(lines) - 1)]
