from pathlib import Path
from unittest import mock

import pytest

from postloom.operators import postings
from postloom.plans import daily
from postloom.plans.archive import archive_days, restore_days
from postloom.plans.daily import backfill, run_daily
from postloom.settings import Settings, SettingsError
from postloom.sources.warehouse import (
    HASHTAG_INDEX,
    SENTENCES,
    TABLE_NAMES,
    WORD_INDEX,
    Warehouse,
)
from tests.builders import (
    data_files,
    digest,
    make_daily_job,
    post,
    posts,
    collect_sorted_rows,
    make_settings,
    spool_line,
)
from tests.comparison import assert_matches_full_rebuild
from tests.faults import InjectedFailure, fail_on_nth_call

MONDAY, TUESDAY = "20130107", "20130108"
ROWS = [
    post(1, "Big data is fun", MONDAY, hash="Tag", rtcnt=2),
    post(2, "No tags on this day", TUESDAY),
]


def test_run_backs_up_and_publishes_only_requested_day(spark, tmp_path):
    job = make_daily_job(spark, tmp_path, ROWS)
    job.run([MONDAY])

    assert collect_sorted_rows(
        job.raw.at(job.backup_path).read()
    ) == collect_sorted_rows(job.raw.read([MONDAY]))
    database = job.warehouse.database
    for name in TABLE_NAMES:
        assert collect_sorted_rows(spark.sql(f"SHOW PARTITIONS {database}.{name}")) == [
            (f"yymmdd={MONDAY}",)
        ]
    nouns = spark.sql(f"SELECT word, id, rtcnt FROM {database}.word_index WHERE noun")
    assert collect_sorted_rows(nouns) == [("data", digest(1), 2), ("fun", digest(1), 2)]


def test_rerun_overwrites_partition_even_with_empty_output(spark, tmp_path):
    job = make_daily_job(spark, tmp_path, ROWS, backup_path=None)
    job.run([MONDAY, TUESDAY])
    tuesday_files = {
        f: t for f, t in data_files(job.warehouse.path).items() if TUESDAY in str(f)
    }

    job.raw.replace(posts(spark, [post(3, "@nothing #left", MONDAY)]), [MONDAY])
    job.run([MONDAY])
    assert set(collect_sorted_rows(job.warehouse.entries(), "yymmdd")) == {(TUESDAY,)}
    assert tuesday_files.items() <= data_files(job.warehouse.path).items()
    assert not (tmp_path / "backup").exists()


def test_rejects_malformed_date_before_writing(spark, tmp_path):
    with pytest.raises(SettingsError):
        run_daily(spark, Settings(**make_settings(tmp_path)), [MONDAY, "../raw"])
    assert not (tmp_path / "tables").exists()


def test_rejects_table_name_registered_at_another_location(spark, tmp_path):
    database = make_settings(tmp_path)["database"]
    for _ in range(2):
        Warehouse(spark, f"{tmp_path}/it's here", database).register(
            WORD_INDEX, [MONDAY]
        )
    with pytest.raises(ValueError, match="already names"):
        Warehouse(spark, f"{tmp_path}/elsewhere", database).register(
            WORD_INDEX, [MONDAY]
        )


def test_backfill_builds_only_unpublished_partitions_after_failure(spark, tmp_path):
    job = make_daily_job(spark, tmp_path, ROWS, backup_path=None)
    job.run([TUESDAY])
    with fail_on_nth_call(Warehouse, "mark_published", 4), pytest.raises(
        InjectedFailure
    ):
        job.run([MONDAY])

    report = collect_sorted_rows(
        backfill(job), "action", "yymmdd", "table_name", "n_rows"
    )
    assert [row[:2] for row in report].count(("built", MONDAY)) == 1
    assert [row[0] for row in report].count("kept") == 7
    assert ("kept", TUESDAY, HASHTAG_INDEX, 0) in report

    files = data_files(job.warehouse.path)
    assert set(collect_sorted_rows(backfill(job), "action")) == {("kept",)}
    assert data_files(job.warehouse.path) == files

    synced_warehouse = Warehouse(
        spark, job.warehouse.path, f"{job.warehouse.database}_again"
    )
    synced_warehouse.sync_catalog()
    assert spark.table(f"{synced_warehouse.database}.sentences").count() == 2
    unsynced_warehouse = Warehouse(
        spark, job.warehouse.path, f"{job.warehouse.database}_third"
    )
    unsynced_warehouse.register("sentences", [MONDAY])
    assert unsynced_warehouse.read("sentences").count() == 2


def test_large_partition_has_one_row_per_word(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(postings, "POSTS_PER_SHARD", 10)
    job = make_daily_job(
        spark, tmp_path, [post(i, "big", MONDAY) for i in range(200)], backup_path=None
    )
    job.run([MONDAY])
    expected_ids = ",".join(sorted(digest(i) for i in range(200)))
    assert collect_sorted_rows(job.warehouse.read(WORD_INDEX), "cnt", "id") == [
        (200, expected_ids)
    ]


@pytest.mark.parametrize(
    ("settings", "n_cleaned"),
    [
        ({}, 2),
        ({"index_layout": "sharded", "file_format": "tsv"}, 2),
        # The counts layout cannot detect redelivered posts, so the whole partition is rebuilt.
        ({"index_layout": "counts"}, 3),
    ],
)
def test_merges_late_rows_without_reprocessing_existing_rows(
    spark, tmp_path, settings, n_cleaned
):
    job = make_daily_job(spark, tmp_path, ROWS, **settings)
    job.run([MONDAY, TUESDAY])
    job.raw.append(
        posts(spark, [ROWS[0], post(3, "Big data is new", MONDAY, hash="Tag New")])
    )
    with mock.patch.object(
        daily, "sentence_table", wraps=daily.sentence_table
    ) as sentence_spy:
        assert job.update([MONDAY, TUESDAY]) == dict.fromkeys(TABLE_NAMES, [MONDAY])
    assert (
        sum(call.args[0].count() for call in sentence_spy.call_args_list) == n_cleaned
    )
    assert_matches_full_rebuild(job, [MONDAY, TUESDAY])


def test_retrying_failed_merge_does_not_double_count(spark, tmp_path):
    job = make_daily_job(spark, tmp_path, ROWS)
    job.run([MONDAY])
    job.raw.append(posts(spark, [ROWS[0]]))
    with fail_on_nth_call(Warehouse, "mark_published", 2), pytest.raises(
        InjectedFailure
    ):
        job.update([MONDAY])
    job.update([MONDAY])
    assert_matches_full_rebuild(job, [MONDAY])


def test_tsv_catalog_tables_preserve_field_values_and_reflect_reruns(spark, tmp_path):
    tags = ['"quoted', "\\N", "null", " back\\slash ", "#é😀", "\x00nul"]
    rows = [post(n, "007", MONDAY, hash=tag) for n, tag in enumerate(tags)]
    job = make_daily_job(
        spark, tmp_path, [*rows, ROWS[1]], file_format="tsv", backup_path=None
    )
    job.run([MONDAY, TUESDAY])
    table_name = f"{job.warehouse.database}.sentences"
    monday_sql = f"SELECT mess, hash, rtcnt FROM {table_name} WHERE yymmdd = '{MONDAY}'"
    assert collect_sorted_rows(spark.sql(monday_sql)) == sorted(
        ("007", tag.lower(), None) for tag in tags
    )
    assert ("\\N",) in collect_sorted_rows(job.warehouse.read(HASHTAG_INDEX), "word")

    tuesday_files = {
        f: t for f, t in data_files(job.warehouse.path).items() if TUESDAY in str(f)
    }
    job.raw.replace(posts(spark, [post(9, "again", MONDAY, rtcnt=1)]), [MONDAY])
    job.run([MONDAY])
    job.warehouse.register_stored_days()
    assert collect_sorted_rows(spark.sql(monday_sql)) == [("again", None, 1)]
    assert job.warehouse.read(SENTENCES).count() == 2
    assert job.warehouse.read(HASHTAG_INDEX).collect() == []
    assert tuesday_files.items() <= data_files(job.warehouse.path).items()


def test_tsv_partitions_are_backed_up_byte_for_byte(spark, tmp_path):
    settings = Settings(**make_settings(tmp_path, file_format="tsv", database=None))
    content = f"{spool_line('000001', 'Big data\tcut\roff')}\n".encode()
    partition_dir = Path(settings.raw_path, f"yymmdd={MONDAY}")
    partition_dir.mkdir(parents=True)
    (partition_dir / "0").write_bytes(content)

    warehouse = run_daily(spark, settings, [MONDAY])
    assert collect_sorted_rows(warehouse.read(WORD_INDEX), "word", "adj") == [
        ("big", True),
        ("data", False),
    ]
    assert warehouse.read(HASHTAG_INDEX).collect() == []
    assert [file.read_bytes() for file in data_files(settings.backup_path)] == [content]


def test_archive_preserves_source_and_keeps_backup_when_source_is_missing(
    spark, tmp_path
):
    job = make_daily_job(spark, tmp_path, ROWS)
    source_files = data_files(job.raw.path)
    assert archive_days(job.raw, job.backup_path) == [MONDAY]
    with pytest.raises(ValueError, match="separate"):
        archive_days(job.raw, f"file://{job.raw.path}")
    assert data_files(job.raw.path) == source_files

    missing_table = job.raw.at(str(tmp_path / "lost"))
    assert archive_days(missing_table, job.backup_path, [MONDAY]) == []
    assert restore_days(missing_table, job.backup_path) == [MONDAY]
    assert collect_sorted_rows(missing_table.read()) == collect_sorted_rows(
        job.raw.read([MONDAY])
    )
