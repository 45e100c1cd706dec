"""Tests for concurrent collection and indexing. Published days must eventually be complete."""

from threading import Event
from unittest import mock

import pytest

from postloom.plans import daily
from postloom.plans.daily import DailyJob, backlog
from postloom.settings import ServiceSettings
from postloom.sources.tables import raw_table
from postloom.sources.warehouse import SENTENCES, Warehouse
from postloom.streaming.collector import collect
from postloom.streaming.runner import wait_until_idle
from postloom.streaming.service import collect_and_index
from tests.builders import (
    at,
    data_files,
    land_json,
    collect_sorted_rows,
    make_settings,
    status,
)
from tests.comparison import assert_matches_full_rebuild
from tests.faults import InjectedFailure, fail_on_nth_call

FIRST_DAY = "20130102"


def make_service_settings(base_dir, **overrides):
    return ServiceSettings(
        **make_settings(base_dir, interval="100 milliseconds") | overrides,
        feed_path=str(base_dir / "feed"),
        checkpoint_path=str(base_dir / "checkpoint"),
        language="en",
        rows_per_file=10,
    )


def test_service_publishes_partition_on_day_rollover(spark, tmp_path):
    feed = tmp_path / "feed"
    settings = make_service_settings(tmp_path)
    table_name = f"{settings.database}.sentences"

    land_json(feed, [status("first day"), "<h1>made-up error page</h1>"])
    service = collect_and_index(spark, settings)
    try:
        service.processAllAvailable()
        assert not spark.catalog.tableExists(table_name)
        with fail_on_nth_call(Warehouse, "publish"), pytest.raises(InjectedFailure):
            land_json(feed, [status("second day", at(days=1))])
            service.processAllAvailable()
        assert service.collector.isActive
    finally:
        service.stop()

    service = collect_and_index(spark, settings)
    try:
        service.processAllAvailable()
        assert collect_sorted_rows(spark.table(table_name), "mess") == [("first day",)]
        land_json(feed, [status("late")])
        service.processAllAvailable()
    finally:
        service.stop()
    for df in spark.table(table_name), raw_table(spark, settings.backup_path).read():
        assert collect_sorted_rows(df, "mess") == [("first day",), ("late",)]


def test_rows_ingested_during_build_make_partition_stale(spark, tmp_path):
    feed = tmp_path / "feed"
    settings = make_service_settings(tmp_path, defer_late_rows=True)
    job = DailyJob.from_settings(spark, settings)
    build_started = Event()
    resume_build = Event()
    original_sentence_table = daily.sentence_table

    def blocking_sentence_table(*args):
        build_started.set()
        assert resume_build.wait(120)
        return original_sentence_table(*args)

    land_json(feed, [status("first"), status("second", at(days=1))])
    with mock.patch.object(daily, "sentence_table", blocking_sentence_table):
        service = collect_and_index(spark, settings)
        try:
            assert build_started.wait(120)
            land_json(feed, [status("late")])
            wait_until_idle(service.collector)
            states = collect_sorted_rows(backlog(job))
            assert states == [(FIRST_DAY, 2, "missing"), ("20130103", 1, "open")]

            resume_build.set()
            service.processAllAvailable()
            assert collect_sorted_rows(job.warehouse.read(SENTENCES), "mess") == [
                ("first",)
            ]
            assert collect_sorted_rows(backlog(job))[0] == (FIRST_DAY, 2, "stale")

            land_json(feed, [status("third", at(days=2))])
            service.processAllAvailable()
        finally:
            resume_build.set()
            service.stop()
    assert collect_sorted_rows(job.warehouse.read(SENTENCES), "mess") == [
        ("first",),
        ("late",),
        ("second",),
    ]
    assert collect_sorted_rows(backlog(job), "state") == [
        ("current",),
        ("current",),
        ("open",),
    ]


def test_partition_published_while_open_is_refreshed_on_rollover(spark, tmp_path):
    feed = tmp_path / "feed"
    settings = make_service_settings(tmp_path, interval=None)
    job = DailyJob.from_settings(spark, settings)
    land_json(feed, [status("big data is fun", tags=["t"])])
    collect_and_index(spark, settings).awaitTermination()
    job.run([FIRST_DAY])
    for batch in [status("big data is big", tags=["t"])], [status("next", at(days=1))]:
        land_json(feed, batch)
        collect_and_index(spark, settings).awaitTermination()
    assert job.warehouse.read(SENTENCES).count() == 2
    assert_matches_full_rebuild(job, [FIRST_DAY])


def test_service_can_write_all_tables_as_tsv(spark, tmp_path):
    settings = make_service_settings(
        tmp_path, file_format="tsv", database=None, interval=None
    )
    land_json(
        tmp_path / "feed",
        [status("Big\tdata", retweet_count=2), status("", at(days=1))],
    )
    collect_and_index(spark, settings).awaitTermination()

    (raw_line,) = [file.read_text() for file in data_files(settings.backup_path)]
    post_id, rest = raw_line.split("\t", 1)
    assert rest == "ann\t\t\t\t120000\t\t\t2\tBig data\n"
    sentence_files = data_files(f"{settings.tables_path}/sentences")
    assert [file.read_text() for file in sentence_files] == [
        f"{post_id}\tbig data\t\t2\n"
    ]


def test_tracked_statuses_are_queryable_by_table_name_during_collection(
    spark, tmp_path
):
    terms = ["BIG\nDATA", *(f"<{number}>" for number in range(5_000))]
    settings = make_service_settings(tmp_path, raw_table_name="raw", track_terms=terms)
    batches = [
        [status("big\ndata"), status("big data"), status("<7>", lang="de")],
        [
            status("<4999> <1>", at(days=1)),
            status("<5000>"),
            status("<2>", created_at=None),
        ],
    ]
    (tmp_path / "feed").mkdir()
    snapshots = []
    collector = collect(spark, settings)
    try:
        for batch in [], *batches:
            land_json(tmp_path / "feed", batch)
            wait_until_idle(collector)
            snapshots.append(
                collect_sorted_rows(
                    spark.sql(f"SELECT yymmdd, mess FROM {settings.database}.raw")
                )
            )
    finally:
        collector.stop()
    first_row = (FIRST_DAY, "big data")
    assert snapshots == [
        [],
        [first_row],
        [(None, "<2>"), first_row, ("20130103", "<4999> <1>")],
    ]
