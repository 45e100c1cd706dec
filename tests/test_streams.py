"""Tests for streaming jobs, run batch by batch. Each batch restarts from the checkpoint."""

import uuid
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from postloom import schemas
from postloom.sources.locations import NewFolder
from postloom.sources.tables import raw_table
from postloom.sources.warehouse import WORD_INDEX
from postloom.streaming import collector, counts
from postloom.streaming.daily_index import daily_index_stream, term_index_table
from postloom.streaming.deletions import deleted_posts_stream
from postloom.streaming.replay import Replay
from postloom.streaming.runner import StreamRun
from postloom.streaming.sessions import SESSIONS, author_sessions_stream, read_sessions
from tests.builders import (
    arrow_table,
    at,
    data_files,
    delivery,
    make_daily_job,
    post,
    collect_sorted_rows,
)
from tests.faults import fail_on_nth_call


class StreamingJobRunner:
    """Writes rows to a landing directory and runs a streaming job until they are processed."""

    def __init__(self, spark, folder, start, schema=schemas.DELIVERIES):
        self.spark = spark
        self.start = start
        self.schema = schema
        self.landing = folder / "landing"
        self.landing.mkdir(parents=True)
        self.run = StreamRun(str(folder / "checkpoint"))

    def feed(self, *rows):
        if rows:
            pq.write_table(
                arrow_table(rows, self.schema), self.landing / f"{uuid.uuid4().hex}"
            )
        stream_df = self.spark.readStream.schema(self.schema).parquet(str(self.landing))
        self.start(stream_df, self.run).awaitTermination()

    def feed_and_fail_after_storing(self, *rows):
        with fail_on_nth_call(NewFolder, "remove"), pytest.raises(
            StreamingQueryException
        ):
            self.feed(*rows)

    def state(self, **options):
        return self.spark.read.format("statestore").load(
            self.run.checkpoint_path, **options
        )


def test_replayed_batch_is_written_once_within_file_row_limit(spark, tmp_path):
    raw = raw_table(spark, str(tmp_path / "raw"), rows_per_file=2)
    runner = StreamingJobRunner(
        spark, tmp_path, partial(collector.ingest_stream, raw=raw)
    )
    runner.feed_and_fail_after_storing(*[delivery("same")] * 5)
    runner.feed(delivery("late", at(days=-9)), delivery("undated", created_at=None))
    runner.feed()
    expected_days = [None, "20121224", *["20130102"] * 5]
    assert collect_sorted_rows(raw.read(), "yymmdd") == [
        (day,) for day in expected_days
    ]
    assert max(pq.read_metadata(file).num_rows for file in data_files(raw.path)) == 2


def test_batches_from_new_checkpoint_are_not_skipped_as_duplicates(spark, tmp_path):
    raw = raw_table(spark, str(tmp_path / "raw"))
    start_query = partial(collector.ingest_stream, raw=raw)
    for name in "ab":
        StreamingJobRunner(spark, tmp_path / name, start_query).feed(delivery(name))
    assert collect_sorted_rows(raw.read(), "mess") == [("a",), ("b",)]


def test_replay_reads_input_eagerly_and_restarts_once(spark, tmp_path):
    rows = [(line_id, 1, at(seconds=line_id * 7 % 40), "") for line_id in range(40)]
    input_path = tmp_path / "captured.parquet"
    pq.write_table(arrow_table(rows, schemas.STREAM_LINES), input_path)
    replay = Replay(
        spark.read.parquet(str(input_path)), str(tmp_path / "replay"), least_stretches=5
    )
    input_path.write_bytes(b"damaged on purpose, so that another scan would fail")
    started_runs, batches = [], []

    def start_query(stream_df, run):
        started_runs.append(run)
        return run.each_batch(
            stream_df,
            lambda df, _: batches.append(collect_sorted_rows(df, "received_at")),
        )

    replay.play(start_query)
    assert (len(started_runs), len(batches)) == (2, 5)
    assert sum(batches, []) == [(at(seconds=second),) for second in range(40)]


def test_late_rows_rebuild_only_their_partition_even_on_replay(spark, tmp_path):
    job = make_daily_job(
        spark, tmp_path, [post(1, "big"), post(2, "big", "20130103")], backup_path=None
    )
    job.run(job.raw.partitions())
    other_day_files = {
        f: t for f, t in data_files(job.warehouse.path).items() if "20130103" in str(f)
    }

    runner = StreamingJobRunner(
        spark, tmp_path, partial(collector.refresh_late_days, job=job)
    )
    runner.feed_and_fail_after_storing(delivery("big", late=900_000, retweet_count="4"))
    runner.feed()
    entries = collect_sorted_rows(
        job.warehouse.read(WORD_INDEX), "yymmdd", "cnt", "rtcnt"
    )
    assert entries == [("20130102", 2, 4), ("20130103", 1, None)]
    assert other_day_files.items() <= data_files(job.warehouse.path).items()


def test_daily_window_closes_exactly_one_hour_after_day_end(spark, tmp_path):
    index = term_index_table(spark, str(tmp_path / "index"))
    runner = StreamingJobRunner(
        spark, tmp_path, partial(daily_index_stream, index=index)
    )
    runner.feed(
        delivery("big", retweet_count="1"), delivery("", at(hours=13, seconds=-1))
    )
    assert index.read().count() == 0

    last_on_time_row = delivery("big", late=13 * 3_600 - 0.5, retweet_count="1")
    runner.feed_and_fail_after_storing(last_on_time_row, delivery("", at(hours=13)))
    runner.feed(delivery("too late", late=13 * 3_600))
    assert collect_sorted_rows(index.read(), "yymmdd", "term", "cnt", "rtcnt") == [
        ("20130102", "big", 1, 2)
    ]
    assert set(collect_sorted_rows(runner.state(), "key.window.start")) == {
        (at(hours=12),)
    }


def test_deduplication_state_expires_after_one_day(spark, tmp_path):
    raw, quarantine = (
        raw_table(spark, str(tmp_path / name)) for name in ("raw", "set_aside")
    )
    start_query = partial(
        collector.distinct_posts_stream, raw=raw, set_aside=quarantine
    )
    runner = StreamingJobRunner(spark, tmp_path, start_query)
    future_dated_row = delivery("early", at(days=9), late=-8 * 86_400)
    runner.feed(delivery("a"), delivery("b", at(days=1)), future_dated_row)
    runner.feed(delivery("a", late=86_400))
    runner.feed(
        delivery("c", late=86_400),
        delivery("a", late=86_401),
        delivery("d", at(days=3)),
    )
    assert collect_sorted_rows(raw.read(), "mess") == [("a",), ("b",), ("c",), ("d",)]
    assert collect_sorted_rows(quarantine.read(), "mess") == [("a",), ("early",)]
    assert runner.state().count() == 1


def test_open_windows_are_written_and_closed_windows_are_evicted(spark, tmp_path):
    table = counts.hashtag_windows_table(spark, str(tmp_path / "windows"))
    runner = StreamingJobRunner(
        spark, tmp_path, partial(counts.hashtag_windows_stream, table=table)
    )
    make_tagged = partial(delivery, tags=["t", "t"], retweet_count="1")
    window_starts = [at(minutes=minutes) for minutes in (-45, -30, -15, 0)]

    runner.feed(make_tagged("a"), delivery("untagged", at(hours=1)))
    assert collect_sorted_rows(table.read(), "window_start", "cnt", "rtcnt") == [
        (s, 1, 2) for s in window_starts
    ]
    runner.feed(
        make_tagged("a", late=3_600),
        make_tagged("b", late=3_600),
        delivery("untagged", at(hours=3)),
    )
    assert collect_sorted_rows(table.read(), "window_start", "cnt", "rtcnt") == [
        (s, 2, 6) for s in window_starts
    ]
    assert runner.state().count() == 0


def test_totals_count_replayed_batch_once(spark, tmp_path):
    table = counts.HashtagTotals(spark, str(tmp_path / "totals"))
    runner = StreamingJobRunner(
        spark, tmp_path, partial(counts.hashtag_totals_stream, table=table)
    )
    runner.feed(delivery("newest", tags=["t"]))
    ((latest_id,),) = collect_sorted_rows(table.read(), "last_id")
    runner.feed_and_fail_after_storing(
        delivery("old", at(days=-5), tags=["t"], retweet_count="3")
    )
    runner.feed()
    totals = collect_sorted_rows(table.read(), *counts.HASHTAG_TOTALS.names)
    assert totals == [("t", 2, 3, at(days=-5), at(), latest_id)]


def test_totals_are_appended_and_periodically_compacted(spark, tmp_path):
    totals = counts.HashtagTotals(
        spark, str(tmp_path / "totals"), n_buckets=1, fold_every=2
    )
    runner = StreamingJobRunner(
        spark, tmp_path, partial(counts.hashtag_totals_stream, table=totals)
    )
    file_snapshots = []
    for _ in range(3):
        runner.feed(delivery("", tags=["t"]))
        file_snapshots.append(data_files(totals.table.path))
    assert file_snapshots[0].items() < file_snapshots[1].items()
    assert collect_sorted_rows(totals.table.read(), "tag", "uses") == [("t", 3)]


def test_late_row_merges_two_sessions(spark, tmp_path):
    path = str(tmp_path / "sessions")
    runner = StreamingJobRunner(
        spark, tmp_path, partial(author_sessions_stream, path=path)
    )
    runner.feed(
        delivery("a"),
        delivery("c", at(hours=1)),
        delivery("x", at(hours=1.5), name="bob"),
    )
    assert read_sessions(spark, runner.run, path).count() == 3

    runner.feed(
        delivery("b", at(minutes=30), late=3_600),
        delivery("y", at(hours=5), name="eve"),
    )
    assert collect_sorted_rows(spark.read.schema(SESSIONS).parquet(path)) == [
        ("ann", at(), at(hours=1), 3, None),
        ("bob", at(hours=1.5), at(hours=1.5), 1, None),
    ]
    assert collect_sorted_rows(runner.state(), "key.name") == [("eve",)]


def test_delete_notices_join_across_restart_and_expired_state_is_evicted(
    spark, tmp_path
):
    path = str(tmp_path / "deletions")
    runner = StreamingJobRunner(
        spark, tmp_path, partial(deleted_posts_stream, path=path), schemas.STREAM_LINES
    )
    notice = '{"delete":{"status":{"id":7}}}'
    runner.feed((1, 1, at(minutes=-1), notice), (2, 1, at(), '{"id":7,"text":""}'))
    runner.feed((3, 1, at(days=1), ""))
    runner.feed((4, 1, at(days=1), notice), (5, 1, at(days=3), ""))
    matches = collect_sorted_rows(
        spark.read.parquet(path), "status_line", "notice_line", "lived_micros"
    )
    assert matches == [(2, 1, -60_000_000), (2, 4, 86_400_000_000)]
    assert [runner.state(joinSide=side).count() for side in ("left", "right")] == [0, 0]
