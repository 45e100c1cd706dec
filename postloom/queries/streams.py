"""Streaming queries. Each replays a captured feed, stopping once midway and resuming."""

import dataclasses
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.operators.ingest import DEFAULT_LANGUAGE, to_dated_raw
from postloom.operators.tracking import TrackedTerms
from postloom.plans.daily import DailyJob, backlog
from postloom.queries.staging import (
    job_on_raw_posts,
    load_repartitioned,
    scratch_settings,
)
from postloom.schemas import DAY, RAW
from postloom.settings import ServiceSettings
from postloom.sources.dataset import load, table_path
from postloom.sources.feed import decode_lines
from postloom.sources.scratch import materialize, scratch_path
from postloom.sources.tables import ROWS_PER_RAW_FILE, raw_table
from postloom.sources.warehouse import TABLE_NAMES, Warehouse
from postloom.streaming import (
    collector,
    counts,
    daily_index,
    deletions,
    service,
    sessions,
)
from postloom.streaming.replay import LineReplay, Replay, Starter
from postloom.streaming.runner import RunningJob


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed's JSON lines into a raw table."""
    raw = raw_table(spark, scratch_path(spark, "raw"))
    _feed_replay(spark, data_dir).play(partial(collector.ingest_stream, raw=raw))
    return raw.read().select(RAW.names)


def collect_and_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service end to end on the feed and read the tables for completed days."""
    replay = _feed_replay(spark, data_dir)
    settings = _service_settings(replay, data_dir)
    replay.play(_make_starter(service.collect_and_index, settings))
    return Warehouse(spark, settings.tables_path, settings.database).entries()


def collect_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only statuses with a tracked term and read the raw table through the catalog."""
    replay = _feed_replay(spark, data_dir)
    terms_path = table_path(data_dir, "track_terms")
    settings = _service_settings(
        replay, data_dir, raw_table_name="raw", track_terms_path=terms_path
    )
    replay.play(_make_starter(collector.collect, settings))
    return spark.table(f"{settings.database}.{settings.raw_table_name}").select(
        RAW.names
    )


def detached_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep ingesting while analysis is paused, report each day's backlog, then catch up."""
    lines = load(spark, data_dir, "stream_lines")
    pause_micros = _first_arrival_of_middle_day(
        load_repartitioned(spark, data_dir, "stream_lines")
    )
    replay = LineReplay(lines, scratch_path(spark, "replay"), pause_micros=pause_micros)
    settings = _service_settings(replay, data_dir)
    job = DailyJob.from_settings(spark, settings)
    for half, start in zip(
        replay.halves, (service.collect_and_index, collector.collect)
    ):
        replay.play_half(half, _make_starter(start, settings))
    backlog_df = materialize(backlog(job))
    service.Analysis(job).catch_up()

    count_cols = ["n_sentences", "n_words", "n_patterns", "n_hashtags"]
    totals = (
        job.warehouse.partition_totals().groupBy(DAY).pivot("table_name", TABLE_NAMES)
    )
    return backlog_df.join(
        totals.sum("n_rows").toDF(DAY, *count_cols), DAY, "left"
    ).fillna(0, count_cols)


def refresh_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored posts, then stream in statuses and refresh the affected day partitions."""
    job = job_on_raw_posts(spark, data_dir)
    job.run(job.raw.partitions())
    _status_replay(spark, data_dir).play(partial(collector.refresh_late_days, job=job))
    return job.warehouse.entries()


def distinct_posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest statuses into a raw table, deduplicating redeliveries."""
    raw = raw_table(spark, scratch_path(spark, "raw"))
    side_output = raw.at(scratch_path(spark, "set_aside"))
    start = partial(collector.distinct_posts_stream, raw=raw, set_aside=side_output)
    _status_replay(spark, data_dir).play(start)
    return raw.read().select(RAW.names)


def daily_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the word, pattern and hashtag indexes for each day finalized by the status stream."""
    index = daily_index.term_index_table(spark, scratch_path(spark, "term_index"))
    _status_replay(spark, data_dir).play(
        partial(daily_index.daily_index_stream, index=index)
    )
    return index.read()


def hashtag_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags over one-hour windows that slide every 15 minutes."""
    table = counts.hashtag_windows_table(spark, scratch_path(spark, "windows"))
    _status_replay(spark, data_dir).play(
        partial(counts.hashtag_windows_stream, table=table)
    )
    return table.read().select(counts.HASHTAG_WINDOWS.names)


def hashtag_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain all-time hashtag totals, upserting after each micro-batch."""
    table = counts.HashtagTotals(spark, scratch_path(spark, "totals"))
    _status_replay(spark, data_dir).play(
        partial(counts.hashtag_totals_stream, table=table)
    )
    return table.read()


def tracked_terms_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the statuses matching each tracked term per hour."""
    terms = TrackedTerms(load(spark, data_dir, "track_terms"))
    table = counts.tracked_counts_table(spark, scratch_path(spark, "tracked"))
    _status_replay(spark, data_dir).play(
        partial(counts.tracked_terms_stream, table=table, terms=terms)
    )
    return table.read().select(counts.TRACKED_COUNTS.names)


def author_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's sessions, including those still open."""
    replay = _status_replay(spark, data_dir)
    path = scratch_path(spark, "sessions")
    replay.play(partial(sessions.author_sessions_stream, path=path))
    return sessions.read_sessions(spark, replay.run, path)


def deleted_posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each status to its delete notices and compute the time to deletion."""
    replay = Replay(
        load(spark, data_dir, "stream_lines"), scratch_path(spark, "replay")
    )
    path = scratch_path(spark, "deletions")
    replay.play(partial(deletions.deleted_posts_stream, path=path))
    return spark.read.schema(deletions.DELETIONS).parquet(path)


def _status_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(load(spark, data_dir, "statuses"), scratch_path(spark, "replay"))


def _feed_replay(spark: SparkSession, data_dir: str) -> LineReplay:
    return LineReplay(
        load(spark, data_dir, "stream_lines"), scratch_path(spark, "replay")
    )


def _service_settings(
    replay: LineReplay, data_dir: str, **overrides: object
) -> ServiceSettings:
    return ServiceSettings(
        **scratch_settings(replay.captured.sparkSession, data_dir, **overrides),
        feed_path=replay.landing_path,
        checkpoint_path=replay.run.checkpoint_path,
        language=DEFAULT_LANGUAGE,
        rows_per_file=ROWS_PER_RAW_FILE,
    )


def _make_starter(
    start: Callable[[SparkSession, ServiceSettings], RunningJob],
    settings: ServiceSettings,
) -> Starter:
    """Adapt a job that opens its own feed source to the replay ``Starter`` interface."""
    return lambda stream, run: start(
        stream.sparkSession, dataclasses.replace(settings, interval=run.interval)
    )


def _first_arrival_of_middle_day(lines: DataFrame) -> int | None:
    raw = to_dated_raw(decode_lines(lines), keep=["received_at"])
    first_arrivals = sorted(
        raw.groupBy(DAY).agg(F.min(F.unix_micros("received_at"))).collect()
    )
    return first_arrivals[len(first_arrivals) // 2][1] if first_arrivals else None
