"""Ingest a stream of statuses into the raw table and keep published partitions up to date.

Micro-batches are appended through the table's journal instead of Spark's file sink, whose
metadata log would hide any files written to the same table by loads, compaction or deletes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postloom.execution import create_literal_df, run_concurrently
from postloom.functions.dates import SECONDS_PER_DAY
from postloom.operators.ingest import (
    DEFAULT_LANGUAGE,
    filter_language,
    to_dated_raw,
    to_raw,
)
from postloom.operators.tracking import TrackedTerms, filter_track
from postloom.plans.daily import DailyJob, open_raw_table
from postloom.schemas import POST_KEY, TRACK_TERMS
from postloom.settings import ServiceSettings
from postloom.sources.catalog import CatalogTable
from postloom.sources.feed import read_statuses
from postloom.sources.journal import BatchLabel, Journal
from postloom.sources.tables import NULL_PARTITION, PartitionedTable
from postloom.streaming.lateness import received_within, filter_on_time_rows
from postloom.streaming.runner import StreamRun


def ingest_stream(
    statuses: DataFrame,
    run: StreamRun,
    raw: PartitionedTable,
    language: str = DEFAULT_LANGUAGE,
) -> StreamingQuery:
    """Append all statuses in the given language to the raw table, partitioned by event date."""
    return run.each_batch(
        to_raw(statuses, language, keep=["status_id"]), Journal(raw).append
    )


def refresh_late_days(
    statuses: DataFrame, run: StreamRun, job: DailyJob, language: str = DEFAULT_LANGUAGE
) -> StreamingQuery:
    """Ingest statuses and merge each batch into the affected days, with no lateness limit."""
    journal = Journal(job.raw)
    return run.each_batch(
        to_raw(statuses, language, keep=["status_id"]),
        lambda batch_df, label: job.update(journal.append(batch_df, label)),
    )


def collect(
    spark: SparkSession,
    settings: ServiceSettings,
    after_batch: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Ingest the feed configured in ``settings``, without any downstream processing.

    If the raw table has a catalog name, each batch is queryable there as soon as it is written.
    """
    raw = open_raw_table(spark, settings)
    catalog_table = settings.raw_table_name and CatalogTable(
        raw, settings.database, settings.raw_table_name
    )
    if catalog_table:
        catalog_table.register(raw.partitions(with_null=True))

    def write_batch(batch_df: DataFrame, label: BatchLabel) -> None:
        days = Journal(raw).append(batch_df, label)
        if catalog_table:
            catalog_table.register([*days, *raw.stored([NULL_PARTITION])])
        after_batch()

    statuses = read_statuses(
        spark,
        settings.feed_path,
        streaming=True,
        bytes_per_batch=settings.bytes_per_batch,
    )
    if settings.track_terms or settings.track_terms_path:
        filtered_df = filter_language(statuses, settings.language)
        statuses = filter_track(filtered_df, _load_tracked_terms(spark, settings))
    raw_df = to_raw(statuses, settings.language, keep=["status_id"])
    return StreamRun(settings.checkpoint_path, settings.interval).each_batch(
        raw_df, write_batch
    )


def distinct_posts_stream(
    statuses: DataFrame,
    run: StreamRun,
    raw: PartitionedTable,
    set_aside: PartitionedTable,
    horizon_seconds: int = SECONDS_PER_DAY,
    language: str = DEFAULT_LANGUAGE,
) -> StreamingQuery:
    """Ingest posts that have an event time, deduplicating redeliveries.

    Deduplication state is retained for ``horizon_seconds``. Rows that arrive later than that, or
    before their event time, cannot be deduplicated and are quarantined in the ``set_aside`` table.
    """
    raw_df = to_dated_raw(statuses, language, keep=["status_id", "received_at"])
    is_on_time = received_within(horizon_seconds)
    deduped_df = filter_on_time_rows(raw_df, horizon_seconds).dropDuplicates(
        [*POST_KEY, "ts"]
    )

    def write_batch(batch_df: DataFrame, label: BatchLabel) -> None:
        run_concurrently(
            raw.spark,
            lambda: Journal(raw).append(batch_df.filter(is_on_time), label),
            lambda: Journal(set_aside).append(batch_df.filter(~is_on_time), label),
        )

    return run.each_stateful_batch(
        deduped_df.unionByName(raw_df.filter(~is_on_time)), write_batch
    )


def _load_tracked_terms(spark: SparkSession, settings: ServiceSettings) -> TrackedTerms:
    terms = create_literal_df(
        spark, [[term] for term in settings.track_terms], TRACK_TERMS.toDDL()
    )
    if settings.track_terms_path:
        terms = terms.union(
            spark.read.schema(TRACK_TERMS).parquet(settings.track_terms_path)
        )
    return TrackedTerms(terms)
