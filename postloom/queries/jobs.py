"""Queries for the daily job and table maintenance."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.execution import cached, run_concurrently, spread
from postloom.operators import indexes
from postloom.operators.ingest import to_dated_raw
from postloom.operators.postings import pack_lists, unpack_lists, work_digits_for
from postloom.operators.text import sentence_table
from postloom.plans import (
    archive,
    compaction,
    corrections,
    daily,
    index_updates,
    reconciliation,
    spool,
)
from postloom.plans.authors import AuthorTable
from postloom.queries.staging import (
    job_on_raw_posts,
    load_repartitioned,
    new_database_name,
    scratch_settings,
    store_and_read_by_day,
    stage_raw_posts,
    stage_spool,
)
from postloom.schemas import DAY, PARTS_OF_SPEECH, RAW_POSTS
from postloom.settings import Settings
from postloom.sources.dataset import load
from postloom.sources.feed import decode_lines
from postloom.sources.scratch import scratch_path
from postloom.sources.tables import ROWS_PER_RAW_FILE, raw_table
from postloom.sources.tsv import TsvTable
from postloom.sources.warehouse import (
    HASHTAG_INDEX,
    SENTENCES,
    TABLE_NAMES,
    WORD_INDEX,
    Warehouse,
)


def run_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up and publish every day, rerun the first day, and read the catalog tables."""
    settings = Settings.from_mapping(scratch_settings(spark, data_dir))
    days = stage_raw_posts(spark, data_dir, settings.raw_path).partitions()
    daily.run_daily(spark, settings, days)
    return daily.run_daily(spark, settings, days[:1]).entries()


def run_daily_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job with TSV input and output, and return the output lines."""
    return _published_as_text(spark, data_dir).lines()


def register_text_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the daily job's TSV output as typed catalog tables, and read them by name."""
    path = _published_as_text(spark, data_dir).path
    warehouse = Warehouse(spark, path, new_database_name(), TsvTable)
    warehouse.register_stored_days()
    return warehouse.entries(details=["hash", *PARTS_OF_SPEECH])


def reconcile_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the legacy files before and after migration, and return the entries that differ."""

    def index_migrated_rows() -> Warehouse:
        raw = spool.migrated_table(spark, scratch_path(spark, "raw"))
        quarantine = spool.quarantine_table(spark, scratch_path(spark, "quarantine"))
        spool.migrate_spool(load(spark, data_dir, "spool_lines"), raw, quarantine)
        warehouse = Warehouse(spark, scratch_path(spark, "tables"))
        daily.DailyJob(raw, warehouse, load(spark, data_dir, "lexicon")).run(
            raw.partitions()
        )
        return warehouse

    old, new = run_concurrently(
        spark, lambda: _published_as_text(spark, data_dir), index_migrated_rows
    )
    return reconciliation.reconcile_indexes(old, new)


def write_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sentence table as TSV."""
    warehouse = Warehouse(spark, scratch_path(spark, "export"), table_type=TsvTable)
    table = warehouse.tables[SENTENCES]
    table.replace(sentence_table(load_repartitioned(spark, data_dir, "raw_posts")))
    return table.verbatim().read()


def write_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sentences for all days, then overwrite only the latest partition."""
    raw = load_repartitioned(spark, data_dir, "raw_posts")
    table = Warehouse(spark, scratch_path(spark, "tables")).tables[SENTENCES]
    table.replace(sentence_table(raw))
    table.replace(sentence_table(raw), table.partitions()[-1:])
    return table.read()


def publish_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hashtag index as daily partitions of a catalog table, and query that table."""
    job = job_on_raw_posts(spark, data_dir)
    job.build({HASHTAG_INDEX: job.raw.partitions()})
    return job.warehouse.read(HASHTAG_INDEX)


def archive_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the completed raw partitions, and count the archived rows per day."""
    raw = stage_raw_posts(spark, data_dir)
    archive_path = scratch_path(spark, "archive")
    archive.archive_days(raw, archive_path)
    return raw.at(archive_path).read().groupBy(DAY).agg(F.count("*").alias("n_rows"))


def archive_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the completed raw partitions, re-archive the first, and restore into a new table."""
    raw = stage_raw_posts(spark, data_dir)
    archive_path = scratch_path(spark, "archive")
    days = archive.archive_days(raw, archive_path)
    archive.archive_days(raw, archive_path, days[:1])
    restored = raw.at(scratch_path(spark, "restored"))
    archive.restore_days(restored, archive_path)
    return restored.read().select(RAW_POSTS.names)


def backfill_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish half of the days plus one extra day of sentences, then backfill the rest."""
    job = job_on_raw_posts(spark, data_dir)
    days = job.raw.partitions()
    midpoint = len(days) // 2
    job.build(
        dict.fromkeys(TABLE_NAMES, days[:midpoint]) | {SENTENCES: days[: midpoint + 1]}
    )
    return daily.backfill(job)


def purge_flooding_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every day, then purge accounts from the days on which they posted excessively."""
    job = job_on_raw_posts(spark, data_dir)
    job.run(job.raw.partitions())
    return corrections.purge_flooding_authors(job)


def apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and index the feed, then apply its delete notices and report the changes."""
    settings = scratch_settings(spark, data_dir, backup_path=None, database=None)
    job = daily.DailyJob.from_settings(spark, Settings.from_mapping(settings))
    with cached(
        decode_lines(load_repartitioned(spark, data_dir, "stream_lines"))
    ) as messages:
        job.raw.append(to_dated_raw(messages, keep=["status_id"]))
        job.run(job.raw.partitions())
        return corrections.apply_delete_notices(job, messages)


def compact_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the posts as many small files to mimic ingestion, then compact and report storage."""
    raw = raw_table(spark, scratch_path(spark, "raw"))
    n_writers = max(spark.sparkContext.defaultParallelism, 2)
    posts = load(spark, data_dir, "raw_posts").repartition(n_writers)
    dataclasses.replace(raw, rows_per_file=ROWS_PER_RAW_FILE // 4).append(
        posts, cluster=False
    )
    compaction.compact_days(raw)
    return compaction.storage_report(raw)


def merge_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the posts' word index, upsert the statuses into it, and report each entry's action."""
    raw = load(spark, data_dir, "raw_posts")
    lexicon = load(spark, data_dir, "lexicon")
    warehouse = Warehouse(spark, scratch_path(spark, "tables"))
    index = warehouse.tables[WORD_INDEX]
    entries = indexes.word_index(
        sentence_table(spread(raw)), lexicon, work_digits_for(raw)
    )
    index.replace(entries, cluster=False)

    batch = to_dated_raw(load_repartitioned(spark, data_dir, "statuses"))
    changes = index_updates.merge_into_word_index(
        warehouse, batch, lexicon, label="statuses"
    )
    with_actions = pack_lists(index.read()).join(changes, [DAY, "word"], "left")
    return unpack_lists(with_actions).fillna("kept", ["action"])


def weekly_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three daily indexes and roll them up by week."""
    raw = load(spark, data_dir, "raw_posts")
    entries = indexes.term_index(spread(raw), work_digits_for(raw))
    daily_entries = store_and_read_by_day(entries, "term_index", "term")
    weekly = index_updates.weekly_table(spark, scratch_path(spark, "weekly"))
    weekly.replace(index_updates.weekly_entries(daily_entries), cluster=False)
    return weekly.read()


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all days into an author table in two batches that overlap by one day."""
    raw = load(spark, data_dir, "raw_posts")
    days = sorted(day for (day,) in raw.select(DAY).distinct().collect())
    midpoint = (len(days) - 1) // 2
    authors = AuthorTable(spark, scratch_path(spark, "authors"))
    authors.merge_days(raw, days[: midpoint + 1])
    authors.merge_days(raw, days[midpoint:])
    return authors.profiles()


def _published_as_text(spark: SparkSession, data_dir: str) -> Warehouse:
    settings = Settings.from_mapping(
        scratch_settings(
            spark, data_dir, file_format="tsv", database=None, backup_path=None
        )
    )
    days = stage_spool(spark, data_dir, settings.raw_path).partitions()
    return daily.run_daily(spark, settings, days)
