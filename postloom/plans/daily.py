"""The daily job: back up a raw partition, derive the four tables from it and publish them.

Each published partition records the raw files it was built from, and is current as long as the
raw partition contains exactly those files. Writers therefore don't need to signal new data, and
rows that arrive during a build are detected like any others.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.execution import create_literal_df, is_small_input, run_concurrently
from postloom.operators.indexes import hashtag_index, pattern_index, word_index
from postloom.operators.postings import work_digits_for
from postloom.operators.text import (
    count_words,
    explode_hashtags,
    explode_trigrams,
    explode_words,
    sentence_table,
)
from postloom.plans.archive import open_copy_table
from postloom.plans.index_updates import merge_new_entries
from postloom.schemas import DAY, LEXICON
from postloom.settings import Settings, validate_days
from postloom.sources.exclusions import Exclusions
from postloom.sources.journal import Journal
from postloom.sources.scratch import ScratchTables
from postloom.sources.tables import PartitionedTable, raw_table
from postloom.sources.tsv import raw_tsv_table
from postloom.sources.warehouse import (
    HASHTAG_INDEX,
    INDEX_OF_KIND,
    PATTERN_INDEX,
    SENTENCES,
    TABLE_NAMES,
    WORD_INDEX,
    Provenance,
    Warehouse,
)

# Batch days to amortize job overhead, but cap the batch size so that a single failure doesn't
# lose all the progress of a long backfill.
DAYS_PER_BATCH = 31

DaysByTable = Mapping[str, Sequence[str]]

_OCCURRENCES = {
    WORD_INDEX: explode_words,
    PATTERN_INDEX: explode_trigrams,
    HASHTAG_INDEX: explode_hashtags,
}


def open_raw_table(spark: SparkSession, settings: Settings) -> PartitionedTable:
    """Open the raw table configured in the settings."""
    open_table = raw_tsv_table if settings.file_format == "tsv" else raw_table
    return open_table(spark, settings.raw_path, settings.rows_per_file)


@dataclass(frozen=True)
class DailyJob:
    """Builds daily partitions of the published tables. Days are independent, and failures raise."""

    raw: PartitionedTable
    warehouse: Warehouse
    lexicon: DataFrame
    backup_path: str | None = None
    keep_dots: bool = True

    @classmethod
    def from_settings(cls, spark: SparkSession, settings: Settings) -> Self:
        raw = open_raw_table(spark, settings)
        layout = settings.layout
        return cls(
            raw=raw,
            warehouse=Warehouse(
                spark, settings.tables_path, settings.database, type(raw), layout
            ),
            lexicon=spark.read.schema(LEXICON).parquet(settings.lexicon_path),
            backup_path=settings.backup_path,
            keep_dots=settings.keep_dots,
        )

    @cached_property
    def exclusions(self) -> Exclusions:
        return Exclusions(self.raw.spark, self.warehouse.path)

    def run(self, days: Iterable[str]) -> None:
        """Back up and publish the given days, overwriting them even if the result is empty."""
        self.build(dict.fromkeys(TABLE_NAMES, validate_days(days)))

    def missing(self, days: Iterable[str]) -> dict[str, list[str]]:
        """Return, per table, the given days that are absent, partially written or stale."""
        files = self.raw.files(validate_days(days))

        def is_current(name: str, day: str) -> bool:
            provenance = self.warehouse.origin(name, day)
            return provenance is not None and provenance.files == files[day]

        return {
            name: [day for day in files if not is_current(name, day)]
            for name in TABLE_NAMES
        }

    def update(self, days: Iterable[str]) -> dict[str, list[str]]:
        """Refresh the given days, skipping current ones. Returns the days that were :meth:`missing`.

        Days with only appended rows are updated incrementally: just the new rows are read,
        cleaned and merged.
        """
        missing = self.missing(days)
        stale_days = sorted(set.intersection(*map(set, missing.values())))
        files = self.raw.files(stale_days)
        new_files = {
            day: added
            for day in stale_days
            if (added := self._gained_files(day, files[day]))
        }
        for batch in _batch_days(new_files):
            provenance_by_day = {
                day: Provenance(files[day], self._recipe) for day in batch
            }
            self._merge_in({day: new_files[day] for day in batch}, provenance_by_day)
        self.build(
            {name: sorted(set(missing[name]) - new_files.keys()) for name in missing}
        )
        return missing

    def mark_stale(self, days: DaysByTable) -> None:
        """Mark published partitions as stale so that a backfill rebuilds them."""
        tasks = [partial(self.warehouse.mark_stale, name, days[name]) for name in days]
        run_concurrently(self.raw.spark, *tasks)

    def build(self, days_by_table: DaysByTable) -> None:
        """Like :meth:`run`, but with a separate list of days for each table."""
        for days in _batch_days(
            day for table_days in days_by_table.values() for day in table_days
        ):
            Journal(self.raw).require_settled(days)
            raw = self.raw.read(days)
            files = self.raw.files(days, scan=raw)
            backed_up = files if self.backup_path is None else self._back_up(days)
            provenance_by_day = {
                day: Provenance(
                    files[day], self._recipe if backed_up[day] == files[day] else None
                )
                for day in days
            }
            batch = {
                name: [day for day in days if day in days_by_table[name]]
                for name in days_by_table
            }
            self.publish(raw, batch, provenance_by_day)

    def publish(
        self,
        raw: DataFrame,
        days_by_table: DaysByTable,
        provenance_by_day: Mapping[str, Provenance],
        sentences: DataFrame | None = None,
    ) -> None:
        """Publish the requested partitions from raw rows, reusing ``sentences`` if provided.

        Text is cleaned only once: the word and pattern indexes read the published sentences.
        """
        days = {name: list(days_by_table.get(name, ())) for name in TABLE_NAMES}
        if not any(days.values()):
            return
        if upstream_days := {*days[WORD_INDEX], *days[PATTERN_INDEX]} - {
            *days[SENTENCES]
        }:
            days[SENTENCES] += self.missing(upstream_days)[SENTENCES]
        markers = {
            name: {day: provenance_by_day[day] for day in days[name]} for name in days
        }
        work_digits = work_digits_for(raw)
        raw = self.publishable(raw, list(provenance_by_day))
        stored_sentences = self.warehouse.tables[SENTENCES]

        def publish_index(name: str) -> None:
            source = raw if name == HASHTAG_INDEX else stored_sentences.read(days[name])
            self.warehouse.publish(
                name, self._entries(name, source, work_digits), markers[name]
            )

        def publish_sentences_and_indexes() -> None:
            rows = (
                sentence_table(raw, self.keep_dots) if sentences is None else sentences
            )
            stored_sentences.replace(rows, days[SENTENCES], cluster=False)
            mark_published = partial(
                self.warehouse.mark_published, SENTENCES, markers[SENTENCES]
            )
            index_tasks = [
                partial(publish_index, name) for name in (PATTERN_INDEX, WORD_INDEX)
            ]
            run_concurrently(self.raw.spark, *index_tasks, mark_published)

        self.mark_stale(days)
        run_concurrently(
            self.raw.spark,
            publish_sentences_and_indexes,
            partial(publish_index, HASHTAG_INDEX),
        )

    def publishable(self, raw: DataFrame, days: Sequence[str]) -> DataFrame:
        """Filter the raw rows of the given days to those eligible for publishing."""
        # A null id can only come from a fragment of a damaged text line.
        return self.exclusions.publishable(raw.filter(F.col("id").isNotNull()), days)

    def present_origins(self, days: Sequence[str]) -> dict[str, Provenance]:
        """Return the provenance each day would have if it were built now."""
        return {
            day: Provenance(files, self._recipe)
            for day, files in self.raw.files(days).items()
        }

    @contextmanager
    def keeping_current(self, days: Sequence[str]) -> Iterator[None]:
        """Wrap a rewrite of raw files that doesn't affect the published rows, such as compaction.

        Partitions that were current before the block remain current and are not rebuilt.
        """
        missing = self.missing(days)
        warehouse = self.warehouse
        yield
        files = self.raw.files(days)
        for name in TABLE_NAMES:
            current = {
                day: warehouse.origin(name, day)
                for day in set(days) - set(missing[name])
            }
            updated = {
                day: Provenance(files[day], previous.recipe)
                for day, previous in current.items()
            }
            warehouse.mark_published(name, updated)

    @property
    def _recipe(self) -> str:
        return f"{self.warehouse.layout}, dots: {self.keep_dots}, backup: {self.backup_path}"

    def _entries(self, name: str, source: DataFrame, work_digits: int) -> DataFrame:
        """Build one index. ``source`` is raw rows for the hashtag index and sentences otherwise."""
        if name == HASHTAG_INDEX:
            return hashtag_index(source, work_digits, self.warehouse.layout)
        # Stored sentences compress too well for file size to predict how much each task sorts.
        n_words = 0 if is_small_input(source) else count_words(source)
        if name == WORD_INDEX:
            return word_index(
                source, self.lexicon, work_digits, self.warehouse.layout, n_words
            )
        return pattern_index(source, work_digits, self.warehouse.layout, n_words)

    def _back_up(self, days: Sequence[str]) -> dict[str, frozenset[str]]:
        """Back up the days that exist in the raw table and return the files that were copied."""
        rows = self.raw.verbatim().read(days)
        retained = self.exclusions.without_withdrawn(rows)
        open_copy_table(self.raw, self.backup_path).replace(
            retained, self.raw.stored(days), cluster=False
        )
        return self.raw.files(days, scan=rows)

    def _gained_files(self, day: str, files: frozenset[str]) -> frozenset[str]:
        """Return the day's new raw files, or an empty set if it can't be updated incrementally."""
        provenance, *others = {self.warehouse.origin(name, day) for name in TABLE_NAMES}
        can_merge = (
            provenance
            and not others
            and provenance.recipe == self._recipe
            and provenance.files <= files
        )
        return (
            files - provenance.files
            if can_merge and self.warehouse.layout.has_lists
            else frozenset()
        )

    def _merge_in(
        self,
        new_files: Mapping[str, Iterable[str]],
        provenance_by_day: Mapping[str, Provenance],
    ) -> None:
        """Merge new raw files into published days. If interrupted, they stay stale and are rebuilt."""
        days = list(new_files)
        Journal(self.raw).require_settled(days)
        self.mark_stale(dict.fromkeys(TABLE_NAMES, days))
        if self.backup_path is not None:
            backup_rows = self.exclusions.without_withdrawn(
                self.raw.verbatim().read_files(new_files)
            )
            open_copy_table(self.raw, self.backup_path).append(
                backup_rows, cluster=False
            )

        raw = self.publishable(self.raw.read_files(new_files), days)
        with ScratchTables() as scratch:
            sentences = scratch.store(sentence_table(raw, self.keep_dots))

            def append_sentences() -> None:
                self.warehouse.tables[SENTENCES].append(sentences)
                self.warehouse.mark_published(SENTENCES, provenance_by_day)

            def upsert_entries(name: str) -> None:
                # Treat each occurrence as a single-id entry, so one shuffle both indexes and merges.
                occurrences = _OCCURRENCES[name](
                    raw if name == HASHTAG_INDEX else sentences
                )
                new_entries = self.warehouse.layout.keyed(occurrences).withColumn(
                    "cnt", F.lit(1)
                )
                merged = merge_new_entries(
                    self.warehouse, name, days, new_entries, self.lexicon, scratch
                )
                self.warehouse.publish(name, merged, provenance_by_day)

            index_tasks = [
                partial(upsert_entries, name) for name in INDEX_OF_KIND.values()
            ]
            run_concurrently(self.raw.spark, append_sentences, *index_tasks)


def run_daily(
    spark: SparkSession, settings: Settings, days: Iterable[str]
) -> Warehouse:
    """Run the daily job for the given ``yyyyMMdd`` days and return the published tables."""
    days = validate_days(days)
    job = DailyJob.from_settings(spark, settings)
    job.run(days)
    return job.warehouse


def backfill(job: DailyJob, days: Iterable[str] | None = None) -> DataFrame:
    """Build only the missing or stale partitions, by default for all raw days.

    Returns one row per table and requested day: table_name, yymmdd, action (``kept`` or
    ``built``), n_rows and rtcnt.
    """
    days = validate_days(job.raw.partitions() if days is None else days)
    job.warehouse.sync_catalog()
    missing = job.update(days)
    built = create_literal_df(
        job.raw.spark,
        [(name, day, "built") for name in missing for day in missing[name]],
        f"table_name string, {DAY} string, action string",
    )
    action = F.coalesce("action", F.lit("kept")).alias("action")
    totals = job.warehouse.partition_totals(days).join(
        built, ["table_name", DAY], "left"
    )
    return totals.select("table_name", DAY, action, "n_rows", "rtcnt")


def backlog(job: DailyJob) -> DataFrame:
    """Report the status of each raw partition: yymmdd, row count ``n_raw`` and ``state``.

    The latest day is ``open``. Any other day is ``missing`` if some table never published it,
    ``stale`` if it has changed since it was published, and ``current`` otherwise.
    """
    days = job.raw.partitions()
    stale_days = set().union(*job.missing(days).values())

    def get_state(day: str) -> str:
        if day == days[-1]:
            return "open"
        if not all(job.warehouse.was_published(name, day) for name in TABLE_NAMES):
            return "missing"
        return "stale" if day in stale_days else "current"

    states = [(day, get_state(day)) for day in days]
    row_counts = job.raw.read(days).groupBy(DAY).agg(F.count("*").alias("n_raw"))
    return row_counts.join(
        create_literal_df(job.raw.spark, states, f"{DAY} string, state string"), DAY
    )


def _batch_days(days: Iterable[str]) -> Iterator[list[str]]:
    days = validate_days(days)
    return (
        days[start : start + DAYS_PER_BATCH]
        for start in range(0, len(days), DAYS_PER_BATCH)
    )
