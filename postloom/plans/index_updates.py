"""Incremental updates and rollups of the stored indexes, without rereading the stored posts."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.execution import union_all
from postloom.functions.dates import week_of, weekday
from postloom.operators.joins import split_by_keys
from postloom.operators.lexicon import tag_parts_of_speech
from postloom.operators.postings import (
    WHOLE,
    IndexLayout,
    merge_index_entries,
    work_digits_for,
)
from postloom.operators.text import explode_words, sentence_table
from postloom.schemas import DAY, INT, PARTS_OF_SPEECH, POSTINGS, STRING, record
from postloom.settings import validate_days
from postloom.sources.journal import Journal
from postloom.sources.scratch import ScratchTables, materialize
from postloom.sources.tables import PartitionedTable
from postloom.sources.warehouse import WORD_INDEX, Provenance, Warehouse

WEEKLY_INDEX = record(
    record(kind=STRING, week=STRING, term=STRING, n_days=INT), POSTINGS
)


def merge_new_entries(
    warehouse: Warehouse,
    name: str,
    days: Sequence[str],
    new_entries: DataFrame,
    lexicon: DataFrame,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the given days of a stored index with ``new_entries`` merged in.

    ``new_entries`` is read several times and may contain multiple entries per term. Nearly all
    stored entries without a matching key pass through unchanged, avoiding a shuffle.
    """
    index = warehouse.tables[name]
    merge_key = [*index.sort_by, DAY, *warehouse.layout.keys]
    matched, unmatched = split_by_keys(
        index.read(days), new_entries, merge_key, scratch
    )
    if name == WORD_INDEX:
        return unmatched.unionByName(
            _merge_word_entries(matched, new_entries, merge_key, lexicon)
        )
    return unmatched.unionByName(
        merge_index_entries(union_all([matched, new_entries]), merge_key)
    )


def _merge_word_entries(
    stored: DataFrame,
    new_entries: DataFrame,
    merge_key: Sequence[str],
    lexicon: DataFrame,
) -> DataFrame:
    """Merge word entries, retagging parts of speech only for those inserted or updated."""
    old_tags = {f"was_{pos}": F.col(pos).cast("int") for pos in PARTS_OF_SPEECH}
    entries = union_all(
        [stored.withColumns(old_tags), new_entries.withColumn("arrived", F.lit(1))]
    )
    tagged = tag_parts_of_speech(
        merge_index_entries(entries, merge_key, [*old_tags, "arrived"]), lexicon
    )
    tags = {
        pos: F.when(F.col("arrived") == 1, F.col(pos)).otherwise(
            F.col(f"was_{pos}") == 1
        )
        for pos in PARTS_OF_SPEECH
    }
    return tagged.withColumns(tags).select(stored.columns)


def merge_into_word_index(
    warehouse: Warehouse, batch: DataFrame, lexicon: DataFrame, label: str
) -> DataFrame | None:
    """Upsert the words from a batch of raw rows into the word index, rewriting only affected days.

    Returns the ``yymmdd`` and ``word`` of each changed entry with its ``action``, ``inserted``
    or ``updated``. If a batch with this ``label`` was already merged, does nothing and returns
    ``None``. A partition that was not current stays that way, so the daily job still builds it.
    """
    warehouse.layout.require_lists("merging")
    index = warehouse.tables[WORD_INDEX]
    merge_key = ["word", DAY]
    journal = Journal(index)
    days = index.partitions_of(batch)
    if journal.has(label):
        warehouse.register(WORD_INDEX, days)
        return None

    dated_rows = batch.filter(F.col(DAY).isNotNull())
    words = explode_words(sentence_table(dated_rows))
    entries = warehouse.layout.entries(words, merge_key, work_digits_for(dated_rows))
    existing_keys = (
        index.read(days).select(*merge_key, F.lit("updated").alias("action")).distinct()
    )

    # Existing partitions keep the raw files in their provenance; new ones list none. The recipe
    # is cleared so that the batch is not merged twice if it also lands in the raw table.
    stored_days = index.stored(days)
    old_provenance = {
        day: warehouse.origin(WORD_INDEX, day) if day in stored_days else Provenance()
        for day in days
    }
    with ScratchTables() as scratch:
        new_entries = scratch.store(entries)
        changes = materialize(
            new_entries.select(merge_key)
            .distinct()
            .join(existing_keys, merge_key, "left")
        )
        warehouse.mark_stale(WORD_INDEX, days)
        merged = merge_new_entries(
            warehouse, WORD_INDEX, days, new_entries, lexicon, scratch
        )
        journal.rewrite(days, lambda _: merged, [label], cluster=False)
    new_provenance = {
        day: Provenance(previous.files)
        for day, previous in old_provenance.items()
        if previous
    }
    warehouse.mark_published(WORD_INDEX, new_provenance)
    return changes.select(DAY, "word", "action").fillna("inserted", ["action"])


def weekly_table(
    spark: SparkSession, path: str, layout: IndexLayout = WHOLE
) -> PartitionedTable:
    """Open the weekly table for all three index kinds, partitioned by ``week`` (its Monday)."""
    return PartitionedTable(
        spark, path, layout.schema(WEEKLY_INDEX), ("week",), sort_by=("term",)
    )


def weekly_entries(daily_entries: DataFrame, layout: IndexLayout = WHOLE) -> DataFrame:
    """Aggregate daily entries by kind, term and week, deduplicating ids across days."""
    layout.require_lists("a weekly index")
    day_bit = F.call_function("shiftleft", F.lit(1), weekday(F.col(DAY)))
    entries = daily_entries.withColumns({"week": week_of(F.col(DAY)), "days": day_bit})
    merged = merge_index_entries(
        entries, ["term", "kind", "week", *layout.keys], flags=["days"]
    )
    with_day_counts = merged.withColumn("n_days", F.bit_count("days"))
    return with_day_counts.select(layout.schema(WEEKLY_INDEX).names)


def roll_up_weeks(
    warehouse: Warehouse, weekly: PartitionedTable, days: Iterable[str] | None = None
) -> None:
    """Rebuild the weeks containing the given days (default: all) from the stored daily indexes."""
    if days is None:
        weekly.replace(
            weekly_entries(warehouse.term_index(), warehouse.layout), cluster=False
        )
        return
    weeks = [_days_of_week(day) for day in validate_days(days)]
    daily_entries = warehouse.term_index([day for week in weeks for day in week])
    week_starts = sorted({week[0] for week in weeks})
    weekly.replace(
        weekly_entries(daily_entries, warehouse.layout), week_starts, cluster=False
    )


def _days_of_week(day: str) -> list[str]:
    parsed = date.fromisoformat(day)
    return [
        f"{parsed + timedelta(offset - parsed.weekday()):%Y%m%d}" for offset in range(7)
    ]
