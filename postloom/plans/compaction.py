"""Compact the small files that ingestion leaves in raw day partitions."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.schemas import DAY
from postloom.settings import validate_days
from postloom.sources.journal import Journal
from postloom.sources.tables import PartitionedTable
from postloom.sources.tsv import LineTable

FILES_PER_TASK = 20


def compact_days(
    table: PartitionedTable, days: Iterable[str] | None = None
) -> list[str]:
    """Compact the given days (default: all) of a Parquet table. Returns the days rewritten.

    Each day is repartitioned into even splits that fill their files sequentially, leaving at most
    one partially filled file per split. The rewrite is journaled: an interrupted run loses no
    rows, and the next run completes it.
    """
    if isinstance(table, LineTable) or not table.rows_per_file:
        raise ValueError(
            "only a Parquet table with a limit of rows per file can be compacted"
        )
    journal = Journal(table)
    journal.recover()
    stored_days = (
        table.partitions() if days is None else table.stored(validate_days(days))
    )
    splits_by_day = _plan_compaction(table, stored_days) if stored_days else {}

    def repartition_evenly(df: DataFrame) -> DataFrame:
        n_splits = F.create_map(
            *[F.lit(value) for entry in splits_by_day.items() for value in entry]
        )
        # Salt by file position rather than content, so duplicate rows cannot cause skew.
        salt = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        return df.repartition(DAY, F.pmod(salt, n_splits[F.col(DAY)]))

    journal.rewrite(sorted(splits_by_day), repartition_evenly, cluster=False)
    return sorted(splits_by_day)


def storage_report(table: PartitionedTable) -> DataFrame:
    """Return per-day statistics: n_rows, n_posts, rtcnt, n_files and max_file_rows."""
    df = table.read()
    post_stats = df.groupBy(DAY).agg(
        F.count_distinct("id").alias("n_posts"), F.sum("rtcnt").alias("rtcnt")
    )
    report = _file_counts(df).join(post_stats, DAY)
    return report.select(DAY, "n_rows", "n_posts", "rtcnt", "n_files", "max_file_rows")


def _plan_compaction(table: PartitionedTable, days: list[str]) -> dict[str, int]:
    splits_by_day = {}
    for stats in _file_counts(table.read(days)).collect():
        min_files = math.ceil(stats.n_rows / table.rows_per_file)
        n_splits = math.ceil(min_files / FILES_PER_TASK)
        if (
            stats.n_files >= min_files + n_splits
            or stats.max_file_rows > table.rows_per_file
        ):
            splits_by_day[stats[DAY]] = n_splits
    return splits_by_day


def _file_counts(df: DataFrame) -> DataFrame:
    rows_per_file = (
        df.select(DAY, F.input_file_name().alias("file")).groupBy(DAY, "file").count()
    )
    return rows_per_file.groupBy(DAY).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_files"),
        F.max("count").alias("max_file_rows"),
    )
