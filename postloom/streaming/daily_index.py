"""Build the three daily indexes directly from the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postloom.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    add_seconds,
    day_of,
    truncate_to_period,
)
from postloom.operators.indexes import term_index
from postloom.operators.ingest import DEFAULT_LANGUAGE, to_raw
from postloom.operators.postings import work_digits_for
from postloom.schemas import DAY, TERM_INDEX
from postloom.sources.journal import BatchLabel, Journal
from postloom.sources.tables import PartitionedTable
from postloom.streaming.runner import StreamRun


def term_index_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the combined word, pattern and hashtag index table, partitioned by day."""
    return PartitionedTable(spark, path, TERM_INDEX, sort_by=("term",))


def daily_index_stream(
    statuses: DataFrame,
    run: StreamRun,
    index: PartitionedTable,
    grace_seconds: int = SECONDS_PER_HOUR,
    language: str = DEFAULT_LANGUAGE,
) -> StreamingQuery:
    """Append a day's index entries once event time is ``grace_seconds`` past the end of the day.

    Rows received after that deadline, or before their event time, are dropped. State holds the
    posts of open days rather than their terms, which avoids skew and rewriting posting lists in
    every batch. Each day's posts are indexed once, when its window closes.
    """
    event_time = F.col("ts")
    received_at = F.col("received_at")
    deadline = add_seconds(
        truncate_to_period(event_time, SECONDS_PER_DAY), SECONDS_PER_DAY + grace_seconds
    )
    finalized_posts_df = (
        to_raw(statuses, language, keep=["received_at"])
        .filter((event_time <= received_at) & (received_at < deadline))
        .withWatermark("ts", f"{grace_seconds} seconds")
        .groupBy(F.window("ts", "1 day"), "id")
        .agg(
            F.sum("rtcnt").alias("rtcnt"),
            *[F.min(col).alias(col) for col in ("hash", "mess")],
        )
        .withColumn(DAY, day_of(F.col("window.start")))
    )

    def append_entries(posts_df: DataFrame, label: BatchLabel) -> None:
        Journal(index).append(term_index(posts_df, work_digits_for(posts_df)), label)

    return run.each_stateful_batch(finalized_posts_df, append_entries)
