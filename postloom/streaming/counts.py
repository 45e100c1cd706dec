"""Tables of streaming counts, upserted after every micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postloom.execution import union_all
from postloom.functions import tokens
from postloom.functions.dates import SECONDS_PER_HOUR, day_of, truncate_to_period
from postloom.operators.ingest import (
    DEFAULT_LANGUAGE,
    has_account_language,
    to_dated_raw,
    to_raw,
)
from postloom.operators.posts import distinct_tags
from postloom.operators.tracking import TrackedTerms
from postloom.schemas import DAY, LONG, STRING, TIMESTAMP, record
from postloom.sources.journal import BatchLabel, Journal
from postloom.sources.tables import KEY_BUCKETS, PartitionedTable, bucket_of
from postloom.streaming.lateness import filter_on_time_rows
from postloom.streaming.runner import StreamRun

HASHTAG_WINDOWS = record(window_start=TIMESTAMP, tag=STRING, cnt=LONG, rtcnt=LONG)
HASHTAG_TOTALS = record(
    tag=STRING,
    uses=LONG,
    rtcnt=LONG,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    last_id=STRING,
)
TRACKED_COUNTS = record(hour_start=TIMESTAMP, term=STRING, n_statuses=LONG, n_kept=LONG)


def hashtag_windows_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of counts by window and tag, partitioned by window start date."""
    return PartitionedTable(spark, path, record(HASHTAG_WINDOWS, yymmdd=STRING))


class HashtagTotals:
    """A merge-on-read table of all-time aggregates by tag, stored in ``n_buckets`` partitions.

    A batch only appends its partial aggregates, so its cost does not grow with the table. Each
    bucket is compacted to one row per tag every ``fold_every`` batches, on a staggered schedule.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n_buckets: int = KEY_BUCKETS,
        fold_every: int = 64,
    ):
        schema = record(HASHTAG_TOTALS, bucket=STRING)
        self.table = PartitionedTable(
            spark, path, schema, ("bucket",), sort_by=("tag",)
        )
        self.n_buckets = n_buckets
        self.fold_every = fold_every

    def add(self, batch_df: DataFrame, label: BatchLabel) -> None:
        """Upsert a batch into the tag totals. Idempotent per batch label."""
        journal = Journal(self.table)
        journal.append(self._fold(batch_df), label)
        if label.number >= self.fold_every:
            due_buckets = range(
                label.number % self.fold_every, self.n_buckets, self.fold_every
            )
            journal.rewrite(self.table.stored(map(str, due_buckets)), self._fold)

    def read(self) -> DataFrame:
        """Return the merged totals, one row per tag."""
        return self._fold(self.table.read()).select(HASHTAG_TOTALS.names)

    def _fold(self, df: DataFrame) -> DataFrame:
        # Existing rows keep their bucket, so the bucket count can safely change between runs.
        has_bucket = "bucket" in df.columns
        totals_df = df.groupBy("tag").agg(
            F.sum("uses").alias("uses"),
            F.sum("rtcnt").alias("rtcnt"),
            F.min("first_ts").alias("first_ts"),
            F.max(F.struct("last_ts", "last_id")).alias("latest"),
            (
                F.min("bucket").alias("bucket")
                if has_bucket
                else bucket_of("tag", self.n_buckets)
            ),
        )
        return totals_df.select("*", "latest.*").drop("latest")


def tracked_counts_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of counts by hour and tracked term, partitioned by day."""
    return PartitionedTable(spark, path, record(TRACKED_COUNTS, yymmdd=STRING))


def hashtag_windows_stream(
    statuses: DataFrame,
    run: StreamRun,
    table: PartitionedTable,
    length: str = "1 hour",
    step: str = "15 minutes",
    lateness_seconds: int = SECONDS_PER_HOUR,
    language: str = DEFAULT_LANGUAGE,
) -> StreamingQuery:
    """Upsert distinct post counts and repost totals per tag and sliding window, open or closed.

    Posts are counted on first delivery, while reposts are summed over all deliveries. State is
    thus two numbers per window and tag plus one key per recent post, never a hot tag's set of ids.
    """
    df = filter_on_time_rows(
        to_raw(statuses, language, keep=["received_at"]), lateness_seconds
    )
    tags_df = df.select(
        "ts", "rtcnt", F.explode(tokens.hashtags(F.col("hash"))).alias("tag")
    )
    posts_df = (
        df.select("ts", "id", F.explode(distinct_tags()).alias("tag"))
        .dropDuplicates()
        .withColumnRenamed("id", "post")
    )
    windowed_df = (
        union_all([tags_df, posts_df])
        .groupBy(F.window("ts", length, step), "tag")
        .agg(F.count("post").alias("cnt"), F.sum("rtcnt").alias("rtcnt"))
        .withColumns(
            {"window_start": F.col("window.start"), DAY: day_of(F.col("window.start"))}
        )
        .drop("window")
    )

    def upsert_batch(updates_df: DataFrame, label: BatchLabel) -> None:
        Journal(table).upsert(updates_df, ["window_start", "tag"], [label])

    return run.each_stateful_batch(windowed_df, upsert_batch, output_mode="update")


def hashtag_totals_stream(
    statuses: DataFrame,
    run: StreamRun,
    table: HashtagTotals,
    language: str = DEFAULT_LANGUAGE,
) -> StreamingQuery:
    """Maintain each tag's usage count, repost total, first and last timestamps and latest post.

    All state is held in the target table.
    """
    tags_df = to_dated_raw(statuses, language).select(
        F.explode(tokens.hashtags(F.col("hash"))).alias("tag"),
        F.lit(1).alias("uses"),
        "rtcnt",
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        F.col("id").alias("last_id"),
    )
    return run.each_batch(tags_df, table.add)


def tracked_terms_stream(
    statuses: DataFrame,
    run: StreamRun,
    table: PartitionedTable,
    terms: TrackedTerms,
    language: str = DEFAULT_LANGUAGE,
) -> StreamingQuery:
    """Count the statuses matching each term per arrival hour, in total and in ``language``."""
    arrivals_df = statuses.select(
        truncate_to_period(F.col("received_at"), SECONDS_PER_HOUR).alias("hour_start"),
        "text",
        F.lit(1).alias("n_statuses"),
        F.when(has_account_language(language), 1).otherwise(0).alias("n_kept"),
    )

    def aggregate_counts(df: DataFrame) -> DataFrame:
        counts_df = df.groupBy("hour_start", "term").agg(
            F.sum("n_statuses").alias("n_statuses"), F.sum("n_kept").alias("n_kept")
        )
        return counts_df.withColumn(DAY, day_of(F.col("hour_start")))

    def accumulate_matches(batch_df: DataFrame, label: BatchLabel) -> None:
        matches_df = terms.explode_matches(batch_df, "text")
        Journal(table).accumulate(matches_df, aggregate_counts, [label])

    return run.each_batch(arrivals_df, accumulate_matches)
