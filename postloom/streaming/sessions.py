"""Sessionize posts by author."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postloom.execution import session_setting
from postloom.functions.dates import SECONDS_PER_HOUR
from postloom.operators.ingest import DEFAULT_LANGUAGE, to_raw
from postloom.schemas import LONG, STRING, TIMESTAMP, record
from postloom.sources.locations import locate
from postloom.streaming.lateness import filter_on_time_rows
from postloom.streaming.runner import StreamRun

SESSIONS = record(
    name=STRING, first_ts=TIMESTAMP, last_ts=TIMESTAMP, n_rows=LONG, rtcnt=LONG
)

_MERGE_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def author_sessions_stream(
    statuses: DataFrame,
    run: StreamRun,
    path: str,
    gap_seconds: int = 1_800,
    lateness_seconds: int = SECONDS_PER_HOUR,
    language: str = DEFAULT_LANGUAGE,
) -> StreamingQuery:
    """Append each session to the table at ``path`` once no on-time row can change it.

    A session ends after more than ``gap_seconds`` of inactivity. Sessions are merged within each
    partition first, so a high-volume bot account contributes only a few rows to the shuffle.
    """
    posts_df = to_raw(statuses, language, keep=["received_at"]).filter(
        F.col("name").isNotNull()
    )
    sessions_df = (
        filter_on_time_rows(posts_df, lateness_seconds)
        .groupBy("name", F.session_window("ts", f"{gap_seconds} seconds"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_rows"),
            F.sum("rtcnt").alias("rtcnt"),
        )
    )
    with session_setting(statuses.sparkSession, _MERGE_BEFORE_SHUFFLE, "true"):
        return run.to_files(sessions_df.select(SESSIONS.names), path)


def read_sessions(spark: SparkSession, run: StreamRun, path: str) -> DataFrame:
    """Read a stopped stream's closed sessions, plus those still open in its state store."""
    closed_df = spark.read.schema(SESSIONS).parquet(path)
    if not any(locate(spark, f"{run.checkpoint_path}/commits").names()):
        return closed_df
    state_df = spark.read.format("statestore").load(run.checkpoint_path)
    # The state store names each aggregation buffer field after its aggregate function.
    open_df = state_df.select(
        "key.name", "value.min", "value.max", "value.count", "value.sum"
    )
    return closed_df.union(open_df)
