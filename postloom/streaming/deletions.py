"""Match delete notices to their statuses with a stream-stream join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postloom.functions.dates import SECONDS_PER_DAY
from postloom.schemas import LONG, STRING, record
from postloom.sources.feed import decode_lines
from postloom.streaming.runner import StreamRun

DELETIONS = record(
    status_line=LONG, notice_line=LONG, status_id=LONG, name=STRING, lived_micros=LONG
)


def deleted_posts_stream(
    lines_df: DataFrame,
    run: StreamRun,
    path: str,
    early_seconds: int = 60,
    late_seconds: int = SECONDS_PER_DAY,
    n_salts: int = 8,
) -> StreamingQuery:
    """Append each matching status and delete notice pair, with the time between their arrivals.

    A notice may arrive from ``early_seconds`` before the status to ``late_seconds`` after it.
    Rows are evicted from state once that interval has passed. To limit skew from frequently
    redelivered statuses, the join key is salted with ``n_salts`` values, and the much rarer
    notices are replicated to every salt.
    """
    # Set the watermark before decoding so that every line advances it, not only delete notices.
    messages_df = decode_lines(lines_df.withWatermark("received_at", "1 second"))
    statuses_df = messages_df.filter(F.col("text").isNotNull()).select(
        "status_id",
        F.pmod(F.xxhash64("line_id"), F.lit(n_salts)).cast("int").alias("salt"),
        F.col("line_id").alias("status_line"),
        F.col("received_at").alias("status_at"),
        F.col("user.screen_name").alias("name"),
    )
    notices_df = messages_df.filter(F.col("deleted_id").isNotNull()).select(
        F.col("deleted_id").alias("status_id"),
        F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))).alias("salt"),
        F.col("line_id").alias("notice_line"),
        F.col("received_at").alias("notice_at"),
    )
    status_at = F.col("status_at")
    notice_at = F.col("notice_at")
    joined_df = (
        statuses_df.join(notices_df, ["status_id", "salt"])
        .filter(notice_at >= status_at - _seconds(early_seconds))
        .filter(notice_at <= status_at + _seconds(late_seconds))
        .withColumn("lived_micros", F.unix_micros(notice_at) - F.unix_micros(status_at))
    )
    return run.to_files(joined_df.select(DELETIONS.names), path)


def _seconds(seconds: int) -> Column:
    return F.make_interval(secs=F.lit(seconds))
