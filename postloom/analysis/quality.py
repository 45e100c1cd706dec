"""Data quality reports on feed gaps, duplicate deliveries and text cleaning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.execution import union_all
from postloom.functions.cleaners import cleaning_steps
from postloom.functions.dates import MICROS_PER_SECOND, floor_div
from postloom.functions.values import is_blank
from postloom.operators.ordering import with_preceding_max
from postloom.operators.posts import distinct_posts_with_counts, distinct_posts
from postloom.schemas import DAY, POST_KEY
from postloom.sources.scratch import materialize

RECONNECT_PAUSE_SECONDS = 10
_SLOTS_PER_TASK = 100_000

# Output column name for each cleaning step, in step order.
_CLEANING_STEP_COLUMNS = [
    "no_markers",
    "no_markup",
    "no_links",
    "no_mentions",
    "no_hashtags",
    "no_tabs",
    "single_dots",
    "alphanumeric",
    "single_spaces",
]


def feed_gaps(
    lines: DataFrame, min_gap_seconds: int = RECONNECT_PAUSE_SECONDS
) -> DataFrame:
    """Find gaps in the feed across all connections: gap_start, gap_end, seconds, reconnected.

    ``reconnected`` is true if no connection has lines on both sides of the gap. Arrivals are
    grouped into buckets of ``min_gap_seconds``. No gap fits inside a bucket, so only each bucket's
    first and last arrival need sorting, regardless of how many lines it contains.
    """
    min_gap_micros = min_gap_seconds * MICROS_PER_SECOND
    received_micros = F.unix_micros("received_at")
    arrivals = lines.select("conn_id", received_micros.alias("at"))
    buckets = arrivals.groupBy(
        floor_div(F.col("at"), min_gap_micros).alias("slot")
    ).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    connections = arrivals.groupBy("conn_id").agg(
        floor_div(F.min("at"), min_gap_micros).alias("slot"),
        F.max("at").alias("closes"),
    )
    timeline = (
        union_all([buckets, connections])
        .groupBy("slot")
        .agg(*[F.max(name).alias(name) for name in ("first", "last", "closes")])
    )
    max_cols = {"previous": "last", "open_until": "closes"}
    ordered = with_preceding_max(
        materialize(timeline), [], "slot", max_cols, _SLOTS_PER_TASK
    )
    gap_micros = F.col("first") - F.col("previous")
    return ordered.filter(gap_micros >= min_gap_micros).select(
        F.timestamp_micros("previous").alias("gap_start"),
        F.timestamp_micros("first").alias("gap_end"),
        (gap_micros / MICROS_PER_SECOND).alias("seconds"),
        (F.col("open_until") < F.col("first")).alias("reconnected"),
    )


def redelivery_report(raw: DataFrame) -> DataFrame:
    """Report duplicate deliveries per day and how much they inflate the repost count."""
    copies = F.col("copies")
    first_day = F.min(DAY).over(Window.partitionBy("id"))
    posts = distinct_posts_with_counts(raw, "rtcnt").withColumn("first_day", first_day)
    return posts.groupBy(DAY).agg(
        F.sum(copies).alias("n_rows"),
        F.count("*").alias("n_posts"),
        F.count_if(copies > 1).alias("n_repeated"),
        F.max(copies).alias("max_copies"),
        F.sum(F.coalesce("rtcnt", F.lit(0)) * (copies - 1)).alias("surplus_rtcnt"),
        F.count_if(F.col("first_day") < F.col(DAY)).alias("n_seen_before"),
    )


def apply_cleaners_separately(raw: DataFrame) -> DataFrame:
    """Apply the nine cleaners independently to each post's text, with one column per cleaner."""
    steps = zip(_CLEANING_STEP_COLUMNS, cleaning_steps(), strict=True)
    cleaned_cols = [step(F.col("mess")).alias(name) for name, step in steps]
    return distinct_posts(raw, "mess").select(*POST_KEY, *cleaned_cols)


def cleaning_losses(raw: DataFrame) -> DataFrame:
    """Count rows changed, characters removed and rows left blank per day and cleaning ``step``."""
    texts = raw.filter(F.col("mess").isNotNull())
    before, step_metrics = F.col("mess"), []
    for step_number, step in enumerate(cleaning_steps(), start=1):
        texts = texts.withColumn(f"after_{step_number}", step(before))
        after = F.col(f"after_{step_number}")
        step_metrics.append(
            F.struct(
                F.lit(step_number).alias("step"),
                F.count_if(after != before).alias("n_changed"),
                F.sum(F.length(before) - F.length(after)).alias("chars_removed"),
                F.count_if(is_blank(after) & ~is_blank(before)).alias("n_emptied"),
            )
        )
        before = after
    per_day = texts.groupBy(DAY).agg(F.array(*step_metrics).alias("steps"))
    return per_day.select(DAY, F.inline("steps"))
