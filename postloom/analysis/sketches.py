"""Approximate aggregations using fixed-size, mergeable sketches. Only the sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.execution import merge_group
from postloom.functions.arrays import items_after
from postloom.functions.dates import MICROS_PER_SECOND, day_number, floor_div
from postloom.operators.posts import top_tags
from postloom.operators.terms import term_occurrences
from postloom.operators.text import explode_hashtags, split_words
from postloom.schemas import BINARY, DAY, STRING, record
from postloom.sources.tables import PartitionedTable

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
_HLL_PRECISION_BITS = 14


def term_sketch_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table that stores :func:`build_term_sketches` output, partitioned by day."""
    return PartitionedTable(
        spark, path, record(kind=STRING, yymmdd=STRING, sketch=BINARY)
    )


def build_term_sketches(raw: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the terms per kind and day, each at most 17 kB."""
    sketch = F.hll_sketch_agg("term", _HLL_PRECISION_BITS).alias("sketch")
    return term_occurrences(raw).groupBy("kind", DAY).agg(sketch)


def estimate_distinct_terms(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct terms per day and per trailing window, using only the sketches."""
    is_window_end = F.col("age") == 0
    windows = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    ).groupBy("kind", day_number(F.col(DAY)) + F.col("age"))
    estimates = windows.agg(
        F.max(F.when(is_window_end, F.col(DAY))).alias(DAY),
        F.max(F.when(is_window_end, F.hll_sketch_estimate("sketch"))).alias("n_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_week"),
    )
    return estimates.dropna(subset=[DAY]).select("kind", DAY, "n_day", "n_week")


def frequent_patterns(
    raw: DataFrame, guaranteed_share: float = 0.001, min_share: float = 0.0005
) -> DataFrame:
    """Return heavy-hitter patterns with their estimated count (``uses``) and the exact ``total``.

    Every pattern with at least ``guaranteed_share`` of all occurrences is returned, and none below
    ``min_share``.
    """
    threshold = (guaranteed_share + min_share) / 2
    margin = (guaranteed_share - min_share) / 2
    # A frequent-items sketch that tracks k items has an error below 3/k of the total.
    max_items_tracked = F.lit(math.ceil(4 / margin))
    groups = term_occurrences(raw, ["pattern"]).groupBy(merge_group())
    partial_sketches = groups.agg(
        F.call_function("approx_top_k_accumulate", "term", max_items_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("total"),
    )
    # Group by a constant: in a global aggregate, an empty task would emit a sketch of unknown type.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(math.ceil(1 / min_share))
    )
    patterns = merged.select(F.inline(top_k).alias("term", "uses"), "total")
    return split_words(
        patterns.filter(F.col("uses") >= F.col("total") * threshold), "term"
    )


def arrival_delays(
    raw: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Return daily percentile and maximum delays from ``ts`` to ``received_at``, in seconds."""
    delay = floor_div(
        F.unix_micros("received_at") - F.unix_micros("ts"), MICROS_PER_SECOND
    )
    quantiles = [pct / 100 for pct in percentiles]
    delays = raw.select(DAY, delay.alias("delay"))
    daily_stats = delays.groupBy(DAY).agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx("delay", quantiles, accuracy=10_000).alias("percentiles"),
        F.max("delay").alias("max_delay"),
    )
    pct_cols = [
        F.col("percentiles")[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)
    ]
    return daily_stats.select(DAY, "n_rows", *pct_cols, "max_delay")


def audience_overlap(raw: DataFrame, n_tags: int = 50) -> DataFrame:
    """Estimate author union and intersection sizes for each pair of the top ``n_tags`` tags."""
    audiences = (
        explode_hashtags(raw)
        .filter(F.col("word").isin(list(top_tags(raw, n_tags))))
        .groupBy(F.col("word").alias("tag"), merge_group())
        # Theta sketches ignore empty strings, so add a prefix to count empty names too.
        .agg(
            F.theta_sketch_agg(F.concat(F.lit("@"), "name"), _HLL_PRECISION_BITS).alias(
                "authors"
            )
        )
        .groupBy("tag")
        .agg(F.theta_union_agg("authors", _HLL_PRECISION_BITS).alias("authors"))
    )
    pairs = (
        audiences.agg(
            F.sort_array(F.collect_list(F.struct("tag", "authors"))).alias("tags")
        )
        .select("tags", F.posexplode("tags").alias("position", "a"))
        .select("a", F.explode(items_after("tags", F.col("position"))).alias("b"))
    )
    n_union = F.theta_sketch_estimate(
        F.theta_union("a.authors", "b.authors", _HLL_PRECISION_BITS)
    )
    n_intersection = F.theta_sketch_estimate(
        F.theta_intersection("a.authors", "b.authors")
    )
    return pairs.select(
        F.col("a.tag").alias("tag_a"),
        F.col("b.tag").alias("tag_b"),
        n_union.alias("n_either"),
        F.least(n_intersection, n_union).alias("n_both"),
    )
