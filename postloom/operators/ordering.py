"""Rankings and running aggregates that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.execution import estimated_bytes
from postloom.operators.joins import join_lookup
from postloom.sources.scratch import materialize

_MIN_BYTES_PER_ROW = 4
_BUCKET_PREFIX_LENGTH = 4


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    For ``n`` up to 1,000, Spark applies the limit in every task before the shuffle, so even a
    heavily skewed group shuffles at most ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def rank_by_count(
    df: DataFrame,
    group_cols: Sequence[str],
    count: str,
    label: str,
    rows_per_task: int = 10_000_000,
) -> DataFrame:
    """Add the group's ``total`` count and each row's ``rank``, by descending count and then label.

    Groups with more than ``rows_per_task`` rows are bucketed by count and label prefix. Each
    bucket is ranked independently, then offset by the number of rows in preceding buckets.
    """
    group_window = Window.partitionBy(*group_cols)
    window_exprs = {
        "total": F.sum(count).over(group_window),
        "rank": F.row_number().over(group_window.orderBy(F.desc(count), label)),
    }
    if estimated_bytes(df) <= rows_per_task * _MIN_BYTES_PER_ROW:
        return df.withColumns(window_exprs)

    df = materialize(df)
    group_sizes = df.groupBy(*group_cols).agg(F.count("*").alias("_rows"))
    large_groups = materialize(group_sizes.filter(F.col("_rows") > rows_per_task))
    ranked_small = join_lookup(df, large_groups, group_cols, "left_anti").withColumns(
        window_exprs
    )
    if large_groups.isEmpty():
        return ranked_small

    bucket_cols = [*group_cols, count, "_prefix"]
    large_df = join_lookup(df, large_groups, group_cols, "left_semi").withColumn(
        "_prefix", F.substring(label, 1, _BUCKET_PREFIX_LENGTH)
    )
    offset_window = group_window.orderBy(F.desc(count), "_prefix").rowsBetween(
        Window.unboundedPreceding, -1
    )
    buckets = large_df.groupBy(bucket_cols).agg(F.count("*").alias("_rows"))
    buckets = buckets.select(
        *bucket_cols,
        F.sum(F.col(count) * F.col("_rows")).over(group_window).alias("total"),
        F.coalesce(F.sum("_rows").over(offset_window), F.lit(0)).alias("_before"),
    )
    rank = F.col("_before") + F.row_number().over(
        Window.partitionBy(bucket_cols).orderBy(label)
    )
    ranked_large = large_df.join(buckets, bucket_cols).withColumn(
        "rank", rank.cast("int")
    )
    return ranked_small.unionByName(ranked_large.drop("_prefix", "_before"))


def with_preceding_max(
    df: DataFrame,
    group_cols: Sequence[str],
    position: str,
    value_cols: dict[str, str],
    span: int,
) -> DataFrame:
    """For each ``output: source`` in ``value_cols``, add the maximum over earlier positions.

    Each group is split into buckets of ``span`` positions that are sorted independently.
    Only one summary row per bucket is needed to propagate the running maximum across buckets.
    """
    df = df.withColumn("_stretch", F.floor(F.col(position) / span))
    bucket_cols = [*group_cols, "_stretch"]
    preceding = (Window.unboundedPreceding, -1)
    group_window = (
        Window.partitionBy(*group_cols or [F.lit(0)])
        .orderBy("_stretch")
        .rowsBetween(*preceding)
    )
    bucket_window = (
        Window.partitionBy(*bucket_cols).orderBy(position).rangeBetween(*preceding)
    )

    bucket_max = df.groupBy(*bucket_cols).agg(
        *[F.max(src).alias(out) for out, src in value_cols.items()]
    )
    preceding_max = bucket_max.withColumns(
        {out: F.max(out).over(group_window) for out in value_cols}
    )
    max_exprs = {
        out: F.greatest(out, F.max(src).over(bucket_window))
        for out, src in value_cols.items()
    }
    return df.join(preceding_max, bucket_cols).withColumns(max_exprs).drop("_stretch")
