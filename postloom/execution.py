"""Spark helpers for size estimation, partitioning, caching and concurrent execution."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

T = TypeVar("T")

_BYTES_PER_ROW_GROUP = 128 << 20
_SMALL_SHUFFLE_BYTES = 8 << 20
_SMALL_INPUT_BYTES = 16 << 20
_MIN_BYTES_PER_TASK = 128 << 10
_MERGE_GROUPS = 256
# Up to this many partitions, Spark writes shuffle output without buffering rows in memory.
_STREAMED_PARTITIONS = 200


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file-based for scans, pessimistic after joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's source tables."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(int(str(size)) for size in sizes)


def is_small_input(rows: DataFrame) -> bool:
    """Check whether the input is small enough that a shuffle costs less than small files would."""
    return input_bytes(rows) < _SMALL_INPUT_BYTES


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_shuffle_tasks(spark: SparkSession) -> int:
    """Return the maximum number of partitions used by :func:`repartition_by_keys`."""
    return max(shuffle_partitions(spark), _STREAMED_PARTITIONS)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition an input that has too few files to use all cores.

    Text cleaning is CPU-bound, so the extra parallelism is worth the shuffle. Inputs that already
    saturate the cluster are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(rows)
    num_partitions = _task_count_for_size(cores, size)
    if size >= cores * _BYTES_PER_ROW_GROUP or num_partitions <= max(
        len(rows._jdf.inputFiles()), 1
    ):
        return rows
    return rows.repartition(num_partitions)


def repartition_small_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`spread`, for a few megabytes of rows that are about to be grouped by ``keys``.

    Adaptive query execution (AQE) coalesces small shuffle partitions regardless of downstream
    cost. This explicit repartition is not coalesced and replaces the aggregation's own shuffle.
    """
    size = estimated_bytes(rows)
    num_partitions = _task_count_for_size(
        rows.sparkSession.sparkContext.defaultParallelism, size
    )
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > 1 and size < _SMALL_SHUFFLE_BYTES
        else rows
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition into roughly ``num_partitions`` partitions before grouping by ``keys``.

    This avoids map-side partial aggregation, which makes each task buffer, sort and spill all its
    output when few rows combine. If ``num_partitions`` is at most 1, Spark chooses the count. For
    very large inputs, the count is capped by :func:`max_shuffle_tasks`.
    """
    if num_partitions <= 1:
        return rows.repartition(*keys)
    spark = rows.sparkSession
    max_partitions = max_shuffle_tasks(spark)
    return rows.repartition(
        min(max(num_partitions, spark.sparkContext.defaultParallelism), max_partitions),
        *keys,
    )


def cluster_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Co-locate rows with equal ``keys``, splitting skewed groups across partitions."""
    if (repartitioned := repartition_small_by_keys(rows, keys)) is not rows:
        return repartitioned
    # Only AQE can split skewed partitions. Without it, skipping the shuffle is preferable.
    aqe_enabled = (
        rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return rows.hint("rebalance", *keys) if aqe_enabled else rows


def merge_group() -> Column:
    """Return an intermediate grouping key so that no single task has to merge every sketch."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within the context and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value within the context and restore it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently, wait for all, and raise the first error in job order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from a plan literal, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def _task_count_for_size(cores: int, size: int) -> int:
    return min(cores, size // _MIN_BYTES_PER_TASK + 1)
