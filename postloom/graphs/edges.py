"""Operations on edge DataFrames with ``source`` and ``target`` columns."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.execution import session_setting
from postloom.operators.joins import join_lookup

_MAX_EDGES_PER_TASK = 1_000_000
_MIN_EDGES_PER_TASK = 50_000


def shuffle_partitions_for_edges(edges: DataFrame) -> AbstractContextManager[None]:
    """Temporarily tune the shuffle partition count to the size of a materialized edge table.

    Adaptive query execution cannot resize tasks that read cached edge partitions directly.
    """
    spark = edges.sparkSession
    num_edges = edges.count()
    min_partitions = min(
        spark.sparkContext.defaultParallelism, num_edges // _MIN_EDGES_PER_TASK + 2
    )
    num_partitions = max(min_partitions, math.ceil(num_edges / _MAX_EDGES_PER_TASK))
    return session_setting(spark, "spark.sql.shuffle.partitions", str(num_partitions))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, preserving all other columns."""
    other_columns = [name for name in edges.columns if name not in ("source", "target")]
    endpoints = F.stack(F.lit(2), "source", "target", "target", "source")
    return edges.select(endpoints.alias("source", "target"), *other_columns)


def relabel_endpoints(
    edges: DataFrame, label_mapping: DataFrame, broadcast: bool = True
) -> DataFrame:
    """Relabel both endpoints using a ``node`` to ``name`` mapping. Tolerates skew from hubs."""
    for endpoint in ("source", "target"):
        labels = label_mapping.select(F.col("node").alias(endpoint), "name")
        labelled = join_lookup(edges, labels, endpoint, broadcast=broadcast)
        edges = labelled.withColumn(endpoint, F.col("name")).drop("name")
    return edges
