"""Approximate nearest neighbours of unit vectors, using random-hyperplane LSH (Charikar, 2002).

Each hash table buckets vectors by which side of each hyperplane they fall on, and only vectors in
the same bucket are compared. The number of planes grows logarithmically with the vector count to
keep buckets small, and the number of tables is chosen to meet the target recall. Skewed buckets are
split into blocks and every block pair is searched, which bounds task size without losing any pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.operators.joins import join_lookup
from postloom.operators.ordering import top_per_group
from postloom.sources.scratch import materialize

BUCKET_SIZE = 1_024

_BUCKETS_PER_BLOCK = 2


def nearest_neighbours(
    vectors: DataFrame,
    n: int,
    bucket_size: int = BUCKET_SIZE,
    recall: float = 0.95,
    target_similarity: float = 0.7,
) -> DataFrame:
    """Return rank, neighbour and similarity for the ``n`` nearest neighbours of each ``word``.

    ``vectors`` should be materialized and have a unit-length ``vector`` column. Regardless of its
    size, a pair with cosine similarity of ``target_similarity`` or more is compared with
    probability at least ``recall``.
    """
    n_planes = math.ceil(math.log2(1 + vectors.count() / bucket_size)) or 1
    collision_prob = (1 - math.acos(target_similarity) / math.pi) ** n_planes
    n_tables = math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    bucketed = vectors.withColumn("bucket", F.explode(_lsh_buckets(n_tables, n_planes)))

    n_blocks = F.ceil(F.count("*") / (_BUCKETS_PER_BLOCK * bucket_size)).alias(
        "n_blocks"
    )
    skewed_buckets = materialize(
        bucketed.groupBy("bucket").agg(n_blocks).filter(F.col("n_blocks") > 1)
    )
    block_count = F.coalesce("n_blocks", F.lit(1))
    tiles = join_lookup(bucketed, skewed_buckets, "bucket", "left").select(
        *bucketed.columns,
        F.pmod(F.xxhash64("word"), block_count).alias("block"),
        F.explode(F.sequence(F.lit(0), block_count - 1)).alias("other"),
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        points = np.stack(tile["vector"].to_numpy()).astype(np.float64)
        similarity = points @ points.T
        # Fetch one extra result, since each word matches itself.
        n_results = min(n + 1, len(points))
        columns = np.argpartition(similarity, -n_results, axis=1)[
            :, -n_results:
        ].ravel()
        rows = np.repeat(np.arange(len(points)), n_results)
        return pa.table(
            {
                "word": tile["word"].take(rows),
                "neighbour": tile["word"].take(columns),
                "similarity": similarity[rows, columns].clip(-1, 1).round(6),
            }
        )

    block_pair = {
        "block": F.least("block", "other"),
        "other": F.greatest("block", "other"),
    }
    candidates = (
        tiles.withColumns(block_pair)
        .groupBy("bucket", *block_pair)
        .applyInArrow(search_tile, "word string, neighbour string, similarity double")
        .filter(F.col("word") != F.col("neighbour"))
        .groupBy("word", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
    )
    ranked = top_per_group(candidates, ["word"], [F.desc("similarity"), "neighbour"], n)
    return ranked.select("word", "rank", "neighbour", "similarity")


def _lsh_buckets(n_tables: int, n_planes: int) -> Column:
    """Hash ``vector`` to one bucket per table. A fixed seed gives every task the same planes."""

    @F.arrow_udf("array<long>")
    def assign_buckets(vectors: pa.Array) -> pa.Array:
        points = np.stack(vectors.to_numpy(zero_copy_only=False))
        hyperplanes = np.random.default_rng(0).normal(
            size=(n_tables, points.shape[1], n_planes)
        )
        hashes = [
            (points @ planes > 0) @ (1 << np.arange(n_planes)) for planes in hyperplanes
        ]
        return pa.array(list(np.column_stack(hashes) * n_tables + np.arange(n_tables)))

    return assign_buckets("vector")
