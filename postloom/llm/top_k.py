"""Exact top-k search by integer inner product, with no random access (Fagin, Lotem, Naor, 2001).

Each shard keeps one list per dimension, sorted by descending component magnitude, and scans all
lists together. A candidate's unread components are bounded by the next entry of each list, which
gives lower and upper bounds on its score. A query stops early once no other candidate can enter its
top k, and exact scores are computed only for those k. Sorting by magnitude rather than value lets
queries of any sign share one scan.

The query set grows with the data, so it is not broadcast: each query block is paired with each
candidate shard.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.llm.batches import run_indices, concat_ranges
from postloom.operators.ordering import top_per_group
from postloom.sources.scratch import materialize

_QUERIES_PER_SCAN = 64
_MIN_SHARD_ROWS = 1_000


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any is null or not finite."""
    doubles = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    all_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(scale * x)))


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = 16_384
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` candidates.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``. Self-matches are
    excluded, and ties go to the smaller id. Each task holds about ``block_rows`` rows per side.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    smallest vector. Shorter vectors are zero-padded. If either input is empty, so is the result.
    The job fails if a top score overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(_deduplicate_valid_vectors(queries))
    candidates = materialize(_deduplicate_valid_vectors(candidates))
    n_candidates = candidates.count()
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(ceil(queries.count() / block_rows), 1)
    min_shards = min(n_cores, n_candidates // _MIN_SHARD_ROWS)
    n_shards = max(ceil(n_candidates / block_rows), min_shards, 1)

    def assign_tiles(
        df: DataFrame, key: str, n_buckets: int, replica_key: str, n_replicas: int
    ) -> DataFrame:
        return df.select(
            "*",
            F.pmod(F.hash("vec_id"), F.lit(n_buckets)).alias(key),
            F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_key),
            F.lit(key == "block").alias("asks"),
        )

    tiles = assign_tiles(queries, "block", n_blocks, "shard", n_shards).unionByName(
        assign_tiles(candidates, "shard", n_shards, "block", n_blocks)
    )
    tile_results = tiles.groupBy("block", "shard").applyInArrow(
        lambda tile: _search_tile(tile, k), "query_id long, vec_id long, score long"
    )
    ranked = top_per_group(tile_results, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """A per-column index of a matrix's rows, sorted by descending absolute value."""

    def __init__(self, vectors: np.ndarray):
        self.rows = np.argsort(-np.abs(vectors), axis=0)
        self.values = np.take_along_axis(vectors, self.rows, axis=0)
        self.entries_read = 0

    def best(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top ``k`` row indices, unordered. Ties go to the lower index."""
        n_rows, n_lists = self.values.shape
        top_rows = np.empty((len(queries), k), np.int64)
        pending = np.arange(len(queries))
        candidates = np.arange(n_rows)
        seen_values = np.zeros_like(self.values)
        unread_mask = np.ones_like(self.values)
        depth = 0
        while len(pending):
            # Each step reads half of the remaining entries of every list.
            step = slice(depth, depth := depth + (n_rows - depth + 1) // 2)
            seen_values[self.rows[step], np.arange(n_lists)] = self.values[step]
            unread_mask[self.rows[step], np.arange(n_lists)] = 0
            self.entries_read += len(pending) * self.rows[step].size

            max_unread = np.abs(self.values[depth]) if depth < n_rows else 0
            partial_scores = queries[pending] @ seen_values[candidates].T
            max_error = (np.abs(queries[pending]) * max_unread) @ unread_mask[
                candidates
            ].T
            mask = _top_k_candidate_mask(
                partial_scores - max_error, partial_scores + max_error, k
            )
            done = mask.sum(axis=1) == k
            top_rows[pending[done]] = candidates[np.nonzero(mask[done])[1]].reshape(
                -1, k
            )
            pending = pending[~done]
            candidates = candidates[mask[~done].any(axis=0)]
        return top_rows


def _top_k_candidate_mask(lower: np.ndarray, upper: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the rows that could still be in the top k, given their score bounds."""
    threshold = np.partition(lower, -k, axis=1)[:, [-k]]
    tie_slots = k - (lower > threshold).sum(axis=1, keepdims=True)
    is_tied = lower == threshold
    preceding_ties = np.cumsum(is_tied, axis=1, dtype=np.int32) - is_tied
    return (upper > threshold) | ((upper == threshold) & (preceding_ties < tie_slots))


def _deduplicate_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    valid = df.filter(F.forall("vector", lambda component: component.isNotNull()))
    return valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    is_query = tile["asks"].to_numpy()
    vectors = _to_matrix(tile["vector"].combine_chunks())
    queries = vectors[is_query]
    candidates = vectors[~is_query]
    # Fetch one extra result, since one may be a self-match.
    n_results = min(k + 1, len(candidates))
    top_rows = np.empty((len(queries), n_results), np.int64)
    scores = np.empty(top_rows.shape, vectors.dtype)
    index = SortedLists(candidates)
    for start in range(0, len(queries) if n_results else 0, _QUERIES_PER_SCAN):
        batch = slice(start, start + _QUERIES_PER_SCAN)
        top_rows[batch] = index.best(queries[batch], n_results)
        scores[batch] = (candidates[top_rows[batch]] * queries[batch, None]).sum(axis=2)

    query_ids, vec_ids = np.broadcast_arrays(
        ids[is_query, None], ids[~is_query][top_rows]
    )
    not_self = query_ids != vec_ids
    columns = [
        query_ids[not_self],
        vec_ids[not_self],
        scores[not_self].astype(np.int64),
    ]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors as zero-padded rows, in the fastest dtype that keeps inner products exact."""
    lengths = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[run_indices(lengths), concat_ranges(np.zeros_like(lengths), lengths)] = (
        components
    )
    bound = max(int(matrix.max()), -int(matrix.min())) ** 2 * matrix.shape[1]
    return matrix.astype(
        float if bound < 1 << 53 else np.int64 if bound < 1 << 63 else object
    )
