"""Joins for skewed data, in which a few hot keys, such as common words, are very frequent."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.execution import (
    cached,
    repartition_by_keys,
    estimated_bytes,
    merge_group,
    max_shuffle_tasks,
    shuffle_partitions,
)
from postloom.sources.scratch import ScratchTables

# A key is hot if it exceeds half an average partition. Hot keys are salted into much smaller splits.
_HOT_KEYS_PER_TASK = 2
_SPLITS_PER_TASK = 64
_MIN_HOT_KEY_ROWS = 16
_MAX_SKETCH_SIZE = 1_000_000

# The key bitmap is a table of 64-bit buckets: 16 bits per key, capped at 16 MB in total.
_KEYS_PER_BUCKET = 4
_MAX_BUCKETS = 1 << 21

_WANTED_KEYS_PER_TASK = 100_000


def can_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    rows_per_key: str | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Join ``df`` to ``lookup`` without sending all rows of a hot key to one task.

    A small lookup is broadcast. Otherwise, each key that would fill half a partition is salted in
    proportion to its row count, and only its lookup rows are replicated. Detecting hot keys takes
    one extra pass over ``df``, unless ``rows_per_key`` names a lookup column with the row counts.
    The size of a computed lookup is known only once it is stored, so ``materialize`` it first.
    With ``broadcast=False``, the lookup is never collected to the driver.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the replicated lookup rows")
    keys = [on] if isinstance(on, str) else list(on)
    if not broadcast:
        lookup = lookup.hint("merge")
    elif can_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)

    digest = F.xxhash64(*[F.col(key).cast(df.schema[key].dataType) for key in keys])
    if rows_per_key:
        counts = lookup.select(digest.alias("item"), F.col(rows_per_key).alias("count"))
        salts = _compute_salts(counts, counts.agg(F.sum("count")).first()[0])
    else:
        salts = _estimate_salts(df, digest)
    if not salts:
        return df.join(lookup, keys, how)

    n_salts = _n_salts(digest, salts)
    joined = _add_salt(df, n_salts).join(
        _replicate_per_salt(lookup, n_salts), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the materialized ``keys_df``, using all its columns as join keys.

    The partition count scales with the number of keys. Each task holds only its partition of the
    keys and streams ``df``, so unmatched rows are never sorted or buffered.
    """
    keys = keys_df.columns
    if not can_broadcast(keys_df):
        n_tasks = keys_df.count() // _WANTED_KEYS_PER_TASK
        # A hash table cannot spill, so use a hash join only when partitions are known to be small.
        strategy = (
            "shuffle_hash" if n_tasks <= max_shuffle_tasks(df.sparkSession) else "merge"
        )
        keys_df = repartition_by_keys(keys_df, keys, n_tasks).hint(strategy)
    return join_lookup(df, keys_df, keys, "left_semi")


@contextmanager
def standing_join(
    df: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``df`` to successive lookups within the context.

    ``df`` is salted as in :func:`join_lookup`, repartitioned once and cached. Each lookup is
    shuffled to match, so driver load is independent of the size and number of lookups.
    """
    digest = F.xxhash64(F.col(key).cast(df.schema[key].dataType))
    n_salts = _n_salts(digest, _estimate_salts(df, digest))
    keys = [key, "_salt"]
    with cached(_add_salt(df, n_salts).repartition(*keys)) as salted:

        def join(lookup: DataFrame) -> DataFrame:
            return salted.join(
                _replicate_per_salt(lookup, n_salts).hint("shuffle_hash"), keys
            ).drop("_salt")

        yield join


def split_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], scratch: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may occur in ``other`` and definite non-matches.

    Rows are checked against a bounded bitmap (a single-hash Bloom filter) without being shuffled.
    There are no false negatives. The false positive rate is about 1/16, or more if it saturates.
    """
    digest = F.xxhash64(*[F.col(key).cast(df.schema[key].dataType) for key in keys])
    n_keys = other.agg(F.approx_count_distinct(digest)).first()[0]
    bucket = F.pmod(
        F.shiftright(digest, 6),
        F.lit(min(n_keys // _KEYS_PER_BUCKET + 1, _MAX_BUCKETS)),
    )
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), digest.bitwiseAND(63).cast("int")
    )
    bitmap = scratch.store(
        other.groupBy(bucket.alias("_cell")).agg(F.bit_or(bit).alias("_bits"))
    )
    joined = df.withColumn("_cell", bucket).join(F.broadcast(bitmap), "_cell", "left")
    is_set = F.ifnull("_bits", F.lit(0)).bitwiseAND(bit) != 0
    return joined.filter(is_set).select(df.columns), joined.filter(~is_set).select(
        df.columns
    )


def _n_salts(digest: Column, salts: dict[int, list[int]]) -> Column:
    return F.coalesce(
        *[F.when(digest.isin(digests), n) for n, digests in salts.items()], F.lit(1)
    )


def _add_salt(df: DataFrame, n_salts: Column) -> DataFrame:
    # Adding the partition id spreads duplicate rows across salts. Neither it nor the row hash
    # depends on row order, so a retried task assigns the same salts.
    hashable_cols = [
        name for name, dtype in df.dtypes if "map<" not in dtype and name.isidentifier()
    ]
    row_hash = F.hash(*hashable_cols).cast("long") + F.spark_partition_id()
    return df.withColumn("_salt", F.pmod(row_hash, n_salts).cast("int"))


def _replicate_per_salt(lookup: DataFrame, n_salts: Column) -> DataFrame:
    return lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))


def _estimate_salts(df: DataFrame, digest: Column) -> dict[int, list[int]]:
    n_tasks = shuffle_partitions(df.sparkSession)
    sketch_size = min(max(16 * _HOT_KEYS_PER_TASK * n_tasks, 10_000), _MAX_SKETCH_SIZE)
    k = min(4 * _HOT_KEYS_PER_TASK * n_tasks, sketch_size)
    top_keys = F.call_function("approx_top_k", digest, F.lit(k), F.lit(sketch_size))
    sketches = df.groupBy(merge_group()).agg(
        top_keys.alias("keys"), F.count("*").alias("rows")
    )
    with cached(sketches):
        # Aggregate only keys whose share of their group exceeds a quarter of the hot-key threshold.
        frequent_keys = F.filter("keys", lambda key: key["count"] * k > F.col("rows"))
        counts = sketches.select(F.inline(frequent_keys))
        counts = counts.groupBy("item").agg(F.sum("count").alias("count"))
        return _compute_salts(counts, sketches.agg(F.sum("rows")).first()[0])


def _compute_salts(counts: DataFrame, total: int | None) -> dict[int, list[int]]:
    """Return the hot-key hashes, at most two per shuffle partition, grouped by salt count."""
    if not total:
        return {}
    rows_per_task = total / shuffle_partitions(counts.sparkSession)
    hot_keys = counts.filter(
        F.col("count") > max(rows_per_task / _HOT_KEYS_PER_TASK, _MIN_HOT_KEY_ROWS)
    )
    salts = defaultdict(list)
    for digest, n_rows in hot_keys.collect():
        n_splits = min(n_rows, int(n_rows * _SPLITS_PER_TASK / rows_per_task))
        salts[1 << n_splits.bit_length()].append(digest)
    return salts
