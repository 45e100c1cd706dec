"""Build inverted indexes on arbitrary keys.

Each entry has a posting list ``id``, its length ``cnt`` and the total weight ``rtcnt``. Ids in
the list are deduplicated, but the weight is summed over every occurrence: a post with 3 reposts
that uses a word three times adds 1 to ``cnt`` and 9 to ``rtcnt``.

Keys are skewed: a common word can appear in half of a day's posts. Ids are digests, so their hex
prefix splits any list into even chunks that separate tasks collect and sort. ``work_digits`` is
the prefix length. It affects only the query plan; the shape of the output depends solely on the
caller's :class:`IndexLayout`. For large inputs only the long lists are chunked, which costs two
extra passes over the occurrences but avoids a second shuffle for all other lists.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from postloom.execution import (
    repartition_by_keys,
    estimated_bytes,
    input_bytes,
    is_small_input,
)
from postloom.functions.values import format_field
from postloom.schemas import DAY, INT

SEPARATOR = ","
POSTS_PER_SHARD = 1_000_000
LAYOUT_NAMES = ("whole", "sharded", "counts")
MAX_SHARD_DIGITS = 7

# Just under Spark's size limit for a single value; about 60 million digests.
MAX_LIST_BYTES = 2_000_000_000

# Lower bound on the stored size of a 128-bit digest, regardless of compression.
_MIN_BYTES_PER_ID = 16
_DIGEST_PATTERN = "[0-9a-f]{32}"
# On-disk bytes of posting lists merged per task; about a million ids.
_LIST_BYTES_PER_TASK = 20 << 20
# On-disk bytes of posts indexed per task; about a million terms.
_TEXT_BYTES_PER_TASK = 5 << 20
# Each task sorts its occurrences and then the resulting lists, at about 200 bytes per occurrence.
_OCCURRENCES_PER_TASK = 500_000
_KEY_BUCKETS = 4_096
_LIST_TOO_LONG_MESSAGE = "a posting list does not fit in one row; choose the 'sharded' or the 'counts' layout: "


@dataclass(frozen=True)
class IndexLayout:
    """The row layout of an index.

    * ``whole``: one row per key.
    * ``sharded``: one row per key and ``shard``, the value of the ids' first ``shard_digits`` hex
      digits. Counts and sums are additive across a key's shards, and lists concatenate in order.
    * ``counts``: one row per key, with a null posting list.
    """

    name: str = "whole"
    shard_digits: int = 1

    def __post_init__(self) -> None:
        if self.name not in LAYOUT_NAMES:
            raise ValueError(f"index_layout must be one of {', '.join(LAYOUT_NAMES)}")
        if self.shard_digits not in range(1, MAX_SHARD_DIGITS + 1):
            raise ValueError(f"shard_digits must be from 1 to {MAX_SHARD_DIGITS}")

    @property
    def keys(self) -> list[str]:
        """The extra key columns that this layout adds to an index."""
        return ["shard"] if self.name == "sharded" else []

    @property
    def has_lists(self) -> bool:
        return self.name != "counts"

    def require_lists(self, purpose: str) -> None:
        if not self.has_lists:
            raise ValueError(
                f"{purpose} needs posting lists, which the 'counts' layout lacks"
            )

    def schema(self, base_schema: StructType) -> StructType:
        """Return the index schema for this layout, given the schema for the ``whole`` layout."""
        pos = base_schema.names.index("cnt")
        key_fields = [StructField(key, INT) for key in self.keys]
        return StructType(
            [*base_schema.fields[:pos], *key_fields, *base_schema.fields[pos:]]
        )

    def entries(
        self,
        occurrences: DataFrame,
        keys: Sequence[str],
        work_digits: int,
        n_occurrences: int = 0,
    ) -> DataFrame:
        """Build index entries from occurrences with key columns, ``id`` and weight ``rtcnt``."""
        if self.name == "counts":
            aggregates = [
                F.count_distinct("id").alias("cnt"),
                F.sum("rtcnt").alias("rtcnt"),
            ]
            counts = occurrences.groupBy(*keys).agg(*aggregates)
            return counts.select(
                *keys, "cnt", F.lit(None).cast("string").alias("id"), "rtcnt"
            )
        if self.name == "sharded" and work_digits <= self.shard_digits:
            work_digits = 0
        keyed = self.keyed(occurrences)
        keys = [*keys, *self.keys]
        return inverted_index(
            keyed, keys, work_digits=work_digits, n_occurrences=n_occurrences
        )

    def keyed(self, occurrences: DataFrame) -> DataFrame:
        """Add this layout's :attr:`keys` columns, derived from each occurrence's ``id``."""
        if self.name != "sharded":
            return occurrences
        shard = F.conv(F.substring("id", 1, self.shard_digits), 16, 10)
        return occurrences.withColumn(
            "shard", F.ifnull(shard.try_cast("int"), F.lit(0))
        )


WHOLE = IndexLayout()


def serialize_postings(ids: Column, separator: str = SEPARATOR) -> Column:
    """Serialize an array of ids as a delimited posting list in ascending order."""
    return F.concat_ws(separator, F.sort_array(ids))


def pack_lists(df: DataFrame, column: str = "id") -> DataFrame:
    """Encode ids or posting lists as binary to halve their shuffle size.

    The shuffle codec cannot compress hex digits. Lists with non-digest ids are left unchanged.
    """
    postings = F.col(column)
    all_digests = postings.rlike(
        rf"\A{_DIGEST_PATTERN}(?:{SEPARATOR}{_DIGEST_PATTERN})*+\z"
    )
    digests = F.when(all_digests, F.unhex(F.replace(postings, F.lit(SEPARATOR))))
    packed = df.withColumn("_digests", digests)
    return packed.withColumn(column, F.when(F.col("_digests").isNull(), postings))


def unpack_lists(df: DataFrame, column: str = "id") -> DataFrame:
    """Decode a column encoded by :func:`pack_lists`."""
    hex_digits = F.lower(F.hex("_digests"))
    delimited = F.regexp_replace(hex_digits, ".{32}(?!$)", f"$0{SEPARATOR}")
    postings = F.when(
        F.octet_length("_digests") > _MIN_BYTES_PER_ID, delimited
    ).otherwise(hex_digits)
    return df.withColumn(column, F.coalesce(column, postings)).drop("_digests")


def work_digits_for(raw: DataFrame) -> int:
    """Return the ``work_digits`` that split the largest day into chunks of ``POSTS_PER_SHARD``."""
    if estimated_bytes(raw) <= POSTS_PER_SHARD * _MIN_BYTES_PER_ID:
        return 0
    return _digits_for(raw.groupBy(DAY).count().agg(F.max("count")).first()[0] or 1)


def inverted_index(
    occurrences: DataFrame,
    keys: Sequence[str],
    id_column: str = "id",
    weight_column: str = "rtcnt",
    work_digits: int = 1,
    flags: Sequence[str] = (),
    n_occurrences: int = 0,
) -> DataFrame:
    """Build an index with one entry per key: the keys, cnt, id and rtcnt. Null keys are included.

    If a list would exceed ``MAX_LIST_BYTES``, the job fails before its chunks are collected.

    Args:
        id_column: Ids are compared as strings. A null id adds its weight but is not listed.
        work_digits: See the module docstring and :func:`work_digits_for`. 0 disables chunking.
        flags: Bitmask columns to aggregate with bitwise OR and add to each entry.
        n_occurrences: Estimated number of occurrences, if known. Otherwise tasks are sized by
            the on-disk input size alone, which underestimates highly compressible text.
    """
    index_args = id_column, weight_column, work_digits, flags
    if work_digits and is_small_input(occurrences):
        # Detecting long lists is not worth the cost on a small input.
        return _build_index_in_chunks(occurrences, keys, *index_args)

    is_long, any_long = F.lit(False), False
    if work_digits:
        is_long, any_long = _detect_long_lists(occurrences, keys, F.count("*"))
    posts = occurrences.filter(~is_long).withColumn(
        "_post", F.col(id_column).cast("string")
    )
    n_tasks = max(
        input_bytes(occurrences) // _TEXT_BYTES_PER_TASK,
        n_occurrences // _OCCURRENCES_PER_TASK,
    )
    repartitioned = unpack_lists(
        repartition_by_keys(pack_lists(posts, "_post"), keys, n_tasks), "_post"
    )
    short_entries = _entries(
        repartitioned,
        keys,
        F.collect_set("_post"),
        _total_aggregates(weight_column, flags),
    )
    if not any_long:
        return short_entries
    return short_entries.unionByName(
        _build_index_in_chunks(occurrences.filter(is_long), keys, *index_args)
    )


def explode_postings(index: DataFrame) -> DataFrame:
    """Explode posting lists into one row per entry and post, with the post id in ``id``."""
    return index.drop("cnt", "rtcnt").withColumn(
        "id", F.explode(F.split("id", SEPARATOR))
    )


def merge_index_entries(
    entries: DataFrame, keys: Sequence[str], flags: Sequence[str] = ()
) -> DataFrame:
    """Merge index entries with the same ``keys``: union their lists and sum their weights.

    Lists are shuffled intact. Only those totalling more than ``POSTS_PER_SHARD`` are exploded.
    """
    is_long, work_digits = _detect_long_lists(entries, keys, F.sum("cnt"))
    ids = F.array_distinct(
        F.split(F.concat_ws(SEPARATOR, F.collect_list("id")), SEPARATOR)
    )
    n_tasks = input_bytes(entries) // _LIST_BYTES_PER_TASK
    repartitioned = unpack_lists(
        repartition_by_keys(pack_lists(entries.filter(~is_long)), keys, n_tasks)
    )
    short_entries = _entries(
        repartitioned, keys, ids, _total_aggregates("rtcnt", flags)
    )
    if work_digits == 0:
        return short_entries

    exploded_ids = F.posexplode(F.split("id", SEPARATOR)).alias("position", "post")
    occurrences = (
        entries.filter(is_long)
        .select(*keys, *flags, "rtcnt", exploded_ids)
        .withColumn("weight", F.when(F.col("position") == 0, F.col("rtcnt")))
    )
    return short_entries.unionByName(
        _build_index_in_chunks(occurrences, keys, "post", "weight", work_digits, flags)
    )


def _detect_long_lists(
    df: DataFrame, keys: Sequence[str], size: Column
) -> tuple[Column, int]:
    """Return a predicate for keys whose lists may need chunking, and their ``work_digits``."""
    if input_bytes(df) <= POSTS_PER_SHARD * _MIN_BYTES_PER_ID:
        return F.lit(False), 0
    # Hash buckets avoid shuffling the keys. Collisions only make the bound more conservative.
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))
    bucket_sizes = df.groupBy(bucket).agg(size.alias("size"))
    hot_buckets = dict(bucket_sizes.filter(F.col("size") > POSTS_PER_SHARD).collect())
    return (
        (bucket.isin(list(hot_buckets)), _digits_for(max(hot_buckets.values())))
        if hot_buckets
        else (F.lit(False), 0)
    )


def _digits_for(n_posts: int) -> int:
    """Return the number of hex digits needed to number the chunks of ``n_posts`` posts."""
    last_chunk = (n_posts - 1) // POSTS_PER_SHARD
    return len(f"{last_chunk:x}") if last_chunk else 0


def _build_index_in_chunks(
    occurrences: DataFrame,
    keys: Sequence[str],
    id_column: str,
    weight_column: str,
    work_digits: int,
    flags: Sequence[str],
) -> DataFrame:
    """Like :func:`inverted_index`, but aggregate every list by id prefix, then merge the chunks."""
    post_id = F.col(id_column).cast("string")
    prefixed = occurrences.withColumn(
        "_piece", F.substring(format_field(post_id), 1, work_digits)
    )
    chunks = _entries(
        prefixed,
        [*keys, "_piece"],
        F.collect_set(post_id),
        _total_aggregates(weight_column, flags),
    )
    chunks = unpack_lists(pack_lists(chunks).repartition(*keys))
    chunks = chunks.withColumn("_hash", F.hash(*keys)).withColumn(
        "_bytes",
        F.sum(F.octet_length("id") + 1).over(Window.partitionBy("_hash", *keys)),
    )
    size_error = F.raise_error(
        F.concat(F.lit(_LIST_TOO_LONG_MESSAGE), F.struct(*keys).cast("string"))
    )
    chunk = F.when(F.col("_bytes") > MAX_LIST_BYTES, size_error).when(
        F.col("cnt") > 0, F.col("id")
    )
    list_aggregates = {
        "cnt": F.sum("cnt"),
        "id": serialize_postings(F.collect_list(chunk)),
    }
    return _aggregate_by_keys(
        chunks, keys, list_aggregates | _total_aggregates("rtcnt", flags)
    )


def _entries(
    df: DataFrame, keys: Sequence[str], ids: Column, totals: dict[str, Column]
) -> DataFrame:
    """Build one entry per key, using the ``ids`` aggregate to collect its distinct ids.

    Spark collects values with sort-based aggregation, which is slow on repeated string keys.
    Presorting by key hash uses a radix sort instead, which saves about a quarter of the time.
    """
    presorted = df.withColumn("_hash", F.hash(*keys)).sortWithinPartitions("_hash")
    cnt = F.size("_ids").cast("long")
    postings = serialize_postings(F.col("_ids"))
    grouped = _aggregate_by_keys(presorted, keys, {"_ids": ids} | totals)
    return grouped.select(*keys, cnt.alias("cnt"), postings.alias("id"), *totals)


def _total_aggregates(
    weight_column: str, flags: Sequence[str] = ()
) -> dict[str, Column]:
    return {"rtcnt": F.sum(weight_column)} | {flag: F.bit_or(flag) for flag in flags}


def _aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.groupBy("_hash", *keys).agg(*agg_exprs).drop("_hash")
