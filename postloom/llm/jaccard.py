"""An exact self-join of documents on the Jaccard similarity of their word shingles.

See :mod:`postloom.llm.segments` for the signatures. The job has four steps:

1. Count segment subsets across all documents. A document with more unique subsets than a match
   could differ in has a zero-cost probe allocation and no matches. This prunes most documents.
2. Remove exact duplicates from the rest, and build an inverted index of subsets and deletions.
3. Select the cheapest posting lists for each document to probe, using their exact lengths. This
   avoids the few long lists produced by passages that many documents share.
4. Verify candidate pairs. Documents that probe the same bucket (``home``) are compared with its
   members in tiles of bounded size, so each text is shuffled once per tile, not once per pair.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.execution import session_setting, shuffle_partitions
from postloom.graphs.components import linked_components
from postloom.llm.batches import limit_arrow_batch_size, sliced_udf, encode_utf8
from postloom.llm.jaccard_tiles import LINK_SCHEMA, verify_candidate_pairs
from postloom.llm.segments import (
    PROBE_SCHEMA,
    SIGNATURE_SCHEMA,
    Similarity,
    allocate,
    signatures,
)
from postloom.llm.shingles import ShingleSets
from postloom.operators.joins import join_lookup
from postloom.sources.scratch import ScratchTables, materialize

TILE_BYTES = 1 << 20

_JOIN_SIDE_COLUMNS = ["home", "doc_id", "probes", "lists", "text", "weight"]
_MIN_BYTES_PER_TEXT = 1 << 10
_MOST_IDS_TO_BROADCAST = 500_000
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class SimilarPairs(NamedTuple):
    """``members``: ``doc_id, n_shingles, representative``. ``links``: ``source, target``."""

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_bytes: int = TILE_BYTES
) -> SimilarPairs:
    """Find all similar pairs among documents with an integer ``doc_id`` and a ``text`` column.

    Exact duplicates are not expanded into pairs. Each document's representative is the smallest id
    with the same text, and ``links`` contains each similar pair of representatives once.
    ``tile_bytes`` is the target text size for each side of a tile, which is verified in one task.

    The threshold is inclusive. Texts that are null or have no words never match, even each other.
    Rows with a null id are dropped. Rows with the same id are treated as one document, using the
    minimum text. Empty input returns empty results.
    """
    with _join(docs, similarity, tile_bytes) as join:
        links = join.verified(join.in_blocks(join.neighbourhoods), spanning=False)
        return SimilarPairs(materialize(join.members), materialize(links))


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id``, labelling each component by its smallest id.

    Links and edge cases are the same as in :func:`find_similar_pairs`, but large groups of near
    duplicates avoid the quadratic cost. The first pass probes one block of each bucket's members,
    which connects most of the bucket. The second skips comparisons within its largest component.
    """
    with _join(docs, similarity, tile_bytes) as join:
        sides = join.in_blocks(join.neighbourhoods)
        is_probe = F.col("probes")
        in_first_block = F.col("block") == 0
        first_pass = sides.filter(is_probe | in_first_block).withColumn(
            "member_blocks", F.lit(1)
        )
        components = linked_components(join.verified(first_pass, spanning=True))

        remaining = sides.filter(
            (F.col("member_blocks") > 1) & (is_probe | ~in_first_block)
        )
        if not remaining.isEmpty():
            links = join.verified(
                join.in_blocks(join.parted(remaining, components)), spanning=True
            )
            components = linked_components(
                links.union(components.select("node", "component"))
            )

        component_lookup = components.withColumnRenamed("node", "representative")
        members = join_lookup(join.members, component_lookup, "representative", "left")
        component_id = F.coalesce("component", "representative").alias("component_id")
        return materialize(members.select("doc_id", "n_shingles", component_id))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    All columns are preserved. Rows with the same id are deduplicated. Rows with a null id belong
    to no group and are all kept.
    """
    groups = find_near_duplicate_groups(docs, similarity)
    rows = docs.select(
        F.col("doc_id").cast("long"),
        encode_utf8("text").alias("text"),
        F.struct("*").alias("row"),
    )
    id_counts = (
        rows.groupBy("doc_id").agg(F.count("*").alias("n_rows")).join(groups, "doc_id")
    )
    is_min_id = (F.col("doc_id") == F.col("component_id")).alias("stays")
    duplicate_ids = id_counts.filter(~is_min_id | (F.col("n_rows") > 1)).select(
        "doc_id", "n_rows", is_min_id
    )
    duplicate_ids = materialize(duplicate_ids)

    unique_rows = _filter_by_ids(rows, duplicate_ids, "left_anti").select("row")
    repeated_ids = duplicate_ids.filter("stays")
    if repeated_ids.isEmpty():
        return unique_rows.select("row.*")
    deduped = _filter_by_ids(rows, repeated_ids, "left_semi").groupBy("doc_id")
    deduped = deduped.agg(
        F.min_by("row", F.struct("text", F.to_json("row"))).alias("row")
    )
    return unique_rows.union(deduped.select("row")).select("row.*")


class _SimilarityJoin:
    """Builds exact-duplicate groups (``members``) and candidate buckets (``neighbourhoods``)."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity,
        tile_bytes: int,
        scratch: ScratchTables,
    ):
        self.similarity = similarity
        self.tile_bytes = tile_bytes
        self.scratch = scratch
        docs = docs.select(
            F.col("doc_id").cast("long"), encode_utf8("text").alias("text")
        ).dropna()
        ids = docs.groupBy("doc_id").agg(F.count("*").alias("n_rows"))
        pruned_ids = self._loners(docs).withColumn("n_rows", F.lit(1).cast("long"))
        ids = scratch.store(ids.join(pruned_ids, ["doc_id", "n_rows"], "left"))
        is_pruned = F.col("n_shingles").isNotNull()

        members, self.texts = self._fold_copies(
            _filter_by_ids(docs, ids.filter(~is_pruned), "left_semi")
        )
        singletons = ids.filter(is_pruned).select("doc_id", "n_shingles", "doc_id")
        self.members = members.union(singletons)
        self.neighbourhoods = self._gather(*self._probes_and_postings())

    def in_blocks(self, sides: DataFrame) -> DataFrame:
        """Add block counts per bucket and assign each document a ``block`` on its join side."""

        def count_blocks(side: Column) -> Column:
            weight = F.sum(F.when(side, F.col("weight")).otherwise(0))
            return F.greatest(
                F.least(F.ceil(weight / self.tile_bytes), F.count_if(side)), F.lit(1)
            )

        is_probe = F.col("probes")
        count_cols = ["probe_blocks", "member_blocks"]
        counts = (
            sides.groupBy("home")
            .agg(count_blocks(is_probe), count_blocks(~is_probe))
            .toDF("home", *count_cols)
        )
        large_buckets = self.scratch.store(counts.filter(F.greatest(*count_cols) > 1))
        n_blocks = F.when(is_probe, F.col("probe_blocks")).otherwise(
            F.col("member_blocks")
        )
        with_counts = join_lookup(sides, large_buckets, "home", "left").fillna(
            1, count_cols
        )
        return with_counts.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "home"), n_blocks)
        )

    def parted(self, sides: DataFrame, components: DataFrame) -> DataFrame:
        """Split each bucket so that its largest component probes only the members outside it."""
        doc_components = components.withColumnRenamed("node", "doc_id")
        sides = self.scratch.store(
            sides.select(_JOIN_SIDE_COLUMNS).join(doc_components, "doc_id", "left")
        )
        weights = (
            sides.groupBy("home", "component")
            .agg(F.sum("weight").alias("weight"))
            .dropna()
        )
        largest_component = F.max(F.struct("weight", "component"))["component"].alias(
            "largest"
        )
        largest_per_bucket = self.scratch.store(
            weights.groupBy("home").agg(largest_component)
        )

        is_probe = F.col("probes")
        in_largest = F.coalesce(F.col("component") == F.col("largest"), F.lit(False))
        old_bucket = F.when(~(is_probe & in_largest), F.col("home"))
        buckets = F.array_compact(
            F.array(old_bucket, F.when(is_probe == in_largest, F.xxhash64("home")))
        )
        with_largest = join_lookup(sides, largest_per_bucket, "home", "left")
        return with_largest.withColumn("home", F.explode(buckets)).select(
            _JOIN_SIDE_COLUMNS
        )

    def verified(self, sides: DataFrame, spanning: bool) -> DataFrame:
        """Verify each probe block against each member block in its bucket and return the links."""
        is_probe = F.col("probes")
        similarity = self.similarity
        n_other_blocks = F.when(is_probe, F.col("member_blocks")).otherwise(
            F.col("probe_blocks")
        )
        tile = F.when(is_probe, F.array("block", "other")).otherwise(
            F.array("other", "block")
        )
        replicated = sides.withColumn(
            "other", F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
        )
        by_tile = replicated.select(*_JOIN_SIDE_COLUMNS, tile.alias("tile")).groupBy(
            "home", "tile"
        )
        return by_tile.applyInArrow(
            lambda rows: verify_candidate_pairs(rows, similarity, spanning), LINK_SCHEMA
        )

    def _signatures(self, docs: DataFrame, with_deletions: bool) -> DataFrame:
        signature_fn = partial(
            signatures, similarity=self.similarity, with_deletions=with_deletions
        )
        return docs.select("doc_id", "text").mapInArrow(signature_fn, SIGNATURE_SCHEMA)

    def _loners(self, docs: DataFrame) -> DataFrame:
        """Return documents with too many unique subsets to match any other document."""
        doc_aggs = [F.min(name).alias(name) for name in ("doc_id", "size", "guest")]
        by_key = self._signatures(docs, with_deletions=False).groupBy("key")
        unique = by_key.agg(F.count("*").alias("holders"), *doc_aggs).filter(
            F.col("holders") == 1
        )
        size = F.col("n_shingles")
        counts = unique.groupBy(
            "doc_id", F.col("size").cast("long").alias("n_shingles")
        ).agg(
            F.count_if(~F.col("guest")).alias("at_home"),
            F.count_if("guest").alias("as_guest"),
        )
        band_upper_bounds = F.lit(self.similarity.band_tops()).cast("array<long>")
        lower_band_max = F.array_max(
            F.filter(band_upper_bounds, lambda bound: bound < size)
        )
        no_match_in_band = self.similarity.rules_out(F.col("at_home"), size)
        no_match_below = self.similarity.rules_out(F.col("as_guest"), lower_band_max)
        can_prune = no_match_in_band & (
            no_match_below | ~self.similarity.allows(lower_band_max, size)
        )
        return counts.filter(can_prune).select("doc_id", "n_shingles")

    def _fold_copies(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Deduplicate by text, returning each document's representative and the distinct texts."""
        width = self.similarity.shingle_words
        count_shingles = sliced_udf(
            lambda texts: pa.array(ShingleSets.hashed(texts, width).sizes), "long"
        )
        docs = docs.groupBy("doc_id").agg(F.min("text").alias("text"))
        docs = self.scratch.store(
            docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
        )
        texts = docs.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.first("text").alias("text"),
            F.count("*").alias("copies"),
        )
        texts = self.scratch.store(
            texts.withColumn("n_shingles", count_shingles("text"))
        )

        groups = texts.select(
            "digest", F.col("doc_id").alias("least"), "n_shingles", "copies"
        )
        members = join_lookup(
            docs.select("doc_id", "digest"), groups, "digest", "inner", "copies"
        )
        representative = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(
            F.col("doc_id")
        )
        return (
            members.select(
                "doc_id", "n_shingles", representative.alias("representative")
            ),
            texts,
        )

    def _probes_and_postings(self) -> tuple[DataFrame, DataFrame]:
        # Deletion keys are many times larger than their text, so one task cannot handle a full file.
        texts = self.texts.repartition(
            shuffle_partitions(self.texts.sparkSession), "doc_id"
        )
        entries = self._signatures(texts, with_deletions=True)
        in_own_band = ~F.col("guest")
        is_deletion = F.col("deleted")
        key_stats = entries.groupBy("key").agg(
            F.count("*").alias("holders"),
            F.count_if(in_own_band & ~is_deletion).alias("subsets"),
            F.count_if(in_own_band & is_deletion).alias("deletions"),
            F.min(F.when(in_own_band, F.xxhash64("doc_id"))).alias("least"),
            F.bool_and(is_deletion).alias("only_deleted"),
        )
        can_match = (
            (F.col("holders") > 1) & F.col("least").isNotNull() & ~F.col("only_deleted")
        )
        key_stats = self.scratch.store(key_stats.filter(can_match).drop("only_deleted"))
        shared = self.scratch.replace(key_stats, join_lookup(entries, key_stats, "key"))

        entry = F.struct("key", "segment", "deleted", "subsets", "deletions", "least")
        doc_entries = shared.groupBy("doc_id", "size", "guest").agg(
            F.collect_list(entry).alias("shared")
        )
        probes = doc_entries.mapInArrow(
            partial(allocate, similarity=self.similarity), PROBE_SCHEMA
        )
        list_id = (
            F.when(is_deletion, F.bitwise_not("key"))
            .otherwise(F.col("key"))
            .alias("list")
        )
        return self.scratch.store(probes), shared.filter(in_own_band).select(
            "doc_id", list_id
        )

    def _gather(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Return each bucket's probe documents and posting list members, with their texts."""
        probed_lists = probes.select("home", F.explode("lists").alias("list"))
        distinct_lists = self.scratch.store(probed_lists.distinct())
        members = join_lookup(postings, distinct_lists, "list").groupBy(
            "home", "doc_id"
        )
        members = members.agg(
            F.collect_list("list").alias("lists"), F.lit(False).alias("probes")
        )
        sides = members.union(probes.select("home", "doc_id", "lists", F.lit(True)))
        weight = F.greatest(F.length("text"), F.lit(_MIN_BYTES_PER_TEXT)).alias(
            "weight"
        )
        return self.scratch.store(
            sides.join(self.texts.select("doc_id", "text", weight), "doc_id")
        )


@contextmanager
def _join(
    docs: DataFrame, similarity: Similarity, tile_bytes: int
) -> Iterator[_SimilarityJoin]:
    limit_arrow_batch_size(docs.sparkSession)
    # Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
    with ScratchTables() as scratch, session_setting(
        docs.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"
    ):
        yield _SimilarityJoin(docs, similarity, tile_bytes, scratch)


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter by a materialized id table, broadcasting it when small to avoid shuffling texts."""
    if ids.count() <= _MOST_IDS_TO_BROADCAST:
        return docs.join(F.broadcast(ids.select("doc_id")), "doc_id", how)
    return join_lookup(docs, ids.select("doc_id"), "doc_id", how)
