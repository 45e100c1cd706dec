"""The hashtag co-occurrence graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions.arrays import items_after
from postloom.graphs.components import connected_components
from postloom.operators.joins import join_lookup
from postloom.operators.posts import distinct_tags, tagged_posts
from postloom.sources.scratch import materialize


def hashtag_pairs(raw: DataFrame, min_posts: int = 2) -> DataFrame:
    """Return the tag pairs that co-occur in at least ``min_posts`` posts.

    ``cnt`` counts posts with both tags, ``cnt_a`` and ``cnt_b`` count posts with each tag, and
    ``overlap`` is the Jaccard similarity: posts with both divided by posts with either.
    """
    tag_sets, tags = _tag_usage(raw)
    return _count_tag_pairs(tag_sets, tags, min_posts)


def hashtag_groups(
    raw: DataFrame, min_posts: int = 2, overlap_denominator: int = 20
) -> DataFrame:
    """Group tags into connected components over pairs with ``overlap >= 1 / overlap_denominator``.

    ``group_tag`` is the group's first tag in code-point order and ``group_size`` its tag count.
    """
    tag_sets, tags = _tag_usage(raw)
    union_count = F.col("cnt_a") + F.col("cnt_b") - F.col("cnt")
    similar_pairs = _count_tag_pairs(tag_sets, tags, min_posts).filter(
        F.col("cnt") * overlap_denominator >= union_count
    )
    edges = similar_pairs.select(
        F.col("tag_a").alias("source"), F.col("tag_b").alias("target")
    )
    members = materialize(
        connected_components(tags.select(F.col("tag").alias("node")), edges)
    )
    sizes = materialize(
        members.groupBy("component").agg(F.count("*").alias("group_size"))
    )
    enriched = join_lookup(members, sizes, "component", rows_per_key="group_size")
    groups = enriched.select("node", "component", "group_size")
    return groups.toDF("tag", "group_tag", "group_size")


def _tag_usage(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return post counts per distinct tag set (``posts``) and per individual tag (``cnt``)."""
    by_tag_set = tagged_posts(raw).groupBy(F.sort_array(distinct_tags()).alias("tags"))
    tag_sets = materialize(by_tag_set.agg(F.count("*").alias("posts")))
    tags = tag_sets.select(F.explode("tags").alias("tag"), "posts")
    return tag_sets, materialize(tags.groupBy("tag").agg(F.sum("posts").alias("cnt")))


def _count_tag_pairs(tag_sets: DataFrame, tags: DataFrame, min_posts: int) -> DataFrame:
    """Count co-occurrences by pairing the tags within each post, rather than the posts of each tag.

    This avoids quadratic work on hot tags. Posts with identical tag sets are pre-aggregated, and
    tags below ``min_posts`` are filtered out first. The suffix after each tag in a sorted set is
    then aggregated and shuffled, which distributes posts with very many tags across tasks.
    """
    exploded_tags = tag_sets.filter(F.size("tags") > 1).select(
        F.md5(F.array_join("tags", " ")).alias("set_id"),
        "posts",
        F.explode("tags").alias("tag"),
    )
    frequent_tags = tags.filter(F.col("cnt") >= min_posts)
    pairs = materialize(
        join_lookup(exploded_tags, frequent_tags, "tag", "left_semi")
        .groupBy("set_id", "posts")
        .agg(F.sort_array(F.collect_list("tag")).alias("tags"))
        .select("tags", "posts", F.posexplode("tags").alias("position", "tag_a"))
        .groupBy("tag_a", items_after("tags", F.col("position")).alias("partners"))
        .agg(F.sum("posts").alias("posts"))
        .select("tag_a", F.explode("partners").alias("tag_b"), "posts")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("posts").alias("cnt"))
        .filter(F.col("cnt") >= min_posts)
    )
    for side in "ab":
        pairs = join_lookup(
            pairs, frequent_tags.toDF(f"tag_{side}", f"cnt_{side}"), f"tag_{side}"
        )
    overlap = F.col("cnt") / (F.col("cnt_a") + F.col("cnt_b") - F.col("cnt"))
    return pairs.select(
        "tag_a", "tag_b", "cnt", "cnt_a", "cnt_b", overlap.alias("overlap")
    )
