"""Hashtag reports. All count distinct posts, ignoring redeliveries and repeats within a post."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.arrays import explode_with_total
from postloom.functions.dates import day_number
from postloom.functions.values import ascii_upper
from postloom.operators.joins import join_lookup
from postloom.operators.ordering import top_per_group
from postloom.operators.posts import (
    distinct_posts,
    distinct_tags,
    distinct_words,
    post_tags,
    post_texts,
    tagged_posts,
)
from postloom.schemas import DAY, POST_KEY
from postloom.sources.scratch import ScratchTables, materialize


def hashtag_spellings(raw: DataFrame) -> DataFrame:
    """Return the spelling count, post count and most common spelling of each lowercased tag."""
    tag, tag_lower = F.col("tag"), F.lower("tag")
    spellings = (
        tagged_posts(raw)
        .select(distinct_tags().alias("tags"))
        .withColumn("forms", F.transform("tags", lambda spelling: F.lower(spelling)))
        .select("forms", F.posexplode("tags").alias("position", "tag"))
        .groupBy(tag)
        .agg(
            F.count("*").alias("posts"),
            # Count each post once per lowercased tag, at the first spelling it contains.
            F.count_if(
                F.array_position("forms", tag_lower) == F.col("position") + 1
            ).alias("leads"),
        )
    )
    return spellings.groupBy(tag_lower.alias("folded")).agg(
        F.count("*").alias("n_spellings"),
        F.sum("leads").alias("cnt"),
        F.min(F.struct(-F.col("posts"), tag))["tag"].alias("usual"),
        F.max("posts").alias("usual_cnt"),
    )


def hashtag_keywords(raw: DataFrame, n: int = 10, min_posts: int = 3) -> DataFrame:
    """Return the ``n`` words most strongly associated with each tag.

    ``lift`` is the ratio of observed to expected co-occurrence of a tag and a word. Tags and words
    in fewer than ``min_posts`` posts are filtered out before the pairs are generated.
    """
    word, cnt = F.col("word"), F.col("cnt")
    with ScratchTables() as scratch:
        array_cols = [distinct_words().alias("words"), distinct_tags().alias("tags")]
        posts = scratch.store(post_texts(raw, "hash").select(*POST_KEY, *array_cols))
        n_posts = posts.count()

        def explode_frequent(item: str) -> DataFrame:
            """Return one row per tagged post and frequent tag or word, with its post count."""
            exploded = F.explode(f"{item}s").alias(item)
            count_col = f"{item}_posts"
            totals = (
                posts.select(exploded).groupBy(item).agg(F.count("*").alias(count_col))
            )
            items = posts.filter(F.size("tags") > 0).select(*POST_KEY, exploded)
            return join_lookup(
                items, scratch.store(totals.filter(F.col(count_col) >= min_posts)), item
            )

        pairs = explode_frequent("tag").join(explode_frequent("word"), POST_KEY)
        by_pair = pairs.groupBy("tag", "word", "tag_posts", "word_posts")
        counts = by_pair.agg(F.count("*").alias("cnt"))
        frequent_pairs = materialize(counts.filter(cnt >= min_posts))

    observed = _widen_count(cnt) * F.lit(n_posts).cast("long")
    expected = _widen_count(F.col("tag_posts")) * F.col("word_posts")
    candidates = frequent_pairs.filter(observed > expected)
    # A decimal scale of 24 distinguishes any two ratios of post counts up to a trillion.
    share_of_word = cnt.cast("decimal(37,24)") / F.col("word_posts").cast(
        "decimal(13,0)"
    )
    ranked = top_per_group(
        candidates, ["tag"], [share_of_word.desc(), cnt.desc(), word], n
    )
    lift = observed.cast("double") / expected.cast("double")
    return ranked.select("tag", "rank", "word", "cnt", lift.alias("lift"))


def hashtag_lifecycle(raw: DataFrame) -> DataFrame:
    """Return each tag's post count, first, last and peak day, longest streak and first author."""
    sort_key = F.struct(
        DAY, F.col("time").isNull().alias("untimed"), "time", "id", "name"
    )
    daily_counts = (
        post_tags(raw, "name", "time")
        .groupBy("tag", DAY)
        .agg(F.count("*").alias("posts"), F.min(sort_key).alias("first_post"))
    )
    # Gaps and islands: day number minus row number is constant within a run of consecutive days.
    run_id = day_number(F.col(DAY)) - F.row_number().over(
        Window.partitionBy("tag").orderBy(DAY)
    )
    runs = daily_counts.withColumn("run", run_id).withColumn(
        "run_length", F.count("*").over(Window.partitionBy("tag", "run"))
    )
    return runs.groupBy("tag").agg(
        F.sum("posts").alias("cnt"),
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
        F.count("*").cast("int").alias("n_days"),
        F.min(F.struct(-F.col("posts"), DAY))[DAY].alias("peak_day"),
        F.max("posts").alias("peak_cnt"),
        F.max("run_length").cast("int").alias("longest_run"),
        F.min("first_post")["name"].alias("first_author"),
    )


def hashtag_reach(raw: DataFrame) -> DataFrame:
    """Return author count, total followers (``reach``) and top author's share per day and tag."""
    per_author = (
        post_tags(raw.filter(F.col("name").isNotNull()), "name", "followers")
        .groupBy(DAY, "tag", "name")
        .agg(F.count("*").alias("posts"), F.max("followers").alias("followers"))
    )
    return per_author.groupBy(DAY, "tag").agg(
        F.sum("posts").alias("cnt"),
        F.count("*").alias("n_authors"),
        F.sum(F.greatest("followers", F.lit(0))).alias("reach"),
        (F.max("posts") / F.sum("posts")).alias("top_share"),
    )


def country_hashtags(raw: DataFrame, n: int = 10) -> DataFrame:
    """Return each country's top ``n`` tags, with their ``lift`` relative to all geotagged posts."""
    geotagged = distinct_posts(raw.filter(F.col("place").isNotNull()), "place", "hash")
    country = ascii_upper(F.col("place")).alias("country")
    counts = (
        geotagged.select(country, explode_with_total(distinct_tags()).alias("tag"))
        .groupBy("country", "tag")
        .agg(F.count("*").alias("cnt"))
        .withColumn(
            "anywhere", F.sum("cnt").over(Window.partitionBy("tag")).cast("double")
        )
    )
    totals = counts.filter(F.col("tag").isNull()).select(
        "country",
        F.col("cnt").alias("country_posts"),
        F.col("anywhere").alias("all_posts"),
    )
    tags = counts.filter(F.col("tag").isNotNull())
    ranked = top_per_group(tags, ["country"], [F.desc("cnt"), "tag"], n).join(
        totals, "country"
    )
    lift = (
        F.col("cnt") * F.col("all_posts") / (F.col("country_posts") * F.col("anywhere"))
    )
    return ranked.select("country", "rank", "tag", "cnt", lift.alias("lift"))


def sample_postings(raw: DataFrame, n: int = 5) -> DataFrame:
    """Sample up to ``n`` posts per day and tag, with weights that sum to the group's post count.

    Selects the smallest ids. Ids are hashes, so the sample is unbiased and deterministic.
    """
    keys = [DAY, "tag"]
    postings = post_tags(raw, "name", "mess")
    weight = F.count("*") / F.least(F.count("*"), F.lit(n))
    weights = postings.groupBy(keys).agg(weight.alias("weight"))
    sample = top_per_group(postings, keys, ["id"], n)
    return sample.join(weights, keys).select(*keys, "id", "name", "mess", "weight")


def _widen_count(count: Column) -> Column:
    """Cast a count to a decimal so that multiplying two counts cannot overflow."""
    return count.cast("decimal(19,0)")
