"""Deduplicate raw rows into posts and extract their text, words and hashtags.

Redelivered rows are deduplicated before the text is cleaned, and repeated terms are deduplicated
within each row. A plain ``count`` then suffices, so post ids are not shuffled with each word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.execution import repartition_small_by_keys
from postloom.functions import tokens
from postloom.functions.cleaners import normalize
from postloom.schemas import POST_KEY


def distinct_posts(raw: DataFrame, *columns: str) -> DataFrame:
    """Return one row per post with ``yymmdd``, ``id`` and the given raw columns."""
    return distinct_posts_with_counts(raw, *columns).drop("copies")


def distinct_posts_with_counts(raw: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`distinct_posts`, with each post's raw row count in ``copies``."""
    df = repartition_small_by_keys(raw, POST_KEY) if "mess" in columns else raw
    return df.groupBy(*POST_KEY, *columns).agg(F.count("*").alias("copies"))


def post_texts(raw: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`distinct_posts`, with the cleaned, lowercase ``text``."""
    posts = distinct_posts(raw, "mess", *columns)
    return posts.select(*POST_KEY, *columns, normalize(F.col("mess")).alias("text"))


def distinct_words(text: str = "text") -> Column:
    """Return the distinct words of a cleaned text column."""
    return F.array_distinct(tokens.words(F.col(text)))


def distinct_tags() -> Column:
    """Return the distinct hashtags of a raw row."""
    return F.array_distinct(tokens.hashtags(F.col("hash")))


def tagged_posts(raw: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`distinct_posts`, with ``hash`` and only for posts where it is not null."""
    return distinct_posts(raw.filter(F.col("hash").isNotNull()), "hash", *columns)


def post_tags(raw: DataFrame, *columns: str) -> DataFrame:
    """Return one row per post and distinct ``tag``, with the given raw columns."""
    tag = F.explode(distinct_tags()).alias("tag")
    return tagged_posts(raw, *columns).select(*POST_KEY, *columns, tag)


def top_tags(raw: DataFrame, n: int) -> dict[str, int]:
    """Return the top ``n`` tags and their post counts, breaking ties in code-point order."""
    tag_counts = post_tags(raw).groupBy("tag").count()
    return dict(tag_counts.orderBy(F.desc("count"), "tag").limit(n).collect())


def post_words(raw: DataFrame, *columns: str) -> DataFrame:
    """Return one row per post and distinct ``word``, with the given raw columns."""
    return (
        post_texts(raw, *columns)
        .withColumn("word", F.explode(distinct_words()))
        .drop("text")
    )


def numbered_sentences(raw: DataFrame) -> DataFrame:
    """Return one row per post and sentence, with a 1-based ``sentence_nr`` and ``words`` array."""
    exploded_sentences = F.posexplode(tokens.sentences(F.col("text"))).alias(
        "position", "sentence"
    )
    return (
        post_texts(raw)
        .select(*POST_KEY, exploded_sentences)
        .select(
            *POST_KEY,
            (F.col("position") + 1).alias("sentence_nr"),
            F.split("sentence", " ").alias("words"),
        )
    )


def word_positions(raw: DataFrame) -> DataFrame:
    """Build a positional index: one row per word of a post, with its sentence and word numbers."""
    return (
        numbered_sentences(raw)
        .select(
            *POST_KEY, "sentence_nr", F.posexplode("words").alias("word_nr", "word")
        )
        .withColumn("word_nr", F.col("word_nr") + 1)
    )
