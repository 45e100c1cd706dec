"""Queries for text cleaning and tokenization, both end to end and by individual step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.analysis import quality
from postloom.functions import cleaners
from postloom.operators import posts, text
from postloom.queries.staging import load_repartitioned, store_and_read_by_day
from postloom.schemas import POST_KEY
from postloom.sources.dataset import load


def sentence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table of cleaned, lowercase sentences."""
    raw = load_repartitioned(spark, data_dir, "raw_posts")
    return store_and_read_by_day(text.sentence_table(raw), "sentences")


def word_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word of each post with its sentence and position in that sentence."""
    return posts.word_positions(load(spark, data_dir, "raw_posts"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all nine cleaners to each row's text. Empty results become null."""
    return text.clean_text(_load_texts(spark, data_dir)).withColumnRenamed(
        "mess", "clean"
    )


def single_cleaners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each of the nine cleaners independently to each post's text."""
    return quality.apply_cleaners_separately(load(spark, data_dir, "raw_posts"))


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much text each cleaning step removes per day."""
    return quality.cleaning_losses(load_repartitioned(spark, data_dir, "raw_posts"))


def strip_retweet_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repost markers from each row's text."""
    return _apply_cleaner(spark, data_dir, cleaners.strip_retweet_markers)


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove HTML tags and character entities from each row's text."""
    return _apply_cleaner(spark, data_dir, cleaners.strip_html)


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove URLs from each row's text."""
    return _apply_cleaner(spark, data_dir, cleaners.strip_urls)


def strip_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove mentions from each row's text."""
    return _apply_cleaner(spark, data_dir, cleaners.strip_mentions)


def strip_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove hashtags from each row's text."""
    return _apply_cleaner(spark, data_dir, cleaners.strip_hashtags)


def tabs_to_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace tabs with spaces in each row's text."""
    return _apply_cleaner(spark, data_dir, cleaners.tabs_to_spaces)


def collapse_dots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive dots into one in each row's text."""
    return _apply_cleaner(spark, data_dir, cleaners.collapse_dots)


def keep_alphanumeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only ASCII letters, digits, spaces and dots in each row's text."""
    return _apply_cleaner(spark, data_dir, cleaners.keep_alphanumeric)


def collapse_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each row's text and collapse consecutive spaces into one."""
    return _apply_cleaner(spark, data_dir, cleaners.collapse_spaces)


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each row's text and hashtags to lowercase."""
    return text.lowercase_text(
        load(spark, data_dir, "raw_posts").select(*POST_KEY, "mess", "hash")
    )


def drop_null_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the text and drop rows where the result is null."""
    return text.drop_null_text(text.clean_text(_load_texts(spark, data_dir)))


def explode_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode cleaned text into one row per sentence, preserving case."""
    return text.explode_sentences(text.clean_text(_load_texts(spark, data_dir)))


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode cleaned text into one row per word, preserving case."""
    return text.explode_words(text.clean_text(_load_texts(spark, data_dir)))


def explode_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode cleaned text into one row per trigram, preserving case."""
    return text.explode_trigrams(text.clean_text(_load_texts(spark, data_dir)))


def explode_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each raw row into one row per hashtag."""
    return text.explode_hashtags(
        load(spark, data_dir, "raw_posts").select(*POST_KEY, "hash")
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_repartitioned(spark, data_dir, "raw_posts").select(*POST_KEY, "mess")


def _apply_cleaner(
    spark: SparkSession, data_dir: str, cleaner: cleaners.Cleaner
) -> DataFrame:
    return _load_texts(spark, data_dir).withColumn("mess", cleaner(F.col("mess")))
