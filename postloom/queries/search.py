"""Queries for saved searches and tracked terms. Index-based searches publish their index first."""

from pyspark.sql import DataFrame, SparkSession

from postloom.queries.staging import job_on_raw_posts
from postloom.search import phrases, words
from postloom.search.published import PublishedSearch
from postloom.sources.dataset import load
from postloom.sources.warehouse import HASHTAG_INDEX, PATTERN_INDEX, WORD_INDEX


def search_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts with all required words and no excluded words for each word search."""
    return _build_published_search(WORD_INDEX, spark, data_dir).words(
        load(spark, data_dir, "searches")
    )


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant posts for each word search."""
    raw = load(spark, data_dir, "raw_posts")
    return words.search_ranked(raw, load(spark, data_dir, "searches"))


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts containing the exact word sequence for each phrase search."""
    return _build_published_search(WORD_INDEX, spark, data_dir).phrase(
        load(spark, data_dir, "searches")
    )


def search_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent trigrams matching each wildcard pattern."""
    return _build_published_search(PATTERN_INDEX, spark, data_dir).pattern(
        load(spark, data_dir, "searches")
    )


def search_hashtag_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most reposted posts for each hashtag search."""
    return _build_published_search(HASHTAG_INDEX, spark, data_dir).hashtag(
        load(spark, data_dir, "searches")
    )


def term_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a tracked word or phrase with its surrounding context."""
    raw = load(spark, data_dir, "raw_posts")
    return phrases.term_concordance(raw, load(spark, data_dir, "track_terms"))


def _build_published_search(
    index: str, spark: SparkSession, data_dir: str
) -> PublishedSearch:
    job = job_on_raw_posts(spark, data_dir)
    job.build({index: job.raw.partitions()})
    return PublishedSearch(job.raw, job.warehouse)
