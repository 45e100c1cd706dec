"""Queries for the inverted indexes and their components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.execution import spread
from postloom.operators import indexes, lexicon, postings, terms
from postloom.operators.postings import work_digits_for
from postloom.operators.text import sentence_table
from postloom.queries.staging import load_repartitioned, store_and_read_by_day
from postloom.schemas import DAY, PATTERN_WORDS
from postloom.sources.dataset import load


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily index of words, with their parts of speech."""
    raw = load(spark, data_dir, "raw_posts")
    entries = indexes.word_index(
        sentence_table(spread(raw)),
        load(spark, data_dir, "lexicon"),
        work_digits_for(raw),
    )
    return store_and_read_by_day(entries, "word_index", "word")


def pattern_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily pattern (word trigram) index."""
    raw = load(spark, data_dir, "raw_posts")
    entries = indexes.pattern_index(sentence_table(spread(raw)), work_digits_for(raw))
    return store_and_read_by_day(entries, "pattern_index", *PATTERN_WORDS)


def hashtag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily hashtag index."""
    raw = load(spark, data_dir, "raw_posts")
    return store_and_read_by_day(
        indexes.hashtag_index(raw, work_digits_for(raw)), "hashtag_index", "word"
    )


def pattern_index_without_dots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pattern index over whole posts by also removing dots during cleaning."""
    raw = load(spark, data_dir, "raw_posts")
    whole_posts = sentence_table(spread(raw), keep_dots=False)
    return indexes.pattern_index(whole_posts, work_digits_for(raw))


def word_index_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the word index in 16 shards, keyed by the first hex digit of the post id."""
    raw = load(spark, data_dir, "raw_posts")
    return indexes.sharded_word_index(
        sentence_table(spread(raw)), work_digits=work_digits_for(raw)
    )


def mention_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily index of mentioned accounts."""
    raw = load(spark, data_dir, "raw_posts")
    return indexes.mention_index(raw, work_digits_for(raw))


def origin_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily index of countries and time zones."""
    raw = load(spark, data_dir, "raw_posts")
    return indexes.origin_index(raw, work_digits_for(raw))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily author index as an inverted index on a plain column."""
    raw = load(spark, data_dir, "raw_posts")
    return postings.inverted_index(raw, [DAY, "name"], work_digits=work_digits_for(raw))


def serialize_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the days on which each content id appears, in posting list format."""
    days = postings.serialize_postings(F.collect_set(DAY)).alias("days")
    return load(spark, data_dir, "raw_posts").groupBy("id").agg(days)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily metrics of all three indexes, without posting lists."""
    return terms.term_counts(load(spark, data_dir, "raw_posts"))


def tag_parts_of_speech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every distinct word with its parts of speech."""
    occurrences = terms.term_occurrences(
        load_repartitioned(spark, data_dir, "raw_posts"), ["word"]
    )
    words = occurrences.select(F.col("term").alias("word")).distinct()
    return lexicon.tag_parts_of_speech(words, load(spark, data_dir, "lexicon"))
