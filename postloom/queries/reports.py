"""Reporting queries for the feed, posts and vocabulary."""

from pyspark.sql import DataFrame, SparkSession

from postloom.analysis import (
    activity,
    chain,
    grammar,
    hashtags,
    phrases,
    quality,
    reposts,
    sketches,
    vocabulary,
)
from postloom.operators.ingest import to_dated_raw
from postloom.operators.tracking import TrackedTerms
from postloom.queries.staging import load_repartitioned
from postloom.sources.dataset import load
from postloom.sources.scratch import scratch_path


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which the collector received no data."""
    return quality.feed_gaps(load(spark, data_dir, "stream_lines"))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered rows per day and how much they inflate repost totals."""
    return quality.redelivery_report(load(spark, data_dir, "raw_posts"))


def activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts, authors and reposts by day, hour and time zone, with all subtotals."""
    return activity.activity_totals(load(spark, data_dir, "raw_posts"))


def tracked_term_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily time series of post counts for each tracked term."""
    terms = TrackedTerms(load(spark, data_dir, "track_terms"))
    return activity.tracked_term_series(load(spark, data_dir, "raw_posts"), terms)


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily lexicon coverage of distinct words and of all tokens."""
    raw = load_repartitioned(spark, data_dir, "raw_posts")
    return vocabulary.lexicon_coverage(raw, load(spark, data_dir, "lexicon"))


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely correction at edit distance 1 for each out-of-vocabulary word."""
    raw = load(spark, data_dir, "raw_posts")
    return vocabulary.spelling_suggestions(raw, load(spark, data_dir, "lexicon"))


def top_words_by_part_of_speech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent adjectives, adverbs, verbs and nouns per day."""
    raw = load(spark, data_dir, "raw_posts")
    return vocabulary.top_words_by_part_of_speech(raw, load(spark, data_dir, "lexicon"))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top trending words, trigrams and hashtags per day."""
    return vocabulary.trending_terms(load(spark, data_dir, "raw_posts"))


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, trigrams and hashtags first seen on each day."""
    return vocabulary.vocabulary_growth(load(spark, data_dir, "raw_posts"))


def pattern_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trigram part-of-speech sequences, each with its most frequent example."""
    raw = load(spark, data_dir, "raw_posts")
    return grammar.pattern_shapes(raw, load(spark, data_dir, "lexicon"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score word pairs by observed versus expected frequency."""
    return grammar.collocations(load(spark, data_dir, "raw_posts"))


def noun_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five adjectives that most often precede each noun."""
    raw = load(spark, data_dir, "raw_posts")
    return grammar.noun_descriptions(raw, load(spark, data_dir, "lexicon"))


def next_word_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-word probabilities for each bigram."""
    return chain.next_word_table(load(spark, data_dir, "raw_posts"))


def markov_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the most likely sentence for each common sentence prefix."""
    return chain.markov_sentences(load(spark, data_dir, "raw_posts"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent phrases of maximal length."""
    return phrases.frequent_phrases(load(spark, data_dir, "raw_posts"))


def hashtag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each hashtag's spelling variants and identify the most common one."""
    return hashtags.hashtag_spellings(load(spark, data_dir, "raw_posts"))


def hashtag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most characteristic words in each hashtag's posts."""
    return hashtags.hashtag_keywords(load(spark, data_dir, "raw_posts"))


def hashtag_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hashtag's first occurrence, first author, peak and lifespan."""
    return hashtags.hashtag_lifecycle(load(spark, data_dir, "raw_posts"))


def hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hashtag's daily reach and whether a single account dominates it."""
    return hashtags.hashtag_reach(load(spark, data_dir, "raw_posts"))


def country_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent hashtags per country."""
    return hashtags.country_hashtags(load(spark, data_dir, "raw_posts"))


def sample_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of five posts per day and hashtag."""
    return hashtags.sample_postings(load(spark, data_dir, "raw_posts"))


def repost_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each repost to its stored original post."""
    return reposts.repost_origins(load(spark, data_dir, "raw_posts"))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per term kind and day, then estimate weekly distinct term counts."""
    table = sketches.term_sketch_table(spark, scratch_path(spark, "sketches"))
    table.replace(
        sketches.build_term_sketches(load_repartitioned(spark, data_dir, "raw_posts"))
    )
    return sketches.estimate_distinct_terms(table.read())


def approx_frequent_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent trigrams across all days using bounded memory."""
    return sketches.frequent_patterns(load_repartitioned(spark, data_dir, "raw_posts"))


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of status arrival delay."""
    raw = to_dated_raw(load(spark, data_dir, "statuses"), keep=["received_at"])
    return sketches.arrival_delays(raw)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared authors for each pair of the top 50 hashtags."""
    return sketches.audience_overlap(load(spark, data_dir, "raw_posts"))
