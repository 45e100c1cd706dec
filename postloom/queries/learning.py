"""Queries for graph analytics and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from postloom.graphs import hashtags as tag_graph
from postloom.graphs import mentions
from postloom.models import (
    hashtags,
    next_word,
    parts_of_speech,
    reposts,
    topics,
    word_vectors,
)
from postloom.operators.text import sentence_table
from postloom.queries.staging import load_repartitioned
from postloom.sources.dataset import load


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring hashtag pairs with their overlap scores."""
    return tag_graph.hashtag_pairs(load(spark, data_dir, "raw_posts"))


def hashtag_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hashtags connected by strong co-occurrence edges."""
    return tag_graph.hashtag_groups(load(spark, data_dir, "raw_posts"))


def author_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by influence in the mention and repost graph."""
    return mentions.author_rank(load(spark, data_dir, "raw_posts"))


def author_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly interact with each other."""
    return mentions.author_communities(load(spark, data_dir, "raw_posts"))


def predict_next_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the third word of each trigram on the latest day, training on earlier days."""
    return next_word.predict_next_word(load(spark, data_dir, "raw_posts"))


def suggest_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three hashtags for each held-out post based on its words."""
    return hashtags.suggest_hashtags(load(spark, data_dir, "raw_posts"))


def predict_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the repost probability of each post on the latest day."""
    return reposts.predict_reposts(load(spark, data_dir, "raw_posts"))


def guess_parts_of_speech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a part of speech for each out-of-vocabulary or held-out word."""
    raw = load_repartitioned(spark, data_dir, "raw_posts")
    return parts_of_speech.predict_parts_of_speech(
        raw, load(spark, data_dir, "lexicon")
    )


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post topics with their top words and daily shares."""
    return topics.post_topics(load(spark, data_dir, "raw_posts"))


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each word's nearest neighbours by context similarity."""
    sentences = sentence_table(load_repartitioned(spark, data_dir, "raw_posts"))
    return word_vectors.similar_words(sentences)
