"""Mine frequent phrases of any length by extending the frequent three-word patterns.

A phrase can be frequent only if its prefix is. Each pass therefore considers only positions where
a frequent prefix starts, and tries every length up to a multiple of the prefix length. Phrases
still frequent at the maximum length become the next prefixes, so a phrase of n words takes
O(log n) passes.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.execution import spread, union_all
from postloom.functions import tokens
from postloom.functions.arrays import explode_named, join_slice, word_at
from postloom.operators.joins import join_lookup
from postloom.operators.posts import post_texts
from postloom.schemas import PATTERN_WORDS
from postloom.sources.scratch import materialize

_LENGTH_GROWTH_FACTOR = 5


def frequent_phrases(
    raw: DataFrame, min_posts: int = 5, min_support: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Return the closed frequent phrases of three or more words: phrase, n_words, cnt.

    A phrase is excluded if a one-word extension at either end has the same post count.
    """
    texts = materialize(
        post_texts(raw).groupBy("text").agg(F.count("*").alias("posts"))
    )
    n_posts = texts.agg(F.sum("posts")).first()[0] or 0
    threshold = max(min_posts, math.ceil(n_posts * min_support))
    texts = spread(texts)

    pattern = F.explode(F.array_distinct(tokens.patterns(F.col("text")))).alias("stem")
    patterns = (
        texts.select(pattern, "posts").groupBy("stem").agg(F.sum("posts").alias("cnt"))
    )
    prefixes = materialize(patterns.filter(F.col("cnt") >= threshold).select("stem"))

    results, min_words = [], len(PATTERN_WORDS)
    while True:
        max_words = min_words * _LENGTH_GROWTH_FACTOR
        occurrences = _find_phrase_occurrences(texts, prefixes, min_words, max_words)
        phrases = materialize(_count_frequent_phrases(occurrences, threshold))
        results.append(phrases.filter(F.col("closed") & (F.col("n_words") < max_words)))
        can_extend = (F.col("n_words") == max_words) & F.col("varied_start")
        prefixes = phrases.filter(can_extend).select(F.col("phrase").alias("stem"))
        if prefixes.isEmpty():
            return union_all(results).select("phrase", "n_words", "cnt")
        min_words = max_words


def _find_phrase_occurrences(
    texts: DataFrame, prefixes: DataFrame, min_words: int, max_words: int
) -> DataFrame:
    """Find each ``phrase`` that starts with a prefix, with the words ``before`` and ``after`` it.

    These are empty at sentence boundaries. ``text_id`` is shared by all posts with the same text.
    """
    start, n_words = F.col("start"), F.col("n_words")
    sentences = texts.select(
        F.unhex(F.md5("text")).alias("text_id"),
        "posts",
        F.explode(tokens.sentences(F.col("text"))).alias("sentence"),
    ).withColumn("words", F.split("sentence", " "))
    n_offsets = F.size("words") - min_words + 1
    offsets = F.when(n_offsets > 0, F.sequence(F.lit(0), n_offsets - 1))
    candidates = sentences.withColumn("start", F.explode(offsets)).select(
        "text_id",
        "posts",
        join_slice("words", start, min_words).alias("stem"),
        word_at("words", start - 1).alias("before"),
        F.slice("words", start + 1, max_words + 1).alias("ahead"),
    )
    lengths = F.sequence(F.lit(min_words), F.least(F.lit(max_words), F.size("ahead")))
    return (
        join_lookup(candidates, prefixes, "stem", "left_semi")
        .withColumn("n_words", F.explode(lengths))
        .withColumn("phrase", join_slice("ahead", F.lit(0), n_words))
        .withColumn("after", word_at("ahead", n_words))
    )


def _count_frequent_phrases(occurrences: DataFrame, threshold: int) -> DataFrame:
    """Count posts per phrase, alone and with each adjacent word, and keep the frequent phrases.

    A phrase is ``closed`` if no one-word extension appears in all of its posts. ``varied_start`` is
    false if the same word precedes every occurrence, in which case no phrase with this prefix can
    be closed.
    """
    side = F.col("side")
    neighbour = F.col("neighbour")
    sides = {"alone": F.lit(""), "before": F.col("before"), "after": F.col("after")}
    by_side = explode_named(sides).alias("side", "neighbour")
    counts = (
        occurrences.select("phrase", "n_words", "text_id", "posts", by_side)
        .distinct()
        .groupBy("phrase", "n_words", "side", "neighbour")
        .agg(F.sum("posts").alias("posts"))
    )
    max_extension_count = F.max(F.when(neighbour != "", F.col("posts")).otherwise(0))
    is_preceding = side == "before"
    varied_start = (F.count_if(is_preceding) > 1) | F.bool_or(
        is_preceding & (neighbour == "")
    )
    phrases = counts.groupBy("phrase", "n_words").agg(
        F.max("posts").alias("cnt"),
        (max_extension_count < F.max("posts")).alias("closed"),
        varied_start.alias("varied_start"),
    )
    return phrases.filter(F.col("cnt") >= threshold)
