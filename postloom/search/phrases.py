"""Whole-word phrase matching within a sentence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.execution import repartition_by_keys, input_bytes
from postloom.functions import tokens
from postloom.functions.arrays import join_slice
from postloom.functions.values import ascii_lower
from postloom.operators.joins import join_lookup
from postloom.operators.posts import numbered_sentences
from postloom.schemas import POST_KEY
from postloom.search.saved import covers_day, searches_of_kind

_ANCHOR_WORDS = 2

# Stored input bytes per hit-counting task, equivalent to at most a million posts.
_POST_BYTES_PER_TASK = 16 << 20


def find_phrases(
    raw: DataFrame, phrases: DataFrame, context_words: int = 5
) -> DataFrame:
    """Return one row per row of ``phrases`` and occurrence of its ``pieces`` token array.

    Adds the post key, the first word's ``sentence_nr`` and ``word_nr``, and the ``left_words`` and
    ``right_words`` in that sentence. Word positions are joined to phrases on a one- or two-word
    prefix and only those candidates are compared in full, which avoids shuffling posts by word.
    """
    start, n_words = F.col("start"), F.size("pieces")
    phrases_with_prefix = phrases.filter(n_words > 0).withColumn(
        "anchor", join_slice("pieces", F.lit(0), _ANCHOR_WORDS)
    )
    max_phrase_length = phrases_with_prefix.agg(F.max(n_words)).first()[0] or 0

    left_start = F.greatest(start - context_words, F.lit(0))
    prefixes = [
        F.when(start + length <= F.size("words"), join_slice("words", start, length))
        for length in range(1, _ANCHOR_WORDS + 1)
    ]
    positions = (
        numbered_sentences(raw)
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.size("words") - 1)))
        .withColumn("anchor", F.explode(F.array(*prefixes)))
        .select(
            *POST_KEY,
            "sentence_nr",
            (start + 1).alias("word_nr"),
            "anchor",
            join_slice("words", left_start, start - left_start).alias("left_words"),
            F.slice("words", start + 1, max_phrase_length + context_words).alias(
                "ahead"
            ),
        )
    )
    return (
        join_lookup(positions, phrases_with_prefix, "anchor")
        .filter(F.slice("ahead", 1, n_words) == F.col("pieces"))
        .withColumn("right_words", join_slice("ahead", n_words, context_words))
        .drop("anchor", "ahead")
    )


def search_phrase(raw: DataFrame, searches: DataFrame) -> DataFrame:
    """Count ``hits`` per phrase search and post, including overlapping matches."""
    matches = find_phrases(raw, searches_of_kind(searches, "phrase")).filter(
        covers_day()
    )
    keys = ["search_id", *POST_KEY]
    # The matching tasks already hold the post texts, so repartition to aggregate in separate tasks.
    repartitioned = repartition_by_keys(
        matches.select(keys), keys, input_bytes(raw) // _POST_BYTES_PER_TASK
    )
    return repartitioned.groupBy(keys).agg(F.count("*").alias("hits"))


def term_concordance(
    raw: DataFrame, track_terms: DataFrame, context_words: int = 5
) -> DataFrame:
    """Return every occurrence of a tracked word or phrase with its position and context."""
    term_tokens = tokens.pieces(ascii_lower(F.col("term"))).alias("pieces")
    matches = find_phrases(
        raw, track_terms.select(term_tokens).distinct(), context_words
    )
    term = F.array_join("pieces", " ").alias("term")
    return matches.select(
        term, *POST_KEY, "sentence_nr", "word_nr", "left_words", "right_words"
    )
