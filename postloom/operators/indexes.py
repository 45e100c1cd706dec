"""Daily inverted indexes. See :mod:`postloom.operators.postings` for ``work_digits`` and layouts.

``n_words`` is the number of words in the sentences, if known. It is used only to size tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions import tokens
from postloom.operators.lexicon import tag_parts_of_speech
from postloom.operators.postings import WHOLE, IndexLayout, inverted_index
from postloom.operators.terms import term_occurrences
from postloom.operators.text import (
    explode_hashtags,
    explode_patterns,
    explode_words,
    split_words,
)
from postloom.schemas import (
    DAY,
    HASHTAG_INDEX,
    PATTERN_INDEX,
    POST_KEY,
    TERM_INDEX,
    WORD_INDEX,
)


def word_index(
    sentences: DataFrame,
    lexicon: DataFrame,
    work_digits: int = 1,
    layout: IndexLayout = WHOLE,
    n_words: int = 0,
) -> DataFrame:
    """Build the daily word index with part-of-speech flags, using no stop list or minimum count."""
    entries = layout.entries(
        explode_words(sentences), ["word", DAY], work_digits, n_words
    )
    return tag_parts_of_speech(entries, lexicon).select(layout.schema(WORD_INDEX).names)


def sharded_word_index(
    sentences: DataFrame, shard_digits: int = 1, work_digits: int = 1
) -> DataFrame:
    """Build the daily word index split by ``shard``, the value of the post id's hex prefix."""
    layout = IndexLayout("sharded", shard_digits)
    return layout.entries(explode_words(sentences), [DAY, "word"], work_digits)


def pattern_index(
    sentences: DataFrame,
    work_digits: int = 1,
    layout: IndexLayout = WHOLE,
    n_words: int = 0,
) -> DataFrame:
    """Build the daily trigram index. Trigrams overlap but never cross sentence boundaries."""
    entries = layout.entries(
        explode_patterns(sentences), ["pattern", DAY], work_digits, n_words
    )
    return split_words(entries, "pattern").select(layout.schema(PATTERN_INDEX).names)


def hashtag_index(
    raw: DataFrame, work_digits: int = 1, layout: IndexLayout = WHOLE
) -> DataFrame:
    """Build the case-sensitive daily hashtag index, including posts whose cleaned text is empty."""
    entries = layout.entries(explode_hashtags(raw), ["word", DAY], work_digits)
    return entries.select(layout.schema(HASHTAG_INDEX).names)


def term_index(raw: DataFrame, work_digits: int = 1) -> DataFrame:
    """Build a combined word, pattern and hashtag index, keyed by term, kind and day."""
    entries = inverted_index(
        term_occurrences(raw), ["term", "kind", DAY], work_digits=work_digits
    )
    return entries.select(TERM_INDEX.names)


def mention_index(
    raw: DataFrame, work_digits: int = 1, layout: IndexLayout = WHOLE
) -> DataFrame:
    """Build the daily index of lowercased account mentions, extracted from the uncleaned text."""
    account = F.explode(tokens.extract_mentions(F.col("mess"))).alias("account")
    mentions = raw.select(*POST_KEY, "rtcnt", account).withColumn(
        "account", F.lower("account")
    )
    return layout.entries(mentions, [DAY, "account"], work_digits)


def origin_index(
    raw: DataFrame, work_digits: int = 1, layout: IndexLayout = WHOLE
) -> DataFrame:
    """Build the daily index of posts by country and time zone."""
    return layout.entries(raw, [DAY, "place", "usertz"], work_digits)
