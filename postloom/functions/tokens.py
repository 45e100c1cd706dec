"""Tokenize text into arrays, preserving order and duplicates. Null input returns null.

Each function is a single regex scan, so it supports whole-stage code generation, unlike
higher-order array functions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postloom.functions.cleaners import ACCOUNT_NAME
from postloom.schemas import PATTERN_WORDS

_WORD_PATTERN = "[^ .]+"


def _extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def sentences(text: Column) -> Column:
    """Split text on dots, trimming surrounding spaces and dropping empty sentences."""
    return _extract_matches(text, "[^ .](?:[^.]*[^ .])?")


def words(text: Column) -> Column:
    """Split cleaned text, or one of its sentences, into words."""
    return _extract_matches(text, _WORD_PATTERN)


def ngrams(text: Column, n: int) -> Column:
    """Extract word n-grams from cleaned text as strings, without crossing sentence boundaries."""
    ngram_pattern = " ".join([_WORD_PATTERN] * n)
    return _extract_matches(
        text, f"(?<![^ .])(?=({ngram_pattern})){_WORD_PATTERN} ?", group=1
    )


def patterns(text: Column) -> Column:
    """Extract overlapping three-word patterns (trigrams) from cleaned text."""
    return ngrams(text, len(PATTERN_WORDS))


def hashtags(tag_list: Column) -> Column:
    """Extract tags from the raw ``hash`` column, preserving case."""
    # Tags are delimited by a space, double quote, comma, parenthesis or asterisk.
    return _extract_matches(tag_list, '[^ ",()*]+')


def extract_mentions(text: Column) -> Column:
    """Extract the account names following ``@`` in raw text, preserving case."""
    return _extract_matches(text, f"@({ACCOUNT_NAME})", group=1)


def pieces(text: Column) -> Column:
    """Split user-entered text on spaces, dropping empty tokens."""
    return _extract_matches(text, "[^ ]+")
