"""Shared helpers for saved searches. Searches are free-form user input and may be malformed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.functions import tokens
from postloom.functions.values import ascii_lower
from postloom.schemas import DAY

SEARCH_KINDS = ("words", "phrase", "pattern", "hashtag")
SCOPE_COLUMNS = ["search_id", "first_day", "last_day"]


def searches_of_kind(searches: DataFrame, kind: str) -> DataFrame:
    """Filter searches by ``kind`` and add their lowercased, tokenized terms as ``pieces``."""
    term_tokens = tokens.pieces(ascii_lower(F.col("terms")))
    return searches.filter(F.col("kind") == kind).select(
        *SCOPE_COLUMNS, "terms", term_tokens.alias("pieces")
    )


def covers_day() -> Column:
    """Check whether a row's day is in its search's inclusive date range. Null means unbounded."""
    day = F.col(DAY)
    return day.between(F.coalesce("first_day", day), F.coalesce("last_day", day))
