"""Trigram wildcard searches such as ``big * is``, where ``*`` matches any word."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.joins import join_lookup
from postloom.operators.ordering import top_per_group
from postloom.schemas import PATTERN_WORDS
from postloom.search.saved import SCOPE_COLUMNS, covers_day, searches_of_kind

ANY_WORD = "*"


def pattern_searches(searches: DataFrame) -> DataFrame:
    """Return the pattern searches with exactly three tokens in ``pieces``."""
    return searches_of_kind(searches, "pattern").filter(
        F.size("pieces") == len(PATTERN_WORDS)
    )


def search_patterns(entries: DataFrame, searches: DataFrame, n: int = 10) -> DataFrame:
    """Return each search's top ``n`` matching trigrams by post count within its date range.

    ``entries`` holds pattern index rows; their posting lists are not read. There are only eight
    possible wildcard masks. Applying each mask in use to every entry turns the wildcard match
    into an equi-join.
    """
    valid_searches = pattern_searches(searches)
    wildcard_flags = [
        F.col("pieces")[pos] == ANY_WORD for pos in range(len(PATTERN_WORDS))
    ]
    templates = [
        F.concat_ws(
            " ",
            *[F.lit(ANY_WORD) if mask[i] else w for i, w in enumerate(PATTERN_WORDS)]
        )
        for mask in valid_searches.select(wildcard_flags).distinct().collect()
    ]
    candidates = entries.drop("id").withColumn(
        "template", F.explode(F.array(*templates).cast("array<string>"))
    )
    queries = valid_searches.select(
        *SCOPE_COLUMNS, F.array_join("pieces", " ").alias("template")
    )
    totals = (
        join_lookup(candidates, queries, "template")
        .filter(covers_day())
        .groupBy("search_id", *PATTERN_WORDS)
        .agg(F.sum("cnt").alias("cnt"), F.sum("rtcnt").alias("rtcnt"))
    )
    ranked = top_per_group(totals, ["search_id"], [F.desc("cnt"), *PATTERN_WORDS], n)
    return ranked.select("search_id", "rank", *PATTERN_WORDS, "cnt", "rtcnt")
