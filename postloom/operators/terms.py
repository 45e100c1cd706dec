"""Extract words, patterns and hashtags into common ``kind`` and ``term`` columns.

A pattern's term is its three words joined by spaces. The raw rows are read and cleaned once,
regardless of how many kinds are requested.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions import tokens
from postloom.functions.arrays import explode_named
from postloom.functions.cleaners import normalize
from postloom.operators.posts import distinct_posts_with_counts, distinct_posts
from postloom.schemas import DAY, POST_KEY

_TOKENIZERS = {
    "word": tokens.words,
    "pattern": tokens.patterns,
    "hashtag": tokens.hashtags,
}
_SOURCES = {"word": "mess", "pattern": "mess", "hashtag": "hash"}
KINDS = tuple(_TOKENIZERS)


def term_occurrences(raw: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Return one row per term occurrence in each raw row: yymmdd, id, rtcnt, kind, term."""
    term_lists = _term_lists(raw.select(*POST_KEY, "rtcnt", *_sources(kinds)), kinds)
    return term_lists.withColumn("term", F.explode("terms")).drop("terms")


def post_terms(raw: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Return one row per post and distinct term: yymmdd, id, kind, term."""
    term_lists = _term_lists(distinct_posts(raw, *_sources(kinds)), kinds)
    return term_lists.withColumn("term", F.explode(F.array_distinct("terms"))).drop(
        "terms"
    )


def posts_per_term(raw: DataFrame, kind: str) -> DataFrame:
    """Return each ``term`` of the given kind with its post count across all days in ``cnt``."""
    return post_terms(raw, [kind]).groupBy("term").agg(F.count("*").alias("cnt"))


def term_counts(
    raw: DataFrame, kinds: Sequence[str] = KINDS, by: Sequence[str] = ("kind", DAY)
) -> DataFrame:
    """Compute the index metrics per ``by`` and ``term`` without building posting lists.

    ``cnt`` counts distinct posts. ``uses`` counts, and ``rtcnt`` sums over, every occurrence,
    including redeliveries. Ids are not shuffled with the terms, so a day can be of any size.
    """
    posts = distinct_posts_with_counts(raw, "rtcnt", *_sources(kinds))
    sorted_terms = _term_lists(posts, kinds).withColumn("terms", F.sort_array("terms"))
    # posexplode_outer stops Spark from inferring a non-empty filter that would repeat the sort.
    occurrences = sorted_terms.select(
        "*", F.posexplode_outer("terms").alias("position", "term")
    )
    is_first_in_post = ~F.get("terms", F.col("position") - 1).eqNullSafe(F.col("term"))
    return (
        occurrences.filter(F.col("term").isNotNull())
        .groupBy(*by, "term")
        .agg(
            F.count_if(is_first_in_post).alias("cnt"),
            F.sum("copies").alias("uses"),
            F.sum(F.col("copies") * F.col("rtcnt")).alias("rtcnt"),
        )
    )


def _sources(kinds: Sequence[str]) -> list[str]:
    return sorted({_SOURCES[kind] for kind in kinds})


def _term_lists(df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Replace ``mess`` and ``hash`` with one row per ``kind``, holding the array of ``terms``."""
    if "mess" in df.columns:
        df = df.withColumn("mess", normalize(F.col("mess")))
    terms_by_kind = {kind: _TOKENIZERS[kind](F.col(_SOURCES[kind])) for kind in kinds}
    return df.select("*", explode_named(terms_by_kind).alias("kind", "terms")).drop(
        *_sources(kinds)
    )
