"""Case-sensitive searches for a single hashtag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.joins import join_lookup
from postloom.operators.ordering import top_per_group
from postloom.operators.text import explode_hashtags
from postloom.schemas import POST_KEY
from postloom.search.saved import SCOPE_COLUMNS, covers_day, searches_of_kind

_POST_COLUMNS = [*POST_KEY, "name", "rtcnt", "mess"]


def searched_tags(searches: DataFrame) -> DataFrame:
    """Return each hashtag search with its tag in the ``word`` column."""
    return searches_of_kind(searches, "hashtag").select(
        *SCOPE_COLUMNS, F.trim("terms").alias("word")
    )


def search_hashtag_posts(raw: DataFrame, searches: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most reposted posts per search, with its total hit count in ``n_hits``."""
    postings = explode_hashtags(raw.select(*_POST_COLUMNS, "hash"))
    matches = join_lookup(postings, searched_tags(searches), "word").filter(
        covers_day()
    )
    hits = matches.select("search_id", *_POST_COLUMNS).distinct()
    hit_counts = hits.groupBy("search_id").agg(F.count("*").alias("n_hits"))
    top_posts = top_per_group(
        hits, ["search_id"], [F.desc_nulls_last("rtcnt"), *POST_KEY], n
    )
    return top_posts.join(hit_counts, "search_id").select(
        "search_id", "rank", *_POST_COLUMNS, "n_hits"
    )
