"""Search the published indexes so that only posts in matching posting lists are processed.

Day partitions outside every search's date range are pruned. Index files are sorted by term, so
predicate pushdown on the search terms skips most row groups. Raw partitions with no hits are
not read.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.joins import filter_by_keys
from postloom.operators.postings import explode_postings
from postloom.operators.posts import distinct_posts
from postloom.schemas import DAY, PATTERN_WORDS, POST_KEY
from postloom.search.hashtags import search_hashtag_posts, searched_tags
from postloom.search.patterns import ANY_WORD, pattern_searches, search_patterns
from postloom.search.phrases import search_phrase
from postloom.search.saved import covers_day
from postloom.search.words import search_words, searched_words
from postloom.sources.scratch import materialize
from postloom.sources.tables import PartitionedTable
from postloom.sources.warehouse import (
    HASHTAG_INDEX,
    PATTERN_INDEX,
    WORD_INDEX,
    Warehouse,
)

# Above this many words, an IN filter matches nearly every row group, so rely on the join alone.
_MOST_WORDS_IN_FILTER = 2_000


@dataclass(frozen=True)
class PublishedSearch:
    """Runs searches against the published indexes. Each search method handles its own kind."""

    raw: PartitionedTable
    warehouse: Warehouse
    days: Sequence[str] | None = None

    def words(self, searches: DataFrame) -> DataFrame:
        """Return the posts matching each word search, with their author and repost count."""
        hits = materialize(self._word_hits(searches))
        posts = distinct_posts(self._rows_of(hits), "name", "rtcnt")
        return hits.join(posts, POST_KEY).select("search_id", *posts.columns)

    def phrase(self, searches: DataFrame) -> DataFrame:
        """Return the posts containing each phrase. Only posts with all its words are cleaned."""
        phrases = searches.filter(F.col("kind") == "phrase")
        candidates = materialize(
            self._word_hits(phrases.withColumn("kind", F.lit("words")))
        )
        return search_phrase(self._rows_of(candidates), phrases)

    def pattern(self, searches: DataFrame) -> DataFrame:
        """Return the most frequent trigrams matching each pattern search."""
        queries = pattern_searches(searches)
        entries = self._covered_entries(PATTERN_INDEX, queries)
        for pos, column in enumerate(PATTERN_WORDS):
            words = _collect_distinct_if_small(queries.select(F.col("pieces")[pos]))
            if words is not None and ANY_WORD not in words:
                entries = entries.filter(F.col(column).isin(words))
        return search_patterns(entries, searches)

    def hashtag(self, searches: DataFrame) -> DataFrame:
        """Return the most reposted posts for each hashtag search."""
        candidates = materialize(self.postings(HASHTAG_INDEX, searched_tags(searches)))
        return search_hashtag_posts(self._rows_of(candidates), searches)

    def postings(self, index: str, queries: DataFrame) -> DataFrame:
        """Look up an index's postings for rows of ``word``, ``first_day`` and ``last_day``."""
        self.warehouse.layout.require_lists("a search for posts")
        entries = self._covered_entries(index, queries).select(DAY, "word", "id")
        words = _collect_distinct_if_small(queries.select("word"))
        if words is None:
            return explode_postings(
                entries.join(queries.select("word"), "word", "left_semi")
            )
        return explode_postings(entries.filter(F.col("word").isin(words)))

    def _word_hits(self, searches: DataFrame) -> DataFrame:
        return search_words(
            self.postings(WORD_INDEX, searched_words(searches)), searches
        )

    def _covered_entries(self, index: str, queries: DataFrame) -> DataFrame:
        table = self.warehouse.tables[index]
        available_days = F.lit(
            list(table.partitions() if self.days is None else self.days)
        )
        bounds = queries.select("first_day", "last_day")
        days = bounds.withColumn(
            DAY, F.explode(available_days.cast("array<string>"))
        ).filter(covers_day())
        return table.read(table.partitions_of(days))

    def _rows_of(self, posts: DataFrame) -> DataFrame:
        raw_df = self.raw.read(self.raw.partitions_of(posts))
        return filter_by_keys(raw_df, posts.select(POST_KEY))


def _collect_distinct_if_small(df: DataFrame) -> list[str] | None:
    """Collect a one-column DataFrame's distinct non-null values, or ``None`` if over the limit."""
    values = [
        value for (value,) in df.dropna().distinct().take(_MOST_WORDS_IN_FILTER + 1)
    ]
    return sorted(values) if len(values) <= _MOST_WORDS_IN_FILTER else None
