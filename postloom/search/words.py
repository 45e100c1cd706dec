"""Word searches such as ``big data -spark``, in which a leading minus excludes a word."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.execution import repartition_by_keys, input_bytes, create_literal_df
from postloom.functions import tokens
from postloom.operators.joins import join_lookup
from postloom.operators.ordering import top_per_group
from postloom.operators.posts import post_texts
from postloom.schemas import POST_KEY
from postloom.search.saved import SCOPE_COLUMNS, covers_day, searches_of_kind
from postloom.sources.scratch import materialize

# Sentinel token added to every non-empty post. It cannot collide with a query or index term
# because those never contain spaces.
_ANY_WORD = "any word"

# This many bytes of a stored index reference at most a million posts.
_INDEX_BYTES_PER_TASK = 16 << 20


def searched_words(searches: DataFrame) -> DataFrame:
    """Return one row per search and distinct term, with ``word``, ``wanted`` and ``n_wanted``."""
    distinct_tokens = F.array_distinct("pieces")
    token = F.col("piece")
    n_required = F.size(F.filter(distinct_tokens, lambda term: ~term.startswith("-")))
    is_required = ~token.startswith("-")
    word = F.when(is_required, token).otherwise(F.substr(token, F.lit(2)))
    return (
        searches_of_kind(searches, "words")
        .select(
            *SCOPE_COLUMNS,
            n_required.alias("n_wanted"),
            F.explode(distinct_tokens).alias("piece")
        )
        .select(
            *SCOPE_COLUMNS, "n_wanted", is_required.alias("wanted"), word.alias("word")
        )
    )


def search_words(postings: DataFrame, searches: DataFrame) -> DataFrame:
    """Return posts with all required words and no excluded words for each search.

    ``postings`` has one row per post and ``word``, as in the exploded word index. Its other
    columns describe the post and are returned after ``search_id``.

    Matching terms are aggregated once per post, regardless of how many searches use them. Each
    post is then compared only with the searches whose longest required word it contains.
    """
    post_cols = [name for name in postings.columns if name != "word"]
    query_terms = searched_words(searches)
    is_required = F.col("wanted")
    queries = query_terms.groupBy(*SCOPE_COLUMNS).agg(
        F.max(F.when(is_required, F.struct(F.length("word"), "word")))["word"].alias(
            "word"
        ),
        F.collect_set(F.when(is_required, F.col("word"))).alias("all_of"),
        F.collect_set(F.when(~is_required, F.col("word"))).alias("none_of"),
    )
    filtered = join_lookup(
        postings, query_terms.select("word").distinct(), "word", "left_semi"
    )
    repartitioned = repartition_by_keys(
        filtered, post_cols, input_bytes(postings) // _INDEX_BYTES_PER_TASK
    )
    post_terms = repartitioned.groupBy(*post_cols).agg(
        F.collect_list("word").alias("held")
    )
    candidates = join_lookup(
        post_terms.withColumn("word", F.explode("held")), queries, "word"
    )
    is_match = (F.size(F.array_except("all_of", "held")) == 0) & ~F.arrays_overlap(
        "none_of", "held"
    )
    return candidates.filter(covers_day() & is_match).select("search_id", *post_cols)


def search_ranked(
    raw: DataFrame, searches: DataFrame, n: int = 10, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return the top ``n`` posts per search by BM25 ``score``, omitting those with excluded words.

    Document frequencies and mean length are computed over all non-empty posts, regardless of day.
    """
    query_terms = searched_words(searches)
    frequencies = materialize(_frequencies(raw, query_terms))
    term_stats = frequencies.groupBy("word").agg(
        F.count("*").alias("posts"), F.avg("length").alias("mean_length")
    )
    term_stats = materialize(term_stats)
    corpus_stats = term_stats.filter(F.col("word") == _ANY_WORD).first()
    n_posts, mean_length = (
        (corpus_stats.posts, corpus_stats.mean_length) if corpus_stats else (0, 1.0)
    )

    doc_freq, tf = F.col("posts"), F.col("uses")
    idf = F.log(1 + (n_posts - doc_freq + 0.5) / (doc_freq + 0.5))
    tf_weight = (k1 + 1) * tf / (tf + k1 * (1 - b + b * F.col("length") / mean_length))
    weighted = join_lookup(frequencies, term_stats, "word").withColumn(
        "part", idf * tf_weight
    )
    scores = (
        join_lookup(weighted, query_terms, "word")
        .filter(covers_day())
        .groupBy("search_id", *POST_KEY)
        .agg(F.sum("part").alias("score"), F.bool_and("wanted").alias("allowed"))
        .filter("allowed")
    )
    # Round so that scores differing only by floating-point summation order are treated as ties.
    ranked = top_per_group(
        scores, ["search_id"], [F.round("score", 9).desc(), *POST_KEY], n
    )
    return ranked.select("search_id", "rank", *POST_KEY, "score")


def _frequencies(raw: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Compute post ``length`` and frequency (``uses``) per post and query term or ``_ANY_WORD``."""
    with_sentinel = F.when(F.size("words") > 0, F.array_append("words", _ANY_WORD))
    occurrences = (
        post_texts(raw)
        .select(*POST_KEY, tokens.words(F.col("text")).alias("words"))
        .select(
            *POST_KEY,
            F.size("words").alias("length"),
            F.explode(with_sentinel).alias("word")
        )
    )
    sentinel_df = create_literal_df(raw.sparkSession, [[_ANY_WORD]], "word string")
    filtered = join_lookup(
        occurrences, query_terms.select("word").union(sentinel_df), "word", "left_semi"
    )
    return filtered.groupBy(*POST_KEY, "length", "word").agg(F.count("*").alias("uses"))
