"""A second-order Markov chain built from the three-word patterns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.execution import union_all
from postloom.operators.joins import can_broadcast, join_lookup
from postloom.operators.ordering import rank_by_count
from postloom.operators.posts import post_texts
from postloom.operators.terms import posts_per_term
from postloom.operators.text import split_words
from postloom.sources.scratch import ScratchTables, materialize

_SENTENCE_START_PATTERN = r"(?:^|\.) ?([^ .]++ [^ .]++)"


def next_word_table(raw: DataFrame) -> DataFrame:
    """Return each pattern's post count and the ``probability`` and ``rank`` of its last word."""
    patterns = split_words(posts_per_term(raw, "pattern"), "term")
    ranked = rank_by_count(patterns, ["first", "second"], count="cnt", label="last")
    probability = (F.col("cnt") / F.col("total")).alias("probability")
    return ranked.select(*patterns.columns, probability, "rank")


def markov_sentences(
    raw: DataFrame, min_posts: int = 5, max_words: int = 20
) -> DataFrame:
    """Generate a sentence from each frequent opening by greedily choosing the likeliest next word.

    All sentences are extended together, with one join per word. ``probability`` is the product of
    a sentence's transition probabilities.
    """
    openings = F.array_distinct(
        F.regexp_extract_all("text", F.lit(_SENTENCE_START_PATTERN))
    )
    counts = (
        post_texts(raw)
        .select(F.explode(openings).alias("opening"))
        .groupBy("opening")
        .count()
    )
    sentences = counts.filter(F.col("count") >= min_posts).select(
        "opening", F.col("opening").alias("sentence"), F.lit(1.0).alias("probability")
    )
    with ScratchTables() as scratch:
        transitions = scratch.store(
            _most_likely_next_words(posts_per_term(raw, "pattern"))
        )
        sentences = checkpoint = scratch.store(sentences)
        if not can_broadcast(transitions):
            contexts = sentences.select(F.col("opening").alias("context"))
            transitions = _reachable_transitions(
                transitions, contexts, max_words - 2, scratch
            )
        for _ in range(max_words - 2):
            # Sentences tend to converge on the same few words, which skews the join key.
            with_context = sentences.withColumn(
                "context", F.substring_index("sentence", " ", -2)
            )
            sentences = join_lookup(
                with_context, transitions, "context", "left"
            ).select(
                "opening",
                F.concat_ws(" ", "sentence", "follower").alias("sentence"),
                (F.col("probability") * F.coalesce("chance", F.lit(1.0))).alias(
                    "probability"
                ),
            )
            if not can_broadcast(transitions):
                # Materialize because the next salted join reads its input twice.
                sentences = checkpoint = scratch.replace(checkpoint, sentences)
        sentences = materialize(sentences)
    n_words = F.size(F.split("sentence", " ")).alias("n_words")
    result = sentences.select("opening", "sentence", n_words, "probability")
    return split_words(result, "opening", ["first", "second"])


def _reachable_transitions(
    transitions: DataFrame, contexts: DataFrame, max_steps: int, scratch: ScratchTables
) -> DataFrame:
    """Materialize the small subset of transitions reachable from ``contexts`` in ``max_steps``.

    This breadth-first search deduplicates converging paths. The frontier soon becomes small enough
    to broadcast, after which the transitions are scanned without a shuffle.
    """
    next_context = F.concat_ws(" ", F.substring_index("context", " ", -1), "follower")
    with ScratchTables() as search_scratch:
        edges = [transitions.limit(0)]
        visited = [contexts]
        for _ in range(max_steps):
            # The join key is unique on both sides, so there is no skew.
            edges.append(
                search_scratch.store(
                    transitions.join(visited[-1], "context", "left_semi")
                )
            )
            reached = edges[-1].select(next_context.alias("context")).distinct()
            frontier = reached.join(
                union_all(visited).hint("merge"), "context", "left_anti"
            )
            visited.append(search_scratch.store(frontier))
            if visited[-1].isEmpty():
                break
        return scratch.store(union_all(edges))


def _most_likely_next_words(patterns: DataFrame) -> DataFrame:
    """Return the most frequent next word and its probability for each two-word ``context``."""
    candidate = F.struct(
        -F.col("cnt"), F.substring_index("term", " ", -1).alias("word")
    )
    return patterns.groupBy(F.substring_index("term", " ", 2).alias("context")).agg(
        F.min(candidate)["word"].alias("follower"),
        (F.max("cnt") / F.sum("cnt")).alias("chance"),
    )
