"""Reports on collocations and part-of-speech patterns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions import tokens
from postloom.operators.joins import join_lookup
from postloom.operators.lexicon import word_classes
from postloom.operators.ordering import top_per_group
from postloom.operators.posts import post_texts
from postloom.operators.terms import term_counts
from postloom.operators.text import split_words
from postloom.schemas import PARTS_OF_SPEECH, PATTERN_WORDS
from postloom.sources.scratch import materialize


def count_bigrams(texts: DataFrame) -> DataFrame:
    """Count the occurrences (``uses``) of each bigram (``first``, ``second``) in cleaned text."""
    bigrams = texts.select(F.explode(tokens.ngrams(F.col("text"), 2)).alias("pair"))
    counts = bigrams.groupBy("pair").agg(F.count("*").alias("uses"))
    return split_words(counts, "pair", ["first", "second"])


def collocations(raw: DataFrame, min_count: int = 5) -> DataFrame:
    """Return bigrams with their ``lift``, the ratio of observed to expected frequency."""
    bigrams = materialize(count_bigrams(post_texts(raw)))
    total = bigrams.agg(F.sum("uses")).scalar()
    scored = bigrams.filter(F.col("uses") >= min_count)
    for key in ("first", "second"):
        marginals = bigrams.groupBy(key).agg(
            F.sum("uses").cast("double").alias(f"as_{key}")
        )
        scored = join_lookup(scored, marginals, key)
    lift = (
        F.col("uses").cast("double") * total / (F.col("as_first") * F.col("as_second"))
    )
    return scored.select("first", "second", "uses", lift.alias("lift"))


def noun_descriptions(raw: DataFrame, lexicon: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` adjectives that directly precede each noun, ranked by post count."""
    pair = F.explode(F.array_distinct(tokens.ngrams(F.col("text"), 2))).alias("pair")
    pairs = split_words(
        post_texts(raw, "rtcnt").select(pair, "rtcnt"), "pair", ["adj", "noun"]
    )
    for pos in ("adj", "noun"):
        pos_words = lexicon.filter(F.col("pos") == pos).select(F.col("word").alias(pos))
        pairs = join_lookup(pairs, pos_words, pos, "left_semi")
    counts = pairs.groupBy("noun", F.col("adj").alias("adjective")).agg(
        F.count("*").alias("cnt"), F.sum("rtcnt").alias("rtcnt")
    )
    ranked = top_per_group(counts, ["noun"], [F.desc("cnt"), "adjective"], n)
    return ranked.select("noun", "rank", "adjective", "cnt", "rtcnt")


def pattern_shapes(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Group patterns by part-of-speech sequence, with the most frequent pattern as ``example``.

    Words with several parts of speech get a combined label such as ``adj+noun``. Words with none
    are labelled ``unknown``.
    """
    label = F.concat_ws("+", *[F.when(F.col(pos), pos) for pos in PARTS_OF_SPEECH])
    pos_flags = word_classes(lexicon)
    pos_cols = [f"{word_col}_pos" for word_col in PATTERN_WORDS]

    patterns = term_counts(raw, ["pattern"], by=[])
    labelled = split_words(patterns.withColumn("words", F.col("term")), "words")
    for word_col, pos_col in zip(PATTERN_WORDS, pos_cols, strict=True):
        labels = pos_flags.select(F.col("word").alias(word_col), label.alias(pos_col))
        labelled = join_lookup(labelled, labels, word_col, "left")
    return (
        labelled.fillna("unknown", pos_cols)
        .groupBy(pos_cols)
        .agg(
            F.count("*").alias("n_patterns"),
            F.sum("cnt").alias("cnt"),
            F.sum("rtcnt").alias("rtcnt"),
            F.min(F.struct(-F.col("cnt"), "term"))["term"].alias("example"),
        )
    )
