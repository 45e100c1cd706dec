"""Reports on term frequency, new and trending terms, and lexicon coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.dates import day_number
from postloom.operators.lexicon import tag_parts_of_speech, with_known_flag
from postloom.operators.ordering import top_per_group
from postloom.operators.terms import (
    post_terms,
    posts_per_term,
    term_counts,
    term_occurrences,
)
from postloom.schemas import DAY, PARTS_OF_SPEECH
from postloom.sources.scratch import materialize


def lexicon_coverage(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count the distinct words and word occurrences covered by the lexicon per day."""
    occurrences = term_occurrences(raw, ["word"])
    words = occurrences.groupBy(DAY, F.col("term").alias("word")).agg(
        F.count("*").alias("uses")
    )
    n_pos_tags = sum(F.col(pos).cast("int") for pos in PARTS_OF_SPEECH)
    by_day = tag_parts_of_speech(words, lexicon).groupBy(DAY)
    return by_day.agg(
        F.count("*").alias("n_words"),
        F.count_if(n_pos_tags > 0).alias("n_known"),
        F.count_if(n_pos_tags > 1).alias("n_ambiguous"),
        F.sum("uses").alias("uses"),
        F.sum(F.when(n_pos_tags > 0, F.col("uses")).otherwise(0)).alias("known_uses"),
    ).withColumn("coverage", F.col("known_uses") / F.col("uses"))


def top_words_by_part_of_speech(
    raw: DataFrame, lexicon: DataFrame, n: int = 20
) -> DataFrame:
    """Return the top ``n`` words per day and part of speech. A word may rank in several groups."""
    words = term_counts(raw, ["word"], by=[DAY]).withColumnRenamed("term", "word")
    tagged = words.join(lexicon.select("word", "pos").distinct(), "word")
    order_by = [F.desc("cnt"), F.desc_nulls_last("rtcnt"), "word"]
    ranked = top_per_group(tagged, [DAY, "pos"], order_by, n)
    return ranked.select(DAY, "pos", "rank", "word", "cnt", "rtcnt")


def trending_terms(
    raw: DataFrame, n: int = 20, min_posts: int = 3, baseline_days: int = 7
) -> DataFrame:
    """Return the top ``n`` trending terms per kind and day.

    ``score`` is the day's add-one smoothed post count divided by its mean over the preceding
    ``baseline_days``. Days with no data are excluded so an outage does not make every term trend.
    """
    day_num = day_number(F.col(DAY))
    next_days = F.explode(F.sequence(day_num + 1, day_num + baseline_days)).alias(
        "number"
    )
    baseline_sizes = (
        raw.select(DAY).distinct().select(next_days).groupBy("number").count()
    )

    lookback = (
        Window.partitionBy("term", "kind")
        .orderBy("number")
        .rangeBetween(-baseline_days, -1)
    )
    n_days = F.col("count")
    trending = (
        _daily_term_counts(raw)
        .withColumn("number", day_num)
        .withColumn("earlier_cnt", F.coalesce(F.sum("cnt").over(lookback), F.lit(0)))
        .filter(F.col("cnt") >= min_posts)
        # Safe to broadcast: one row per calendar day, regardless of data volume.
        .join(F.broadcast(baseline_sizes), "number")
        .withColumn(
            "score", n_days * (F.col("cnt") + 1) / (F.col("earlier_cnt") + n_days)
        )
        .filter(F.col("score") > 1)
    )
    ranked = top_per_group(trending, ["kind", DAY], [F.desc("score"), "term"], n)
    return ranked.select("kind", DAY, "rank", "term", "cnt", "earlier_cnt", "score")


def vocabulary_growth(raw: DataFrame) -> DataFrame:
    """Return the distinct, new, single-post and cumulative term counts per kind and day."""
    first_day = F.min(DAY).over(Window.partitionBy("term", "kind"))
    grouped = (
        _daily_term_counts(raw).withColumn("first_day", first_day).groupBy("kind", DAY)
    )
    return grouped.agg(
        F.count("*").alias("n_terms"),
        F.count_if(F.col("first_day") == F.col(DAY)).alias("n_new"),
        F.count_if(F.col("cnt") == 1).alias("n_single"),
    ).withColumn(
        "n_so_far", F.sum("n_new").over(Window.partitionBy("kind").orderBy(DAY))
    )


def spelling_suggestions(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Suggest the most frequent known word at edit distance 1 for each word not in the lexicon.

    Two words differ by one insertion, deletion or substitution if and only if they share a
    single-wildcard template. A template matches at most one word per possible character, so there
    are no hot join keys.
    """
    word_counts = posts_per_term(raw, "word").withColumnRenamed("term", "word")
    words = materialize(with_known_flag(word_counts, lexicon))
    known = words.filter("known")
    unknown = words.filter(~F.col("known")).select("word", "cnt")

    max_known_length = known.agg(F.max(F.length("word"))).scalar()
    eligible_words = unknown.select("word").filter(
        F.length("word") <= max_known_length + 1
    )
    known_templates = _explode_wildcard_templates(known).select(
        "template", F.col("word").alias("suggestion"), (-F.col("cnt")).alias("rarity")
    )
    candidates = (
        _explode_wildcard_templates(eligible_words)
        .join(known_templates, "template")
        .groupBy("word")
        .agg(F.collect_set(F.struct("rarity", "suggestion")).alias("candidates"))
    )
    best_candidate = F.array_min("candidates")
    return unknown.join(candidates, "word", "left").select(
        "word",
        "cnt",
        F.coalesce(F.array_size("candidates"), F.lit(0))
        .cast("long")
        .alias("n_candidates"),
        best_candidate["suggestion"].alias("suggestion"),
        (-best_candidate["rarity"]).alias("suggestion_cnt"),
    )


def _daily_term_counts(raw: DataFrame) -> DataFrame:
    return post_terms(raw).groupBy("term", "kind", DAY).agg(F.count("*").alias("cnt"))


def _explode_wildcard_templates(words: DataFrame) -> DataFrame:
    """Return one row per ``template``: the word with a ``?`` inserted or replacing a character."""
    edit_index = F.col("cut")
    prefix = F.substring("word", 1, F.shiftright(edit_index, 1))
    suffix = F.substr("word", F.shiftright(edit_index + 1, 1) + 1)
    exploded = words.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), 2 * F.length("word")))
    )
    return exploded.withColumn("template", F.concat(prefix, F.lit("?"), suffix)).drop(
        "cut"
    )
