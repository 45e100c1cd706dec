"""Part-of-speech prediction for words missing from the lexicon."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions import tokens
from postloom.functions.arrays import explode_named, word_at
from postloom.functions.cleaners import normalize
from postloom.operators.joins import join_lookup
from postloom.operators.lexicon import tag_parts_of_speech, word_classes
from postloom.schemas import PARTS_OF_SPEECH
from postloom.sources.scratch import materialize

_ENDING_LENGTHS = (1, 2, 3, 4)

# Pseudocount added to each feature, distributed according to the class priors.
_SMOOTHING = 4.0


def extract_word_features(raw: DataFrame) -> DataFrame:
    """Return the distinct features of each ``word`` as ``family`` and ``value`` pairs.

    The families are suffixes, such as "ending 2", and the previous and next word or sentence boundary.
    """
    position = F.col("position")
    sentences = raw.select(
        F.explode(tokens.sentences(normalize(F.col("mess")))).alias("sentence")
    )
    neighbours = {
        "before": word_at("words", position - 1),
        "after": word_at("words", position + 1),
    }
    contexts = materialize(
        sentences.select(F.split("sentence", " ").alias("words"))
        .select("words", F.posexplode("words").alias("position", "word"))
        .select("word", explode_named(neighbours).alias("family", "value"))
        .distinct()
    )
    suffixes = {f"ending {n}": F.substring("word", -n, n) for n in _ENDING_LENGTHS}
    words = contexts.select("word").distinct()
    return contexts.union(words.select("word", explode_named(suffixes)))


def predict_word_classes(features: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Predict a ``guess`` for each ``word`` with naive Bayes, using the lexicon as training labels.

    Scores are averaged within each feature family so that a frequent word's thousands of context
    features do not outweigh its suffixes. ``guess`` is null if no input word is in the lexicon.
    """
    class_counts = [F.count_if(pos).alias(pos) for pos in PARTS_OF_SPEECH]
    labelled = join_lookup(features, word_classes(lexicon), "word")
    feature_counts = materialize(
        labelled.groupBy("family", "value").agg(F.count("*").alias("n"), *class_counts)
    )

    # Every word has exactly one suffix of a given length, so this counts each word once.
    suffix_counts = feature_counts.filter(
        F.col("family") == f"ending {_ENDING_LENGTHS[0]}"
    )
    n_words, *totals = suffix_counts.agg(*map(F.sum, ["n", *PARTS_OF_SPEECH])).first()
    if not n_words:
        return features.select(
            "word", F.lit(None).cast("string").alias("guess")
        ).distinct()
    priors = {
        pos: (n + 0.5) / (n_words + 1)
        for pos, n in zip(PARTS_OF_SPEECH, totals, strict=True)
    }

    mean_log_ratios = [
        F.avg(
            F.log((F.col(pos) / prior + _SMOOTHING) / (F.col("n") + _SMOOTHING))
        ).alias(pos)
        for pos, prior in priors.items()
    ]
    per_family = join_lookup(
        features, feature_counts, ["family", "value"], "left"
    ).groupBy("word", "family")
    scores = [
        F.struct(
            (math.log(prior) + F.coalesce(F.sum(pos), F.lit(0.0))).alias("score"),
            F.lit(pos).alias("pos"),
        )
        for pos, prior in priors.items()
    ]
    return (
        per_family.agg(*mean_log_ratios)
        .groupBy("word")
        .agg(F.greatest(*scores)["pos"].alias("guess"))
    )


def predict_parts_of_speech(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Predict the part of speech of unknown words and of a ``held_out`` set of known words.

    The test set is 3/16 of the known words, selected by hash. For those, ``correct`` indicates
    whether the lexicon lists the predicted class.
    """
    in_test_set = F.substring(F.md5("word"), 1, 1).isin(list("012"))
    predictions = predict_word_classes(
        extract_word_features(raw), lexicon.filter(~in_test_set)
    )
    is_known = F.greatest(*PARTS_OF_SPEECH)
    is_correct = F.greatest(
        *[F.col(pos) & F.col("guess").eqNullSafe(pos) for pos in PARTS_OF_SPEECH]
    )
    return (
        tag_parts_of_speech(predictions, lexicon)
        .filter(~is_known | in_test_set)
        .select(
            "word",
            is_known.alias("held_out"),
            "guess",
            F.when(is_known, is_correct).alias("correct"),
        )
    )
