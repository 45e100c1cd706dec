"""Calibrated toxicity scoring with gradient-boosted trees over dense features.

The seed list covers only one language, so the lexicon is extended with words and stems associated
with the toxic examples. To avoid target leakage, training features use out-of-fold lexicons and
calibration uses out-of-fold predictions. The model size is bounded, so the corpus is scored in a
single pass without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.llm.batches import (
    sliced_udf,
    iter_batch_slices,
    struct_array,
    encode_utf8,
    with_struct_fields,
)
from postloom.llm.boosting import BoostedTrees, IsotonicCurve
from postloom.llm.toxic_features import (
    FEATURE_SCHEMA,
    STRENGTH_TIERS,
    TermMatches,
    Lexicon,
    count_terms,
    describe,
    normalise_words,
)
from postloom.llm.training import sample_labelled_docs
from postloom.sources.scratch import ScratchTables

# Common English insults.
INSULTS = tuple("""
    asshole bastard bitch clown creep cretin disgusting dumb dumbass fool freak fuck fucking
    garbage idiot idiots imbecile jerk loser losers moron morons pathetic scum scumbag shit stupid
    trash ugly vile worthless
    """.split())

Counts = TypeVar("Counts", np.ndarray, Column)

_FOLDS = 5
_PRIOR_TEXTS = 2
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier, as returned by :func:`fit_toxicity_model`."""

    terms: pa.Array
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCurve


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    insults: Sequence[str] = INSULTS,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
    n_trees: int = 60,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``label`` (1 for toxic).

    Uses at most ``max_examples`` untruncated texts. Terms are counted in Spark; the driver collects
    the ``max_terms`` strongest and the examples' features. With no examples, every score is 0.5.
    """
    seed_terms = set(normalise_words(pa.array(insults, pa.string()))[0].to_pylist()) - {
        ""
    }
    with ScratchTables() as scratch:
        sample = sample_labelled_docs(
            docs, labels, {"text": encode_utf8("text")}, max_examples
        )
        sample = sample.withColumn("fold", F.pmod(F.hash("doc_id"), F.lit(_FOLDS)))
        sample = scratch.store(sample.sortWithinPartitions("fold"))
        vocabulary = sorted(seed_terms | _select_lexicon_terms(sample, max_terms))
        terms = pa.array(vocabulary, pa.string())
        features_col = sliced_udf(
            partial(describe, terms=terms), FEATURE_SCHEMA, _SLICE_BYTES
        )("text")
        examples = sample.withColumn("text", features_col).toArrow().sort_by("doc_id")
    matches = TermMatches.of(examples["text"].combine_chunks())
    is_toxic = examples["label"].to_numpy() == 1
    is_stem = np.array([term.endswith("*") for term in vocabulary], bool)
    is_seed = np.array([term in seed_terms for term in vocabulary], bool)

    def fit_lexicon(train_mask: np.ndarray) -> Lexicon:
        n_texts, n_toxic = (
            np.bincount(
                matches.terms[np.repeat(mask, matches.lengths)],
                minlength=len(vocabulary),
            )
            for mask in (train_mask, train_mask & is_toxic)
        )
        strengths = _term_strength(
            n_toxic, n_texts, is_toxic[train_mask].sum(), train_mask.sum()
        )
        return Lexicon(strengths, is_stem, is_seed)

    fold_masks = [examples["fold"].to_numpy() == fold for fold in range(_FOLDS)]
    features = sum(
        fit_lexicon(~mask).features(matches) * mask[:, None] for mask in fold_masks
    )
    margins = np.zeros(len(is_toxic))
    for mask in fold_masks:
        trees = BoostedTrees.fit(features[~mask], is_toxic[~mask], n_trees, depth)
        margins[mask] = trees.margins(features[mask])
    return ToxicityModel(
        terms,
        fit_lexicon(np.ones_like(is_toxic)),
        BoostedTrees.fit(features, is_toxic, n_trees, depth),
        IsotonicCurve.fit(margins, is_toxic),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the calibrated probability that a row's full ``text`` is toxic.

    Null text is scored as an empty string. Identical texts get exactly the same score, as do all
    texts on the same step of the calibration curve. Empty input produces an empty result.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        features = model.lexicon.features(TermMatches.of(describe(texts, model.terms)))
        return struct_array(score=model.calibration(model.trees.margins(features)))

    return with_struct_fields(
        docs, sliced_udf(score_batch, "score double", _SLICE_BYTES)(encode_utf8("text"))
    )


def _term_strength(
    n_toxic: Counts, n_texts: Counts, total_toxic: int, total_texts: int
) -> Counts:
    """Return a term's smoothed toxic rate, rescaled so the base rate is 0 and always toxic is 1."""
    base_rate = (total_toxic + 0.5) / (total_texts + 1)
    toxic_rate = (n_toxic + _PRIOR_TEXTS * base_rate) / (n_texts + _PRIOR_TEXTS)
    return (toxic_rate - base_rate) / (1 - base_rate)


def _select_lexicon_terms(sample: DataFrame, max_terms: int) -> set[str]:
    """Select the strongest terms that qualify on the full sample or with any one fold held out."""
    fold_totals = sample.groupBy("fold").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("texts")
    )
    fold_totals = fold_totals.collect()

    def out_of_fold_strength(fold: int) -> Column:
        columns = ("toxic", "texts")
        term_counts = [
            F.sum(F.when(F.col("fold") != fold, F.col(name))) for name in columns
        ]
        totals = [
            sum(row[name] for row in fold_totals if row.fold != fold)
            for name in columns
        ]
        return _term_strength(*term_counts, *totals)

    counts = sample.mapInArrow(
        _count_terms, "term string, texts long, toxic long, fold int"
    )
    strength = F.greatest(*map(out_of_fold_strength, range(-1, _FOLDS))).alias(
        "strength"
    )
    terms = (
        counts.groupBy("term")
        .agg(strength)
        .filter(F.col("strength") >= STRENGTH_TIERS[0])
    )
    return {
        row.term for row in terms.orderBy(F.desc("strength"), "term").take(max_terms)
    }


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[part]
        for batch in batches
        for part in iter_batch_slices(batch["text"], _SLICE_BYTES)
    ):
        for fold in chunk["fold"].unique():
            examples = chunk.filter(pc.equal(chunk["fold"], fold))
            counts = count_terms(examples["text"], examples["label"].to_numpy())
            yield from counts.append_column(
                "fold", pa.repeat(fold, len(counts))
            ).to_batches()
