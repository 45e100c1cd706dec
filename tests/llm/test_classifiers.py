"""Tests for the quality and toxicity classifiers. All junk text and insults are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postloom.llm.boosting import BoostedTrees, IsotonicCurve
from postloom.llm.factorisation import FactorisationMachine, SparseRows
from postloom.llm.quality_classifier import fit_quality_model, score_quality
from postloom.llm.toxic_features import TermMatches, describe, normalise_words
from postloom.llm.toxicity import fit_toxicity_model, score_toxicity
from postloom.llm.training import sample_labelled_docs
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

LABELLED_DOCS_SCHEMA = "doc_id long, text string, label int"
CLASSIFIERS = [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)]


def compute_holdout_accuracy(spark, rows, fit, score) -> float:
    docs_df = make_df(spark, rows, LABELLED_DOCS_SCHEMA)
    model = fit(docs_df, docs_df.filter("doc_id % 3 > 0"))
    is_correct = (F.col("score") >= 0.5) == (F.col("label") == 1)
    return (
        score(docs_df.filter("doc_id % 3 = 0"), model)
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
    )


def test_sum_of_squares_identity_matches_pairwise_interactions():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(0.5, rng.normal(size=9), rng.normal(size=(9, 3)))
    features = np.array([0, 3, 4, 8, 2])
    values = rng.normal(size=5)
    pairwise_sum = sum(
        model.factors[features[i]] @ model.factors[features[j]] * values[i] * values[j]
        for i, j in combinations(range(4), 2)
    )
    linear = model.weights[features] * values
    margins = model.margins(SparseRows(features, values, np.array([4, 0, 1])))
    assert margins == pytest.approx(
        [0.5 + linear[:4].sum() + pairwise_sum, 0.5, 0.5 + linear[4]]
    )


def test_quality_model_separates_clean_and_corrupted_text(spark):
    rng = random.Random(2)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:30] * 20,
    ]
    rows = []
    for doc_id in range(240):
        text, is_clean = generate_prose(rng, rng.randrange(20, 300)), rng.random() < 0.7
        rows.append(
            (doc_id, text if is_clean else rng.choice(corruptions)(text), int(is_clean))
        )
    assert (
        compute_holdout_accuracy(spark, rows, fit_quality_model, score_quality) >= 0.98
    )


def test_quality_model_learns_text_metadata_interaction(spark):
    rng = random.Random(3)
    rows = []
    for doc_id in range(200):
        is_upper = doc_id % 2 == 0
        kind = rng.choice(["sign", None])
        text = generate_prose(rng, 30)
        rows.append(
            (
                doc_id,
                text.upper() if is_upper else text,
                int(is_upper == (kind == "sign")),
                kind,
            )
        )
    docs_df = make_df(spark, rows, f"{LABELLED_DOCS_SCHEMA}, kind string")
    metadata = [F.col("kind")]
    model = fit_quality_model(docs_df, docs_df.filter("doc_id >= 50"), metadata)
    scored_df = score_quality(docs_df.filter("doc_id < 50"), model, metadata)
    assert all(
        (score >= 0.5) == label
        for score, label in collect_sorted_rows(scored_df, "score", "label")
    )


def test_toxicity_model_detects_out_of_lexicon_and_obfuscated_insults(spark):
    rng = random.Random(4)
    insults = [
        "idiot",
        "ID10T!",
        "m.o.r.o.n",
        "grublex",
        "snarfoz",
        "sn@rfoz",
        "wumpig",
    ]
    rows = []
    for doc_id in range(300):
        words = generate_prose(rng, rng.randrange(20, 200)).split()
        is_toxic = rng.random() < 0.25
        for insult in rng.sample(insults, 2 * is_toxic):
            words.insert(rng.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words), int(is_toxic)))
    assert (
        compute_holdout_accuracy(spark, rows, fit_toxicity_model, score_toxicity)
        >= 0.97
    )


def test_normalise_words_removes_and_flags_obfuscation():
    words = [
        "ID10T!",
        "i.d.i.o.t",
        "idiooot",
        "(Fool)",
        "2024",
        "ÉTÉ,",
        "...",
        "😀😀😀",
    ]
    normalised, is_obfuscated = normalise_words(pa.array(words))
    assert normalised.to_pylist() == [
        "idiot",
        "idiot",
        "idiot",
        "fool",
        "2024",
        "été",
        "",
        "😀😀😀",
    ]
    assert is_obfuscated.tolist() == [True] * 3 + [False] * 5


def test_second_person_pronoun_counts_only_within_window_in_same_document():
    texts = [b"You a b c fool", b"you a b c d fool fool", b"thank you", b"fool"]
    matches = TermMatches.of(describe(pa.array(texts), pa.array(["fool"])))
    assert matches.lengths.tolist() == [1, 1, 0, 1]
    assert (matches.uses.tolist(), matches.aimed.tolist()) == ([1, 2, 1], [1, 0, 0])


def test_boosted_trees_learn_xor():
    features = np.random.default_rng(5).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = BoostedTrees.fit(features[:2000], labels[:2000], n_trees=30, depth=3)
    assert ((model.margins(features[2000:]) > 0) == labels[2000:]).mean() > 0.95


def test_isotonic_curve_pools_violators_and_ties():
    curve = IsotonicCurve.fit(
        np.array([1.0, 2, 3, 3, 4, 5]), np.array([0, 1, 0, 1, 0, 1])
    )
    assert curve(np.array([0, 1, 1.5, 2, 4, 5, 9])).tolist() == [
        0,
        0,
        0.25,
        0.5,
        0.5,
        1,
        1,
    ]


def test_sample_is_bounded_and_deduplicated(spark):
    doc_rows = [
        (1, "b"),
        (1, "a"),
        (2, "a"),
        (3, None),
        (4, "c"),
        (5, "d"),
        (None, "e"),
    ]
    docs_df = make_df(spark, doc_rows, "doc_id long, text string")
    label_rows = [(1, 0), (2, 0), (2, 1), (3, 0), (4, None), (5, 7), (6, 1), (None, 1)]
    labels_df = make_df(spark, label_rows, "doc_id long, label int")
    inputs = {"text": F.col("text")}
    assert collect_sorted_rows(
        sample_labelled_docs(docs_df, labels_df, inputs, 10)
    ) == [(1, 1, "a"), (3, 0, None)]
    assert sample_labelled_docs(docs_df, labels_df, inputs, 1).count() == 1


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_scores_edge_case_rows(spark, fit, score):
    texts = [*EDGE_CASE_TEXTS, generate_prose(random.Random(6), 250_000)]
    rows = [(doc_id, text, doc_id % 2, "old") for doc_id, text in enumerate(texts)]
    docs_df = make_df(
        spark,
        [*rows, rows[3], (None, "one", None, "old")],
        f"{LABELLED_DOCS_SCHEMA}, score string",
    )
    scores = (
        score(docs_df, fit(docs_df, docs_df))
        .select(F.coalesce("text", F.lit("")), "score")
        .collect()
    )
    assert len(scores) == len(texts) + 2
    assert all(0 <= value <= 1 for _, value in scores)
    assert len(set(scores)) == len({text for text, _ in scores})


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_scores_default_to_half_without_training_data(spark, fit, score):
    docs_df = make_df(spark, [(1, "some text", 1), (2, None, 1)], LABELLED_DOCS_SCHEMA)
    empty_df = docs_df.filter("doc_id < 0")
    model = fit(empty_df, empty_df)
    assert collect_sorted_rows(score(docs_df, model), "score") == [(0.5,), (0.5,)]
    assert score(empty_df, model).collect() == []
