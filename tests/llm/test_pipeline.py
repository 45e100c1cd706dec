"""Tests for the pipeline stages, using a synthetic corpus seeded with each kind of bad document."""

import random

import pytest

import corpus_pipeline
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import apply_random_edits, generate_prose

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS_SCHEMA = (
    "kept string, score string, document string, copies string, token_ids map<int,int>"
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus where IDs 0-79 are clean and equal in word count: 25 from source a, the rest null."""
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean = [generate_prose(rng, 120) for _ in range(80)]
    low_quality = [generate_prose(rng, 120).replace(" ", "$$$ ") for _ in range(20)]
    edge_cases = [
        clean[0],
        apply_random_edits(rng, clean[1], 1) + " more",
        "too short",
        None,
        "buy now " * 99,
    ]
    docs = enumerate([*clean, *low_quality, *edge_cases])
    rows = [
        (doc_id, text, "en", "a" if doc_id < 25 else None, 0) for doc_id, text in docs
    ]
    make_df(spark, rows, DOCS_SCHEMA).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = [(doc_id, int(doc_id < 80)) for doc_id in range(0, 100, 2)]
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_encodes_only_clean_documents_in_source_mix_proportions(spark, corpus):
    ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, corpus), "doc_id"
        )
    ]
    assert len(ids) == 80
    assert max(ids) < 80
    assert sum(doc_id < 25 for doc_id in ids) == round(80 * 5 / 7)


@pytest.mark.parametrize(
    ("name", "expected_ids"),
    [
        ("quality_rules", [None, 1, 1, 4]),
        ("quality_classifier", [None, 1, 1, 4]),
        ("near_duplicates", [None, 1, 2, 3, 4]),
        ("source_mix", [None, 1, 1, 4]),
        ("byte_bpe", [None, 1, 1, 2, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus, name, expected_ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rng = random.Random(2)
    long_text = "\n".join(generate_prose(rng, 120) for _ in range(500))
    docs = [
        (None, generate_prose(rng, 120)),
        *[(1, generate_prose(rng, 120))] * 2,
        (2, None),
        (3, ""),
    ]
    extra_values = ("w", "x", "y", "z", [(1, 2)])
    rows = [(*doc, None, None, None, *extra_values) for doc in [*docs, (4, long_text)]]
    docs_df = make_df(spark, rows, f"{DOCS_SCHEMA}, {CONFLICTING_COLUMNS_SCHEMA}")

    result_df = stage(spark, docs_df, corpus)
    if name == "quality_classifier":
        # The training data has no empty texts, so the model's prediction for them is unspecified.
        result_df = result_df.filter("text <> ''")
    assert collect_sorted_rows(result_df, "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]
    if name != "byte_bpe":
        assert result_df.dtypes == docs_df.dtypes
        assert all(row in rows for row in collect_sorted_rows(result_df))
    assert stage(spark, docs_df.filter("doc_id < 0"), corpus).collect() == []
