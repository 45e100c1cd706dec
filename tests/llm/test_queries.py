"""Tests for the LLM queries against the sample corpus."""

import pytest
from pyspark.sql import functions as F

from postloom.llm import queries, statements
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_table, run_sql


@pytest.fixture
def corpus(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.duplicate_groups, statements.DUPLICATE_GROUPS_SQL, id="groups"
        ),
        pytest.param(
            queries.archive_round_trip, statements.ARCHIVE_ROUND_TRIP_SQL, id="archive"
        ),
        pytest.param(
            queries.nearest_vectors, statements.NEAREST_VECTORS_SQL, id="vectors"
        ),
    ],
)
def test_query_matches_reference_sql(spark, corpus, query, sql):
    assert_same_table(query(spark, corpus), run_sql(sql, corpus))


@pytest.mark.parametrize(
    ("query", "task"),
    [
        (queries.quality_scores, queries.QUALITY),
        (queries.toxicity_scores, queries.TOXICITY),
    ],
)
def test_predicts_held_out_labels_without_leakage(spark, corpus, tmp_path, query, task):
    labels = queries.read_table(spark, corpus, "labels")
    scores = query(spark, corpus)
    is_correct = (F.col("predicted") == F.col(task.label)).cast("int")
    assert (
        scores.filter("held_out")
        .join(labels, "doc_id")
        .agg(F.avg(is_correct))
        .first()[0]
        >= 0.95
    )

    # Flip the held-out labels and drop the metadata columns; neither should affect the scores.
    label = F.col(task.label)
    flipped = labels.withColumn(
        task.label, F.when(task.held_out(), 1 - label).otherwise(label)
    )
    flipped.write.parquet(str(tmp_path / "labels.parquet"))
    texts = queries.read_table(spark, corpus, "documents").select("doc_id", "text")
    texts.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        scores
    )


def test_rules_keep_all_high_quality_documents_meeting_min_length(spark, corpus):
    high_quality = queries.read_table(spark, corpus, "labels").filter("quality = 1")
    result = (
        queries.rule_verdicts(spark, corpus)
        .join(high_quality, "doc_id")
        .filter("n_words >= 50")
    )
    assert set(collect_sorted_rows(result, "kept")) == {(True,)}


def test_extracts_article_starting_at_title_for_every_page(spark, corpus):
    title = F.regexp_extract("html", r"<h1>(\w*)", 1).alias("title")
    titles = queries.read_table(spark, corpus, "pages").select("page_id", title)
    pages = queries.page_texts(spark, corpus).join(titles, "page_id").collect()
    assert len(pages) == titles.count()
    assert all(
        page.text.startswith(page.title) and "©" not in page.text for page in pages
    )


def test_source_mix_allocates_full_word_budget(spark, corpus):
    sources = queries.source_mix(spark, corpus).groupBy(
        "source", "source_size", "target"
    )
    totals = sources.agg(
        F.sum("taken").alias("taken"), F.max("size").alias("largest")
    ).collect()
    assert sum(row.target - row.source_size for row in totals) == pytest.approx(
        0, abs=1e-6
    )
    assert all(abs(row.taken - row.target) <= row.largest / 2 for row in totals)
