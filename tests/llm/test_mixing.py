import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postloom.llm.mixing import plan_mix, cyclic_source_weights, explode_copies
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS = (5, 2, 1)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Weights are assigned in code point order: B=5, a=2, é=1, null=5. Source a exceeds its cap only after receiving B's excess.
    sizes = {"a": 60, "B": 10, None: 500, "é": 430}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    plan_df = plan_mix(
        make_df(spark, rows, DOCS_SCHEMA), cyclic_source_weights(WEIGHTS)
    )
    targets = dict(plan_df.select("source", "target").collect())
    assert targets == pytest.approx(
        {"B": 30, "a": 180, "é": 790 / 6, None: 790 * 5 / 6}
    )


def test_source_totals_are_within_half_a_document_of_target_for_any_partitioning(
    spark, no_broadcasts
):
    rng = random.Random(1)
    sources = ["hot"] * 6 + [*"abcdefg", None]
    rows = [(n, "w " * rng.randint(1, 40), rng.choice(sources)) for n in range(1_500)]
    docs_df = make_df(spark, rows, DOCS_SCHEMA)
    plan = plan_mix(docs_df, cyclic_source_weights(WEIGHTS), fan_in=10).collect()
    sampled_words = Counter()
    for row in plan:
        assert abs(row.copies - row.target / row.source_size) < 1
        assert row.copies <= 3
        sampled_words[row.source, row.target] += row.size * row.copies
    assert all(
        abs(n_words - target) <= 20 for (_, target), n_words in sampled_words.items()
    )
    repartitioned_plan = plan_mix(
        docs_df.repartition(5), cyclic_source_weights(WEIGHTS), fan_in=10
    ).collect()
    assert set(repartitioned_plan) == set(plan)


def test_sampling_rate_is_independent_of_document_size(spark):
    text = F.repeat(F.lit("w "), F.when(F.col("id") % 2 == 0, 1).otherwise(50))
    docs_df = spark.range(8_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    plan_df = plan_mix(docs_df.withColumn("source", F.lit("s")), F.lit(1), share=0.3)
    sampling_rates = dict(plan_df.groupBy("size").agg(F.avg("copies")).collect())
    assert sampling_rates == pytest.approx({1: 0.3, 50: 0.3}, abs=0.025)


def test_plans_and_replicates_edge_case_rows_without_python_udfs(spark):
    texts = [*EDGE_CASE_TEXTS, "w " * 200_000]
    rows = [(n, text, "s") for n, text in enumerate(texts)] + [(None, "a b", "s")] * 2
    rows = [(*row, "old", n) for n, row in enumerate([*rows, (99, None, "silent")])]
    plan_df = plan_mix(
        make_df(spark, rows, f"{DOCS_SCHEMA}, size string, unit int"),
        F.lit(1),
        share=2.0,
    )
    sizes = [len(split_words(row[1])) for row in rows]
    expected = [(index, size, 2 if size else 0) for index, size in enumerate(sizes)]
    assert collect_sorted_rows(plan_df, "unit", "size", "copies") == expected
    mixed_df = explode_copies(plan_df)
    assert mixed_df.count() == 2 * sum(size > 0 for size in sizes)
    assert "Python" not in mixed_df._jdf.queryExecution().toString()


def test_empty_input_returns_empty_plan(spark):
    assert (
        plan_mix(
            make_df(spark, [], DOCS_SCHEMA), cyclic_source_weights(WEIGHTS)
        ).collect()
        == []
    )
