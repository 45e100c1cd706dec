"""Compare sketch estimates with exact values, including on inputs that force approximation."""

import itertools
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from postloom.analysis import sketches
from postloom.queries import reports
from postloom.queries.statements import load_statement
from tests.builders import post, posts, collect_sorted_rows
from tests.comparison import run_sql


def generate_posts(spark, n_posts, **columns):
    """Generate posts from SQL expressions over the row number ``n``, plus one with null fields."""
    expressions = {"id": "md5(string(n))", "yymmdd": "'20130102'"} | columns
    range_df = spark.range(n_posts, numPartitions=4).toDF("n")
    df = range_df.select([F.expr(sql).alias(name) for name, sql in expressions.items()])
    return df.unionByName(posts(spark, [post("nulls")]), allowMissingColumns=True)


def test_distinct_terms_per_day_and_trailing_week(spark, tmp_path):
    day_expr = "array('20130101', '20130107', '20130108')[int(n % 3)]"
    raw = generate_posts(
        spark, 90_000, yymmdd=day_expr, mess="concat('w', n div 3 + n % 3 * 15000)"
    )
    table = sketches.term_sketch_table(spark, str(tmp_path))
    table.replace(sketches.build_term_sketches(raw))
    assert all(
        len(sketch) < 17_000
        for (sketch,) in collect_sorted_rows(table.read(), "sketch")
    )

    approx = {n: pytest.approx(n, rel=0.05) for n in (30_000, 45_000)}
    assert collect_sorted_rows(sketches.estimate_distinct_terms(table.read())) == [
        ("word", "20130101", approx[30_000], approx[30_000]),
        ("word", "20130107", approx[30_000], approx[45_000]),
        ("word", "20130108", approx[30_000], approx[45_000]),
    ]


def test_frequent_patterns_exclude_long_tail(spark):
    text_expr = """CASE WHEN n % 1000 = 1 THEN 'just often enough' WHEN n % 2500 = 2 THEN 'a bit rare'
        WHEN n % 4 = 0 THEN 'very hot one' ELSE concat('only once ', n) END"""
    result = sketches.frequent_patterns(generate_posts(spark, 200_000, mess=text_expr))
    assert collect_sorted_rows(result) == [
        ("just", "often", "enough", pytest.approx(200, abs=100), 200_000),
        ("very", "hot", "one", pytest.approx(50_000, abs=100), 200_000),
    ]


def test_input_without_patterns_returns_no_rows(spark):
    assert (
        sketches.frequent_patterns(posts(spark, [post(1, "two words")])).collect() == []
    )


def test_delay_percentiles_are_within_rank_error(spark):
    received_expr = "timestamp_micros((n * 7919 % 50000 - 10) * 1000000 + 999999)"
    raw = generate_posts(
        spark, 50_000, ts="timestamp_seconds(0)", received_at=received_expr
    )
    (row,) = sketches.arrival_delays(raw.dropna(subset=["ts"])).collect()
    assert (row.n_rows, row.max_delay) == (50_000, 49_989)
    assert [row.p50, row.p95, row.p99] == pytest.approx(
        [24_989, 47_489, 49_489], abs=51
    )


def test_audience_overlap_of_top_tags(spark):
    tags_expr = """concat_ws(' ', if(n % 2 = 0, 'even', null), if(n % 3 = 0, 'third', null),
        if(n % 2 = 1, 'odd', null), if(n = 5, 'small', null))"""
    null_author_df = posts(spark, [post(i, hash="nameless") for i in "ab"])
    raw = generate_posts(
        spark, 120_000, hash=tags_expr, name="concat('u', n)"
    ).unionByName(null_author_df)
    ids = range(120_000)
    authors = {"even": ids[::2], "nameless": [], "odd": ids[1::2], "third": ids[::3]}

    result = collect_sorted_rows(sketches.audience_overlap(raw, n_tags=4))
    assert [row[:2] for row in result] == list(itertools.combinations(authors, 2))
    for tag_a, tag_b, n_either, n_both in result:
        a, b = set(authors[tag_a]), set(authors[tag_b])
        assert [n_either, n_both] == pytest.approx(
            [len(a | b), len(a & b)], abs=0.05 * len(a | b)
        )
        assert 0 <= n_both <= n_either


def test_term_estimates_on_sample_data(spark, awkward_data):
    terms = defaultdict(set)
    pattern_counts = Counter()
    for row in run_sql(load_statement("term_counts"), awkward_data).to_pylist():
        terms[row["kind"], date.fromisoformat(row["yymmdd"]).toordinal()].add(
            row["term"]
        )
        pattern_counts[row["term"]] += row["uses"] if row["kind"] == "pattern" else 0

    estimates = reports.approx_distinct_terms(spark, awkward_data).collect()
    assert len(estimates) == len(terms)
    for kind, day, n_day, n_week in estimates:
        week = [
            terms[kind, date.fromisoformat(day).toordinal() - offset]
            for offset in range(7)
        ]
        exact = [len(week[0]), len(set.union(*week))]
        assert [n_day, n_week] == pytest.approx(exact, rel=0.05, abs=2)

    total = pattern_counts.total()
    rows = reports.approx_frequent_patterns(spark, awkward_data).collect()
    actual = {" ".join(row[:3]): row for row in rows}
    assert actual.keys() >= {
        term for term, n in pattern_counts.items() if n >= total / 1_000
    }
    for term, row in actual.items():
        assert row.total == total
        assert (
            abs(row.uses - pattern_counts[term])
            <= total / 2_000
            <= pattern_counts[term]
        )
