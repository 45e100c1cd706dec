import random
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from postloom.llm.quality_rules import QualityRules, apply_quality_rules
from postloom.llm.suffix_array import lcp_array, maximal_repeats, suffix_array
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, split_words

DOCS_SCHEMA = "doc_id long, text string"
METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words n_covered_words".split()
)


def count_covered_words(words: list, ngram_size: int) -> int:
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return len({start + offset for start in starts for offset in range(ngram_size)})


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_metrics = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
    )
    return *base_metrics, count_covered_words(words, 3), count_covered_words(words, 20)


def numbered(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_array_and_repeats_match_brute_force(symbols):
    tokens = [*symbols, -1]
    order = suffix_array(np.array(tokens))
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )

    def lcp(a: int, b: int) -> int:
        return next(n for n, (x, y) in enumerate(zip(tokens[a:], tokens[b:])) if x != y)

    assert lcp_array(np.array(tokens), order).tolist() == [
        0,
        *map(lcp, order, order[1:]),
    ]
    starts = range(len(tokens))
    spans = {(a, a + lcp(a, b)) for a in starts for b in starts if a != b and lcp(a, b)}
    maximal_spans = [
        (a, b) for a, b in spans if sum(c <= a and b <= d for c, d in spans) == 1
    ]
    assert list(zip(*maximal_repeats(np.array(tokens)))) == sorted(maximal_spans)


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    passage = generate_prose(rng, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        f"{passage}\n{generate_prose(rng, 99)}\n{passage}",
    ]
    texts += [" ".join(rng.choices("ab", k=length)) for length in range(0, 120, 7)]
    texts += [generate_prose(rng, 200_000), "again and " * 30_000]
    result = apply_quality_rules(make_df(spark, enumerate(texts), DOCS_SCHEMA))
    assert collect_sorted_rows(result, "doc_id", *METRIC_COLUMNS) == [
        (n, *compute_expected_metrics(t)) for n, t in enumerate(texts)
    ]


def test_thresholds_at_boundary_values(spark):
    def make_text_with_repeat(repeat_len: int, filler_len: int) -> str:
        return f"{numbered(0, repeat_len)} {numbered(1000, 1000 + filler_len)} {numbered(0, repeat_len)}"

    cases = [
        (numbered(0, 49), 0, True, False),
        (numbered(0, 50), 0, False, True),
        (make_text_with_repeat(15, 30), 15, False, True),
        (make_text_with_repeat(15, 29), 15, True, False),
        (make_text_with_repeat(30, 140), 30, False, True),
        (make_text_with_repeat(30, 139), 30, False, False),
        (make_text_with_repeat(200, 2000), 200, False, True),
        (make_text_with_repeat(201, 2000), 201, False, False),
        (None, 0, True, False),
    ]
    result = apply_quality_rules(
        make_df(spark, enumerate(case[0] for case in cases), DOCS_SCHEMA)
    )
    actual = collect_sorted_rows(
        result, "doc_id", "longest_repeat", "base_failed", "kept"
    )
    assert actual == [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]


def test_handles_column_collisions_duplicate_rows_and_empty_input(spark):
    docs = make_df(
        spark, [(None, "a b", "old", 7)] * 2, f"{DOCS_SCHEMA}, kept string, other int"
    )
    result = apply_quality_rules(docs, QualityRules(min_words=2))
    assert (
        collect_sorted_rows(result, "doc_id", "kept", "other") == [(None, True, 7)] * 2
    )
    assert apply_quality_rules(docs.filter("other < 0")).collect() == []
