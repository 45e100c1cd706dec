import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postloom.functions import cleaners, tokens
from postloom.operators.text import (
    clean_text,
    drop_null_text,
    explode_trigrams,
    sentence_table,
)
from tests.builders import make_df, post, posts, collect_sorted_rows

# Simple reference version of the cleaning rules, written for Python's re module.
RULES = [
    (r"(^|[ \t\r\n])(RT:?([ \t\r\n]+|\Z))+", " "),
    (r"</?[A-Za-z!][^>]*>|&#?[A-Za-z0-9]+;", " "),
    (r"(?ai)(https?://|(^|[ \t\r\n])www\.)[^ \t\r\n]+", " "),
    (r"@[A-Za-z0-9_]+:?", " "),
    (r"#\w+", " "),
    (r"\t", " "),
    (r"\.+", "."),
    (r"[^A-Za-z0-9 .]", ""),
    (r" +", " "),
]
FRAGMENTS = [
    *" .\t\r\n:;<>/&#@_!é日7aB\u00a0",
    " ",
    "RT",
    "http://",
    "HTTPS://",
    "www.",
    "word",
]


def evaluate(spark, column_fn, text):
    return spark.range(1).select(column_fn(F.lit(text).cast("string"))).first()[0]


@pytest.mark.parametrize(
    ("cleaner", "text", "expected"),
    [
        (cleaners.strip_retweet_markers, "RT RT: ART x", " ART x"),
        (cleaners.strip_html, "a<b>c</b>&amp;d", "a c  d"),
        (cleaners.strip_urls, "see http://t.co/x. awww.ok www.a.b", "see   awww.ok "),
        (cleaners.strip_mentions, "@bob: hi a@b.c", "  hi a .c"),
        (cleaners.strip_hashtags, "#Café x #", "  x #"),
        (cleaners.tabs_to_spaces, "a\tb", "a b"),
        (cleaners.collapse_dots, "a...b.", "a.b."),
        (cleaners.keep_alphanumeric, "don't café. 1!", "dont caf. 1"),
        (cleaners.collapse_spaces, " a   b ", "a b"),
    ],
)
def test_single_cleaner(spark, cleaner, text, expected):
    assert evaluate(spark, cleaner, text) == expected
    assert evaluate(spark, cleaner, None) is None


def test_repeated_retweet_markers_do_not_overflow_stack(spark):
    assert evaluate(spark, cleaners.clean, "RT " * 50_000 + "end") == "end"


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=8).map("".join), min_size=40)
)
def test_cleaning_and_tokenization_match_reference_rules(spark, texts):
    normalized = cleaners.normalize(F.col("mess"))
    result_df = make_df(spark, [(text,) for text in texts], "mess string").select(
        "mess",
        tokens.sentences(normalized),
        tokens.words(normalized),
        tokens.patterns(normalized),
    )
    for text, sentences, words, trigrams in result_df.collect():
        for pattern, replacement in RULES:
            text = re.sub(pattern, replacement, text)
        expected = [
            segment.split() for segment in text.lower().split(".") if segment.strip()
        ]
        assert sentences == [" ".join(sentence) for sentence in expected]
        assert words == [word for sentence in expected for word in sentence]
        assert trigrams == [
            " ".join(s[i : i + 3]) for s in expected for i in range(len(s) - 2)
        ]


def test_hashtags_split_at_punctuation(spark):
    assert evaluate(spark, tokens.hashtags, ' a,B (c)*"d-e"  a') == [
        "a",
        "B",
        "c",
        "d-e",
        "a",
    ]


def test_drops_text_that_is_empty_after_cleaning(spark):
    raw_df = posts(spark, [post(1, "#only @tags"), post(2, None), post(3, "Kept!")])
    assert collect_sorted_rows(drop_null_text(clean_text(raw_df)), "mess") == [
        ("Kept",)
    ]


def test_trigrams_span_sentences_only_when_dots_are_removed(spark):
    raw_df = posts(spark, [post(1, "a b. c d.e")])
    assert explode_trigrams(sentence_table(raw_df)).count() == 0
    trigrams_df = explode_trigrams(sentence_table(raw_df, keep_dots=False))
    assert collect_sorted_rows(trigrams_df, "first", "second", "last") == [
        ("a", "b", "c"),
        ("b", "c", "de"),
    ]
