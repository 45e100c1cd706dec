"""Tests that check queries on small synthetic inputs against hand-calculated results."""

import math
from itertools import count

import pyarrow.parquet as pq
import pytest

from postloom.queries import all_queries
from postloom.sources.dataset import TABLE_SCHEMAS, table_path
from tests.builders import arrow_table, at, delivery, collect_sorted_rows

DEC31, JAN1, JAN2, JAN3, JAN7, JAN8 = "20121231", *(
    f"2013010{day}" for day in (1, 2, 3, 7, 8)
)
LEXICON = [
    ("big", "adj"),
    ("big", "adj"),
    ("fun", "adj"),
    ("fun", "noun"),
    ("cat", "noun"),
]


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a query on the given tables, rounding doubles to 9 decimals."""

    def run_query(name, raw_posts=(), **tables):
        for table_name, rows in {
            "raw_posts": raw_posts,
            "lexicon": LEXICON,
            **tables,
        }.items():
            path = table_path(str(tmp_path), table_name)
            pq.write_table(arrow_table(rows, TABLE_SCHEMAS[table_name]), path)
        return round_floats(
            collect_sorted_rows(all_queries()[name](spark, str(tmp_path)))
        )

    return run_query


@pytest.fixture
def said():
    """Return a factory for ``n`` posts with the same text and sequential IDs (01, 02, ...)."""
    post_ids = count(1)

    def make_posts(text=None, n=1, day=JAN1, **fields):
        shared_fields = {"yymmdd": day, "mess": text} | fields
        return [{"id": f"{next(post_ids):02}"} | shared_fields for _ in range(n)]

    return make_posts


def round_floats(rows):
    return [
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    ]


def test_feed_gaps_reports_gaps_of_at_least_ten_seconds(query):
    arrivals = [(1, 0), (1, 9.5), (1, 19.5), (2, 19.5), (3, 86_420)]
    lines = [
        (n, connection, at(seconds=s), "") for n, (connection, s) in enumerate(arrivals)
    ]
    assert query("feed_gaps", stream_lines=lines) == [
        (at(seconds=9.5), at(seconds=19.5), 10.0, False),
        (at(seconds=19.5), at(seconds=86_420), 86_400.5, True),
    ]


def test_redelivery_report(query, said):
    (max_rtcnt_post,), (null_rtcnt_post,) = said(rtcnt=2**31 - 1), said()
    rows = (
        [max_rtcnt_post] * 3
        + [null_rtcnt_post] * 2
        + [max_rtcnt_post | {"yymmdd": JAN3}, *said(day=JAN3)]
    )
    assert query("redelivery_report", rows) == [
        (JAN1, 5, 2, 2, 3, 2**32 - 2, 0),
        (JAN3, 2, 2, 0, 1, 0, 1),
    ]


def test_activity_totals_distinguish_nulls_from_subtotals(query, said):
    rows = said(name="a", time=95_959, usertz="Z", place="de", rtcnt=2) * 2 + said(
        name="A"
    )
    with_time = (1, 1, 1, 2)
    without_time = (1, 1, 0, None)
    combined = (2, 2, 1, 2)
    daily_totals = [
        (0, None, None, *without_time),
        (0, 9, "Z", *with_time),
        (1, None, None, *without_time),
        (1, 9, None, *with_time),
        (2, None, None, *without_time),
        (2, None, "Z", *with_time),
        (3, None, None, *combined),
    ]
    expected = [(grouping_id, JAN1, *rest) for grouping_id, *rest in daily_totals]
    expected += [(grouping_id + 4, None, *rest) for grouping_id, *rest in daily_totals]
    assert query("activity_totals", rows) == expected


def test_cleaning_losses(query, said):
    rows = (
        said("RT @ab: x...\ty!") + said("#é😀") + said("<b>") * 2 + said(None, day=JAN2)
    )
    assert query("cleaning_losses", rows) == [
        (JAN1, 1, 1, 2, 0),
        (JAN1, 2, 2, 4, 2),
        (JAN1, 3, 0, 0, 0),
        (JAN1, 4, 1, 3, 0),
        (JAN1, 5, 1, 1, 0),
        (JAN1, 6, 1, 0, 0),
        (JAN1, 7, 1, 2, 0),
        (JAN1, 8, 2, 2, 1),
        (JAN1, 9, 4, 6, 0),
    ]


def test_tracked_term_series_fills_gaps_and_uses_seven_day_window(query, said):
    rows = said("a CAT", day=DEC31) * 2 + said(None, day=DEC31) + said("cats", day=JAN7)
    zero_count_rows = [("cat", f"2013010{day}", 0, None, 1) for day in range(1, 7)]
    assert query(
        "tracked_term_series", rows, track_terms=[("Cat",), ("cat",), ("",), (None,)]
    ) == [
        ("cat", DEC31, 1, 0.5, 1),
        *zero_count_rows,
        ("cat", JAN7, 1, 1.0, 1),
    ]


def test_lexicon_coverage(query, said):
    rows = said("big big fun odd") * 2 + said("odd", day=JAN2) + said("#none", day=JAN3)
    assert query("lexicon_coverage", rows) == [
        (JAN1, 3, 2, 1, 8, 6, 0.75),
        (JAN2, 1, 0, 0, 1, 0, 0.0),
    ]


def test_repost_origins(query, said):
    rows = said("long story", 2, DEC31, name="Ann", time=235_959)
    rows += said("long story", name="ann", time=1)
    rows += said("RT @ANN: long ...", time=1) + said("RT @ann: long", time=2)
    rows += said("RT @ann: long story", time=60)
    assert query("repost_origins", rows) == [
        (JAN1, "04", "ann", DEC31, "01", 2),
        (JAN1, "05", "ann", None, None, None),
    ]


def test_spelling_suggestions_use_edit_distance_one_and_break_ties_alphabetically(
    query, said
):
    lexicon = [("cat", "noun"), ("bat", "noun"), ("hat", "noun")]
    rows = said("cat bat at cta") + said("at cats", day=JAN2)
    assert query("spelling_suggestions", rows, lexicon=lexicon) == [
        ("at", 2, 2, "bat", 1),
        ("cats", 1, 1, "cat", 1),
        ("cta", 1, 0, None, None),
    ]


def test_top_words_are_limited_to_twenty_and_sort_null_reposts_last(query, said):
    verbs = [f"v{i:02}" for i in range(21)]
    rows = said(" ".join(verbs[:20])) + said("v20", rtcnt=0) + said("v07 odd")
    result = query(
        "top_words_by_part_of_speech", rows, lexicon=[(verb, "verb") for verb in verbs]
    )
    assert result[:2] == [
        (JAN1, "verb", 1, "v07", 2, None),
        (JAN1, "verb", 2, "v20", 1, 0),
    ]
    assert [row[3] for row in result[2:]] == verbs[:7] + verbs[8:19]


def test_trending_terms_use_seven_day_lookback(query, said):
    rows = said("up", 9, DEC31) + said("flat", 2) + said("flat", 4, JAN2)
    rows += said("up flat also", 3, JAN8) + said("rare", 2, JAN8)
    assert query("trending_terms", rows) == [
        ("pattern", JAN8, 1, "up flat also", 3, 0, 4.0),
        ("word", JAN2, 1, "flat", 4, 2, 2.5),
        ("word", JAN8, 1, "also", 3, 0, 4.0),
        ("word", JAN8, 2, "up", 3, 0, 4.0),
    ]


def test_vocabulary_growth(query, said):
    rows = (
        said("a b") * 2
        + said("a")
        + said(None, day=JAN2, hash="T t")
        + said("b c", day=JAN3)
    )
    assert query("vocabulary_growth", rows) == [
        ("hashtag", JAN2, 2, 2, 2, 2),
        ("word", JAN1, 2, 2, 1, 2),
        ("word", JAN3, 2, 1, 2, 3),
    ]


def test_pattern_shapes(query, said):
    rows = (
        said("big fun z", rtcnt=2) * 2
        + said("big fun y")
        + said("cat cat cat", day=JAN2)
    )
    assert query("pattern_shapes", rows) == [
        ("adj", "adj+noun", "unknown", 2, 2, 4, "big fun y"),
        ("noun", "noun", "noun", 1, 1, None, "cat cat cat"),
    ]


def test_collocations_require_five_occurrences_but_totals_include_rarer_pairs(
    query, said
):
    rows = said("a b", 5) + said("a c. b", 4) * 2 + said("d b")
    assert query("collocations", rows) == round_floats(
        [("a", "b", 5, 5 * 10 / (9 * 6))]
    )


def test_noun_descriptions_count_distinct_posts(query, said):
    rows = (
        said("fun cat fun cat", rtcnt=3) * 2
        + said("big cat. big")
        + said("big. cat big fun")
    )
    assert query("noun_descriptions", rows) == [
        ("cat", 1, "big", 1, None),
        ("cat", 2, "fun", 1, 3),
        ("fun", 1, "big", 1, None),
    ]


def test_next_word_table(query, said):
    rows = (
        said("a b z. a b z") * 2 + said("a b z", day=JAN2) + said("a b y. a b x. a b")
    )
    assert query("next_word_table", rows) == [
        ("a", "b", "x", 1, 0.25, 2),
        ("a", "b", "y", 1, 0.25, 3),
        ("a", "b", "z", 2, 0.5, 1),
    ]


def test_markov_sentences_end_or_loop_up_to_twenty_words(query, said):
    rows = (
        said("a b. o o o. x y", 5) + said("q a b d. q a b c") + said("too few", 4) * 2
    )
    assert query("markov_sentences", rows) == [
        ("a", "b", "a b c", 3, 0.5),
        ("o", "o", " ".join("o" * 20), 20, 1.0),
        ("x", "y", "x y", 2, 1.0),
    ]


def test_word_positions_skip_empty_sentences(query, said):
    assert query("word_positions", said("A a. . B") * 2 + said(None)) == [
        (JAN1, "01", 1, 1, "a"),
        (JAN1, "01", 1, 2, "a"),
        (JAN1, "01", 2, 1, "b"),
    ]


def test_hashtag_spellings(query, said):
    rows = said(hash="Été été été") * 2 + said(hash="ete") + said()
    assert query("hashtag_spellings", rows) == [
        ("ete", 1, 1, "ete", 1),
        ("été", 2, 1, "Été", 1),
    ]


def test_hashtag_keywords_require_three_posts_and_lift_above_one(query, said):
    rows = said("all own most also few", 2, hash="t u") * 2 + said(
        "all own most also", hash="t"
    )
    rows += said("all most") + said("all", 2)
    assert query("hashtag_keywords", rows) == [
        ("t", 1, "also", 3, 2.0),
        ("t", 2, "own", 3, 2.0),
        ("t", 3, "most", 3, 1.5),
    ]


def test_hashtag_lifecycle_across_year_boundary(query, said):
    rows = said(day=DEC31, hash="t", name="untimed") + said(
        day=DEC31, hash="t", name="ann", time=9
    )
    rows += said(hash="t t") * 3 + said(n=2, day=JAN3, hash="t")
    assert query("hashtag_lifecycle", rows) == [
        ("t", 5, DEC31, JAN3, 3, DEC31, 2, 2, "ann")
    ]


def test_hashtag_reach(query, said):
    authors = [("ann", 5), ("ann", 7), ("Ann", -1), ("bob", None), (None, 99)]
    rows = [
        row for name, n in authors for row in said(hash="t", name=name, followers=n) * 2
    ]
    assert query("hashtag_reach", rows) == [(JAN1, "t", 4, 3, 7, 0.5)]


def test_hashtag_pairs_require_two_posts(query, said):
    rows = (
        said(hash="b B b")
        + said(day=JAN2, hash="B,b")
        + said(hash="b c") * 2
        + said(hash="b")
    )
    assert query("hashtag_pairs", rows) == [("B", "b", 2, 2, 4, 0.5)]


def test_country_hashtags(query, said):
    rows = (
        said(hash="b a", place="de") * 2
        + said(place="DE")
        + said(n=2, hash="a", place="FR")
    )
    assert query("country_hashtags", rows + said(hash="a")) == round_floats(
        [("DE", 1, "a", 1, 4 / 6), ("DE", 2, "b", 1, 2.0), ("FR", 1, "a", 2, 8 / 6)]
    )


def test_sample_postings_select_five_smallest_ids(query, said):
    rows = said("m", 6, hash="t", name="ann") * 2 + said(hash="u u")
    expected = [(JAN1, "t", f"0{i}", "ann", "m", 1.2) for i in range(1, 6)]
    assert query("sample_postings", rows) == [
        *expected,
        (JAN1, "u", "07", None, None, 1.0),
    ]


def test_search_ranked(query, said):
    rows = (
        said("cat x", 2)
        + said("cat cat") * 2
        + said("cat dog")
        + said("cat y", day=JAN2)
    )
    searches = [
        (7, "words", "CAT cat -dog", None, JAN1),
        (8, "words", "-dog", None, None),
    ]
    idf = math.log(1 + 0.5 / 5.5)
    assert query(
        "search_ranked", rows + said("#wordless"), searches=searches
    ) == round_floats(
        [
            (7, 1, JAN1, "03", idf * 4.4 / 3.2),
            (7, 2, JAN1, "01", idf),
            (7, 3, JAN1, "02", idf),
        ]
    )


def test_term_concordance_allows_overlaps_and_respects_sentence_boundaries(query, said):
    rows = said("ha. 1 2 3 4 5 ha ha ha. ha") * 2
    assert query(
        "term_concordance", rows, track_terms=[(" HA  ha",), ("ha!",), (None,)]
    ) == [
        ("ha ha", JAN1, "01", 2, 6, "1 2 3 4 5", "ha"),
        ("ha ha", JAN1, "01", 2, 7, "2 3 4 5 ha", ""),
    ]


def test_word_index_sharded(query, said):
    rows = said("a a", rtcnt=2) * 2 + said("a") + said("a", id="f0")
    assert query("word_index_sharded", rows) == [
        (JAN1, "a", 0, 2, "01,02", 8),
        (JAN1, "a", 15, 1, "f0", None),
    ]


def test_mention_index(query, said):
    rows = said("RT @Bob: @bob", rtcnt=3) * 2 + said("me@BOB.org @_1é @") + said(None)
    assert query("mention_index", rows) == [
        (JAN1, "_1", 1, "02", None),
        (JAN1, "bob", 2, "01,02", 12),
    ]


def test_split_by_language(query):
    statuses = [delivery("a", retweet_count="2")] * 2 + [
        delivery("b", name=None),
        delivery(None),
    ]
    statuses += [delivery("c", lang=lang) for lang in ("EN", "", None)]
    statuses.append(delivery("d", lang="en ", created_at="never"))
    assert query("split_by_language", statuses=statuses) == [
        ("EN", JAN2, 1, 1, 1, None),
        ("en", JAN2, 3, 2, 1, 4),
        ("en ", None, 1, 1, 1, None),
    ]


def test_tracked_terms_stream_counts_by_arrival_hour(query):
    statuses = [
        delivery("Cat cat"),
        delivery("cats", late=3_599.5, lang=None),
        delivery(None),
    ]
    statuses.append(delivery("a cat.", late=3_600))
    assert query(
        "tracked_terms_stream", statuses=statuses, track_terms=[("CAT",), (".",)]
    ) == [
        (at(), "cat", 2, 1),
        (at(hours=1), ".", 1, 1),
        (at(hours=1), "cat", 1, 1),
    ]
