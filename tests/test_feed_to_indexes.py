"""Check eight synthetic feed records from JSON to each index against hand-computed results."""

import pytest

from postloom.operators.indexes import hashtag_index, pattern_index, word_index
from postloom.operators.ingest import to_raw
from postloom.operators.text import sentence_table
from postloom.sources.feed import read_statuses
from tests.builders import land_json, collect_sorted_rows, make_settings

REDELIVERED_POST = {
    "text": "Big data\nis &amp; <b>fun</b>! #spark #spark",
    "created_at": "Wed Aug 01 13:08:45 +0000 2012",
    "retweet_count": 5,
    "user": {"screen_name": "u2", "lang": "en"},
    "place": None,
    "entities": {"hashtags": [{"text": "spark"}, {"text": "spark"}]},
}
FEED = [
    {
        "text": "RT @bob: Big data is big... Big data is fun http://t.co/x #Spark",
        "created_at": "Wed Aug 01 00:05:09 +0000 2012",
        "retweet_count": 3,
        "user": {
            "screen_name": "u1",
            "lang": "en",
            "time_zone": "Central\tTime",
            "followers_count": 10,
            "friends_count": 2,
        },
        "place": {"country_code": "US"},
        "entities": {"hashtags": [{"text": "Spark"}]},
    },
    REDELIVERED_POST,
    REDELIVERED_POST,
    {
        "text": "#Spark #lost",
        "created_at": "Wed Aug 01 23:59:59 -0500 2012",
        "retweet_count": 1,
        "user": {"screen_name": "u3", "lang": "en"},
        "entities": {"hashtags": [{"text": "Spark"}, {}, {"text": "lost"}]},
    },
    {
        "text": "Two\twords",
        "created_at": "Thu Aug 02 00:00:01 +0000 2012",
        "retweet_count": "100+",
        "user": {"screen_name": "u4", "lang": "en"},
    },
    {"text": "hola", "user": {"screen_name": "u5", "lang": "es"}},
    {
        "created_at": "Thu Aug 02 00:00:03 +0000 2012",
        "user": {"screen_name": "u6", "lang": "en"},
    },
    {"delete": {"status": {"id": 1}}},
]
A = "dc2a84b64fed7128aaad497c89685685"
B = "8e3176667e5d2fbd60ee2d4d39635904"
C = "f32d6965462697e503c636f1318f2e95"
D = "3fb442d4f869825a561a5d0c25181e5e"
FIRST, SECOND = "20120801", "20120802"


@pytest.fixture
def statuses(spark, tmp_path):
    land_json(tmp_path / "feed", FEED)
    return read_statuses(spark, str(tmp_path / "feed"))


def test_raw_rows(statuses):
    columns = [
        "name",
        "yymmdd",
        "id",
        "usertz",
        "followers",
        "time",
        "place",
        "hash",
        "rtcnt",
    ]
    assert collect_sorted_rows(to_raw(statuses), *columns) == [
        ("u1", FIRST, A, "Central Time", 10, 509, "US", "Spark", 3),
        ("u2", FIRST, B, None, None, 130845, None, "spark spark", 5),
        ("u2", FIRST, B, None, None, 130845, None, "spark spark", 5),
        ("u3", FIRST, C, None, None, 235959, None, "Spark", 1),
        ("u4", SECOND, D, None, None, 1, None, None, None),
    ]


def test_language_filter_is_configurable(statuses):
    assert collect_sorted_rows(to_raw(statuses, "es"), "mess", "yymmdd") == [
        ("hola", None)
    ]


def test_sentences(statuses):
    assert collect_sorted_rows(sentence_table(to_raw(statuses))) == [
        (FIRST, B, "big data is fun", "spark spark", 5),
        (FIRST, B, "big data is fun", "spark spark", 5),
        (FIRST, A, "big data is big", "spark", 3),
        (FIRST, A, "big data is fun", "spark", 3),
        (SECOND, D, "two words", None, None),
    ]


def test_word_index(spark, statuses, tmp_path):
    lexicon = spark.read.parquet(make_settings(tmp_path)["lexicon_path"])
    assert collect_sorted_rows(
        word_index(sentence_table(to_raw(statuses)), lexicon)
    ) == [
        (FIRST, "big", True, True, False, False, 2, f"{B},{A}", 19),
        (FIRST, "data", False, False, False, True, 2, f"{B},{A}", 16),
        (FIRST, "fun", True, False, False, True, 2, f"{B},{A}", 13),
        (FIRST, "is", False, False, True, False, 2, f"{B},{A}", 16),
        (SECOND, "two", False, False, False, False, 1, D, None),
        (SECOND, "words", False, False, False, False, 1, D, None),
    ]


def test_pattern_index(statuses):
    assert collect_sorted_rows(pattern_index(sentence_table(to_raw(statuses)))) == [
        (FIRST, "big", "data", "is", 2, f"{B},{A}", 16),
        (FIRST, "data", "is", "big", 1, A, 3),
        (FIRST, "data", "is", "fun", 2, f"{B},{A}", 13),
    ]


def test_hashtag_index(statuses):
    assert collect_sorted_rows(hashtag_index(to_raw(statuses))) == [
        (FIRST, "Spark", 2, f"{A},{C}", 4),
        (FIRST, "spark", 1, B, 20),
    ]


def test_counters_preserve_json_number_formatting(spark, tmp_path):
    line = '{"retweet_count" : 1.50,"user":{"followers_count":1e3 ,"friends_count":-0}}'
    land_json(tmp_path, [line])
    counters = ["retweet_count", "user.followers_count", "user.friends_count"]
    assert collect_sorted_rows(read_statuses(spark, str(tmp_path)), *counters) == [
        ("1.50", "1e3", "-0")
    ]
