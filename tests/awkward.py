"""Synthetic edge-case rows for every input table, including malformed records."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from postloom.sources.dataset import TABLE_SCHEMAS
from tests.builders import arrow_table, at, delivery, post, spool_line, status

MAX_INT = 2**31 - 1
SLOGAN = " ".join(f"w{number}" for number in range(40))

TEXTS = [
    None,
    "",
    " ",
    "...",
    ". . .",
    "RT",
    "RT RT: ART x",
    "a\tb\rc d e",
    "one.two three.four five six. seven",
    "ha ha ha ha ha ha",
    '<a href="x">link</a> &amp; <unclosed',
    "HTTP://X.Y www.a.b awww.ok http\u017f://not.a.link",
    "@Bob: mail a@b.c @BOB @bob_2 #Café #日本語 #",
    "\u212aelvin caf\u00e9 no\u00a0break wide\u3000space \U0001f600 100% c++",
    '"quoted" back\\slash null',
    "x" * 900,
    "big data is fun\u2028 big dat bag bigs",
]

RAW_POSTS = [
    *[post(f"text {i}", text, rtcnt=i % 3 or None) for i, text in enumerate(TEXTS)],
    *[post("copied", "big big data is big", hash="Tag tag Tag", rtcnt=MAX_INT)] * 3,
    post(
        "copied", "big big data is big", "20130115", hash="Tag tag Tag", rtcnt=MAX_INT
    ),
    post("only row of its day", None, "20121220"),
    post(
        "tags",
        "#a",
        hash=' a,b (c)*"d"  É é',
        place="us",
        name="",
        time=-5,
        followers=-1,
    ),
    post("no tags", "x", hash=" ,*", place="US", usertz=" zone ", time=246060),
    *[
        post(f"slogan {i}", f"lead{i % 2} {SLOGAN}", hash="p q", name=f"n{i}")
        for i in range(11)
    ],
    post("origin", "some long text", name="Bob", time=100, followers=-MAX_INT),
    post("origin twin", "some long text", name="BOB", time=100),
    post("later origin", "some long text", name="Bob", time=400, followers=MAX_INT),
    post("repost", "RT @bob: some long text", name="eve", time=300),
    post("repost at once", "RT @bob: some long text", name="eve", time=100),
    post("cut repost", "RT @BoB: some lo ...", "20130103", name="eve", time=0),
    post("emptied repost", "RT @bob:  ...", "20130106", time=1),
    post("untimed repost", "RT @bob: some long text", time=170),
]

STATUSES = [
    *[delivery(text, at(seconds=i), retweet_count="2") for i, text in enumerate(TEXTS)],
    *[
        delivery(
            "line\nfeed", tags=["a", "", "b\nc", None, "lost"], retweet_count="100+"
        )
    ]
    * 2,
    delivery("no list", entities=None),
    delivery("null entry", entities={"hashtags": [None, {"text": "lost"}]}),
    *[
        delivery("language", lang=lang)
        for lang in ["EN", "en ", "", None, "a/b=c%", "007"]
    ],
    *[
        delivery("count", retweet_count=count)
        for count in [
            "+7",
            "-0",
            " 7",
            "7\n",
            "1.0",
            "2147483648",
            "0" * 30 + "1",
            "٣",
            "",
        ]
    ],
    *[
        delivery("date", created_at=text)
        for text in [
            None,
            "Sat Feb 30 00:00:00 +0000 2013",
            "Wed Jan 02 24:00:00 +0000 2013",
            "Wed Jan 02 23:59:60 +0000 2013",
            "Wed jan 02 00:00:00 +0000 2013",
            "Wed Jan  2 00:00:00 +0000 2013",
            "Wed Jan 02 00:00:00 +0000 2013\n",
            "Mon Jan 02 00:05:09 -0830 2013",
            "Sun Mar 11 02:30:00 +0000 2012",
        ]
    ],
    *[
        delivery("on the edge", late=delay, tags=["edge"], name="edge")
        for delay in [
            -0.000001,
            3_600,
            3_600.000001,
            46_799.999999,
            46_800,
            86_400,
            86_400.000001,
        ]
    ],
    *[delivery("pauses", at(seconds=s), name="paused") for s in [0, 1_800, 3_601]],
]

STREAM_LINES = [
    (
        at(),
        json.dumps(
            status("withdrawn text here", id=2**63 - 1, retweet_count=4, tags=["w"])
        ),
    ),
    (
        at(),
        json.dumps(
            status("withdrawn text here", id=2**63 - 2, retweet_count=4, tags=["w"])
        ),
    ),
    (at(), json.dumps(status("withdrawn alone", at(days=-20), id=5))),
    *[
        (at(seconds=seconds), json.dumps({"delete": {"status": {"id": 2**63 - 1}}}))
        for seconds in [-60.000001, -60, 86_400, 86_400.000001]
    ],
    (at(seconds=10), '{"delete":{"status":{"id":5}}}'),
    (at(seconds=19.999999), '{"delete":{"status":{}}}'),
    *[
        (at(seconds=30), line)
        for line in [
            "",
            " \t",
            "{}",
            "[]",
            "null",
            '{"limit":{"track":7}}',
            '{"user":{"lang":"en"}}',
            ' {"text":"padded","user":{"lang":"en"}} ',
            '{"text":"cut","user":{"lang":"en"}',
            '{"text":"trailing","user":{"lang":"en"}} x',
            '{"text":"one too many","user":{"lang":"en"}}}',
            '{"text":"glued","user":{"lang":"en"}}{"text":"on"}',
            '[{"text":"listed","user":{"lang":"en"}}]',
            "{'text':'single quotes','user':{'lang':'en'}}",
            r'{"text":"says \"retweet_count\": 5, \u00e9\ud83d\ude00","user":{"lang":"en"}}',
        ]
    ],
]

SPOOL_LINES = [
    spool_line("235959", "before midnight"),
    spool_line("010101", "an hour and a second after"),
    spool_line("010100", "just an hour after"),
    spool_line("996000", "no valid time", rtcnt="100+"),
    *[spool_line("000030", 'a\ttab and\ra "return" one two three')] * 2,
    spool_line("000100", "closes the file"),
    spool_line("", "has no time"),
    spool_line("120000").replace("text", "garbled"),
    "\tno id\t\t\t\t\t\ttag\t1\tis left out",
    "",
    " \t \r",
    "only\ttwo",
]

SEARCHES = [
    ("words", " BIG  big -fun - ", None, None),
    ("words", "big -big", None, None),
    ("words", "-big", None, None),
    ("words", "\u212aelvin", None, None),
    ("words", None, None, None),
    ("words", "big", "20130115", "20130115"),
    ("phrase", "ha ha ha", None, None),
    ("phrase", "ha", "2013", None),
    ("phrase", "one two", None, None),
    ("phrase", SLOGAN, None, None),
    ("pattern", "* * *", "20130115", None),
    ("pattern", "big * is", "20130120", "20130101"),
    ("pattern", "big *", None, None),
    ("hashtag", " Tag ", None, None),
    ("hashtag", "", None, None),
    (None, "big", None, None),
]

ROWS = {
    "raw_posts": RAW_POSTS,
    "statuses": [row | {"seq": -i} for i, row in enumerate(STATUSES, start=1)],
    "stream_lines": [(-i, -1, *row) for i, row in enumerate(STREAM_LINES, start=1)],
    "spool_lines": [
        (i - 100, -1, "20130101", line) for i, line in enumerate(SPOOL_LINES)
    ],
    "lexicon": [
        ("big", "adj"),
        ("big", "adj"),
        ("big", "adv"),
        ("data", "noun"),
        ("Ha", "noun"),
    ],
    "track_terms": [("HA  ha",), ("c++",), ("%",), ("CAFÉ",), (" ",)],
    "searches": [(-i, *row) for i, row in enumerate(SEARCHES, start=1)],
}


# One row per table, with only the non-nullable columns populated.
MINIMAL_ROWS = {
    "raw_posts": [post("bare")],
    "statuses": [(1, at())],
    "stream_lines": [(1, 1, at(), "")],
    "spool_lines": [(1, 1, "20130102", "")],
    "lexicon": [("word", "noun")],
    "track_terms": [(None,)],
    "searches": [(1,)],
}


def write_minimal_dataset(output_dir: Path) -> None:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(MINIMAL_ROWS[name], schema), output_dir / f"{name}.parquet"
        )


def write_dataset(output_dir: Path, base_dir: Path) -> None:
    """Copy each table from ``base_dir`` to ``output_dir``, appending its edge-case rows."""
    for name, schema in TABLE_SCHEMAS.items():
        edge_cases = arrow_table(ROWS[name], schema)
        base_table = pq.read_table(base_dir / f"{name}.parquet").cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([base_table, edge_cases]), output_dir / f"{name}.parquet"
        )
