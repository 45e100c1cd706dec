"""Tests for WARC archives. All pages and URLs are synthetic."""

import gzip
from collections import Counter

import pytest

from postloom.execution import session_setting
from postloom.llm.capture_index import search_shard
from postloom.llm.task_files import SharedFolder
from postloom.llm.warc import read_captures, resolve_revisits, write_archive
from postloom.llm.warc_records import url_key
from tests.builders import make_df, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
HOT_URL = "https://www.example.org/hot"
LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    *((n, HOT_URL, LARGE) for n in range(60)),
    *(
        (n, f"http://host{n % 5}.example.net/{n}", f"<p>{n}</p>")
        for n in range(60, 160)
    ),
    (160, None, None),
    (161, "", ""),
    (162, "http://example.com/a b\r\nWARC-Type: x/é", "a\r\n\r\nWARC/1.1\r\n\r\n"),
    (163, "not a url", SMALL),
    (164, "http://[::1]:80/", SMALL),
    (165, "http://example.com/long", "long 😀 " * 300_000),
    (59, HOT_URL, LARGE),
    (None, "http://example.com/nameless", LARGE),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web archive")
    pages = make_df(
        spark, [(*page, 0) for page in PAGES], f"{PAGES_SCHEMA}, payload int"
    ).repartition(3)
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        write_archive(pages, str(path), file_bytes=10_000, block_lines=4)
    return path


def test_all_pages_round_trip(spark, archive, no_broadcasts):
    records = resolve_revisits(
        read_captures(make_df(spark, PAGES, PAGES_SCHEMA), str(archive))
    )
    actual = records.select(
        "page_id", records.payload.cast("string"), "record_type", "refers_to"
    )
    expected = [
        (
            n,
            html or "",
            *(("revisit", 59) if html == LARGE and n != 59 else ("response", None)),
        )
        for n, _, html in PAGES
    ]
    assert Counter(map(tuple, actual.collect())) == Counter(expected)


def test_writes_well_formed_warc_files_with_deduplicated_payloads(archive):
    type_counts, all_bytes = Counter(), b""
    files = list((archive / "records").iterdir())
    for file in files:
        remaining = gzip.decompress(file.read_bytes())
        all_bytes += remaining
        while remaining:
            header_block, _, remaining = remaining.partition(b"\r\n\r\n")
            version, *lines = header_block.decode("ascii").split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            length = int(headers["Content-Length"])
            assert (version, remaining[length : length + 4]) == (
                "WARC/1.1",
                b"\r\n\r\n",
            )
            type_counts[headers["WARC-Type"]] += 1
            remaining = remaining[length + 4 :]
    assert len(files) > 3
    assert type_counts == {
        "warcinfo": len(files),
        "revisit": 60,
        "response": len(PAGES) - 60,
    }
    assert all_bytes.count(LARGE.encode()) == PAGES.count((59, HOT_URL, LARGE))


def test_lookup_matches_url_variants_across_shards(spark, archive):
    urls = [
        ("HTTP://Example.org:80/hot#top",),
        (HOT_URL,),
        ("http://aaa/",),
        ("http://zzz.zzz/",),
    ]
    records = read_captures(make_df(spark, urls, "url string"), str(archive))
    assert collect_sorted_rows(records, "page_id") == [(n,) for n in [*range(60), 59]]
    matching_shards = [
        file
        for file in archive.glob("index/*.idx")
        if url_key(HOT_URL) in file.read_text()
    ]
    assert len(matching_shards) > 1


def test_lookup_reads_only_matching_block(archive, tmp_path):
    (idx_file,) = archive.glob("index/00002-*.idx")
    (cdx_file,) = archive.glob("index/00002-*.cdx.gz")
    key, _, offset, length = idx_file.read_text().splitlines()[2].split()
    start = int(offset)
    end = int(offset) + int(length)
    data = cdx_file.read_bytes()
    (tmp_path / "blocks").write_bytes(
        bytes(start) + data[start:end] + bytes(len(data) - end)
    )
    (tmp_path / "directory").write_text(idx_file.read_text())
    locations = search_shard(
        SharedFolder(f"file:{tmp_path}"), "blocks", "directory", [key]
    )
    assert [location[0] for location in locations] == [key]


def test_url_key_reverses_host():
    key = url_key("https://me@www.Blog.Example.org:443/A?b=2&a=1#x")
    assert key == "org,example,blog)/a?a=1&b=2"
    assert url_key("http://example.org:8080") == "org,example:8080)/"


def test_failed_write_leaves_no_visible_file(tmp_path):
    with pytest.raises(ZeroDivisionError), SharedFolder(str(tmp_path)).create(
        "a", ".gz"
    ) as file:
        file.append(b"half")
        raise ZeroDivisionError
    assert not list(tmp_path.glob("[!.]*"))


def test_empty_archive_returns_no_captures_and_rejects_overwrite(spark, tmp_path):
    write_archive(make_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert (
        read_captures(make_df(spark, PAGES[:1], PAGES_SCHEMA), str(tmp_path)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_archive(make_df(spark, [], PAGES_SCHEMA), str(tmp_path))
