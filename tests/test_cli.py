import json

import pytest

from postloom import cli
from tests.builders import (
    at,
    data_files,
    land_json,
    collect_sorted_rows,
    make_settings,
    status,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI command using a settings file in ``tmp_path``."""
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    settings = make_settings(
        tmp_path,
        feed_path=str(tmp_path / "feed"),
        checkpoint_path=str(tmp_path / "checkpoint"),
        language="en",
        rows_per_file=100,
        interval=False,
    )
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        "\n".join(f"{key} = {json.dumps(value)}" for key, value in settings.items())
    )
    return lambda command, *args: cli.main(
        [command, str(settings_path), *map(str, args)]
    )


def test_feed_to_search_end_to_end(spark, tmp_path, run, capsys):
    land_json(tmp_path / "feed", [status("big data"), status("tomorrow", at(days=1))])
    run("collect")
    land_json(
        tmp_path / "replayed", [status("big data"), status("big day", name="bob")]
    )
    run("load", tmp_path / "replayed", "--merge")
    run("compact")
    assert "compacted: 20130102" in capsys.readouterr().out
    run("backfill")

    run("search", "words", "BIG -data", "--output", tmp_path / "hits")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "hits")), "name") == [
        ("bob",)
    ]
    run("export", tmp_path / "export")
    assert [
        len(f.read_text().splitlines()) for f in data_files(str(tmp_path / "export"))
    ] == [2]
    with pytest.raises(SystemExit):
        run("export", tmp_path / "raw")


def test_collection_and_analysis_as_separate_commands(spark, tmp_path, run):
    land_json(tmp_path / "feed", [status("big data"), status("tomorrow", at(days=1))])
    run("collect", "--no-analysis")
    run("backlog", "--output", tmp_path / "before")
    run("analyse")
    run("register")
    run("backlog", "--output", tmp_path / "after")
    run("reconcile", tmp_path / "settings.toml", "--output", tmp_path / "differences")
    before, after, differences = (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / name)))[:1]
        for name in ("before", "after", "differences")
    )
    assert before + after + differences == [
        ("20130102", 1, "missing"),
        ("20130102", 1, "current"),
    ]


def test_maintenance_commands(spark, tmp_path, run, capsys):
    deleted_status = status("regret", id=1)
    feed = [
        status("kept"),
        deleted_status,
        status("", at(days=1)),
        {"delete": {"status": {"id": 1}}},
    ]
    land_json(tmp_path / "feed", feed)
    run("load", tmp_path / "feed")
    run("daily", "20130102")
    run("withdraw", tmp_path / "feed")
    run("archive")
    run("restore", "20130102")
    assert "archived: 20130102\nrestored: 20130102" in capsys.readouterr().out

    run("weekly")
    weekly = spark.read.parquet(str(tmp_path / "tables" / "weekly_index"))
    assert collect_sorted_rows(weekly, "term", "cnt") == [("kept", 1)]
    run("authors", "--output", tmp_path / "profiles")
    profiles = spark.read.parquet(str(tmp_path / "profiles"))
    assert collect_sorted_rows(profiles, "name", "n_posts") == [("ann", 1)]
    run("purge", "--output", tmp_path / "purged")
    assert set(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "purged")), "rows_after")
    ) == {(0,)}


def test_malformed_date_raises_usage_error(run, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("daily", "2013-01-02")
    assert "yyyyMMdd" in capsys.readouterr().err


def test_lists_queries_with_descriptions(capsys):
    cli.main(["queries"])
    assert "word_index: Build the daily index of words" in capsys.readouterr().out
