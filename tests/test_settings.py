from pathlib import Path

import pytest

from postloom.settings import ServiceSettings, Settings, SettingsError, validate_days

COMPLETE_SETTINGS = {
    "raw_path": "/data/raw",
    "tables_path": "/data/tables",
    "lexicon_path": "/data/lexicon",
    "backup_path": False,
    "database": "posts",
}


def test_false_backup_path_disables_backup():
    assert Settings.from_mapping(COMPLETE_SETTINGS).backup_path is None


def test_error_lists_all_missing_settings():
    with pytest.raises(
        SettingsError, match="checkpoint_path, feed_path, language, rows_per_file"
    ):
        ServiceSettings.from_mapping(COMPLETE_SETTINGS)


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"raw_path": ""}, "missing settings: raw_path"),
        ({"tables_path": None}, "missing settings: tables_path"),
        ({"backup_pth": "/typo"}, "unknown settings: backup_pth"),
        (
            {"backup_path": "/data/raw/copy"},
            "backup_path must not be or lie inside raw_path",
        ),
        ({"rows_per_file": 0}, "positive"),
        ({"file_format": "xml"}, "file_format"),
        ({"index_layout": "split"}, "index_layout"),
        ({"shard_digits": 0}, "shard_digits"),
        ({"database": "a`b"}, "database"),
    ],
)
def test_invalid_settings_are_rejected(change, complaint):
    with pytest.raises(SettingsError, match=complaint):
        Settings.from_mapping(COMPLETE_SETTINGS | change)


def test_example_settings_file_is_complete():
    example_path = Path(__file__).parents[1] / "settings.example.toml"
    assert ServiceSettings.from_file(example_path).language == "en"


def test_unreadable_file_raises_settings_error(tmp_path):
    with pytest.raises(SettingsError, match="cannot read"):
        Settings.from_file(tmp_path / "absent.toml")


@pytest.mark.parametrize(
    "day", ["2013-01-02", "130102", "20130230", "2013W011", "", None, 20130102]
)
def test_malformed_days_are_rejected(day):
    with pytest.raises(SettingsError, match="yyyyMMdd"):
        validate_days([day])


def test_days_are_sorted_and_deduplicated():
    assert validate_days(["20130102", "20121231", "20130102"]) == [
        "20121231",
        "20130102",
    ]
    assert validate_days("20130102") == ["20130102"]
