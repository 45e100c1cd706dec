"""Settings for the daily job and the collector service, validated at startup."""

import dataclasses
import itertools
import re
import tomllib
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import Any, Self

from postloom.operators.postings import IndexLayout
from postloom.sources.tables import ROWS_PER_RAW_FILE

FILE_FORMATS = ("parquet", "tsv")

# These settings are None when disabled, which is written as ``false`` in a settings file.
_NULLABLE_SETTINGS = {
    "backup_path",
    "database",
    "interval",
    "bytes_per_batch",
    "raw_table_name",
    "track_terms_path",
}


class SettingsError(ValueError):
    """Raised when a setting is missing or invalid."""


@dataclasses.dataclass(frozen=True, kw_only=True)
class Settings:
    """Input and output settings for the daily job.

    Attributes:
        raw_path: Path to the raw table.
        tables_path: Root directory of the four published tables.
        lexicon_path: Path to a Parquet table with ``word`` and ``pos`` columns.
        backup_path: Backup location for raw partitions. Pass ``None`` explicitly to disable.
        database: Catalog database in which to register the four tables, or ``None``.
        file_format: Format of the raw and published tables: ``parquet`` or ``tsv``.
        rows_per_file: Maximum number of rows per raw file.
        keep_dots: Whether cleaning preserves periods, so that text can be split into sentences.
        index_layout: ``whole``, ``sharded`` or ``counts``; see :class:`IndexLayout`. The ``whole``
            layout supports up to about 60 million posts per term per day.
        shard_digits: Number of hex digits of an id used as the shard key in the sharded layout.
    """

    raw_path: str
    tables_path: str
    lexicon_path: str
    backup_path: str | None
    database: str | None
    file_format: str = "parquet"
    rows_per_file: int = ROWS_PER_RAW_FILE
    keep_dots: bool = True
    index_layout: str = "whole"
    shard_digits: int = 1

    def __post_init__(self) -> None:
        values = dataclasses.asdict(self)
        _reject_missing_settings(
            name
            for name, value in values.items()
            if value == "" or (value is None and name not in _NULLABLE_SETTINGS)
        )
        _reject_nested_paths(
            {name: v for name, v in values.items() if name.endswith("_path") and v}
        )
        if self.file_format not in FILE_FORMATS:
            raise SettingsError(f"file_format must be one of {', '.join(FILE_FORMATS)}")
        if type(self.rows_per_file) is not int or self.rows_per_file < 1:
            raise SettingsError("rows_per_file must be a positive whole number")
        _validate_identifier("database", self.database)
        try:
            IndexLayout(self.index_layout, self.shard_digits)
        except ValueError as error:
            raise SettingsError(str(error)) from error

    @property
    def layout(self) -> IndexLayout:
        return IndexLayout(self.index_layout, self.shard_digits)

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Self:
        """Build settings from a mapping, which may also contain service-only keys."""
        known_keys = {field.name for field in dataclasses.fields(ServiceSettings)}
        if unknown_keys := sorted(values.keys() - known_keys):
            raise SettingsError(f"unknown settings: {', '.join(unknown_keys)}")
        fields = dataclasses.fields(cls)
        _reject_missing_settings(
            field.name
            for field in fields
            if field.default is dataclasses.MISSING and field.name not in values
        )
        provided = {
            field.name: values[field.name] for field in fields if field.name in values
        }
        disabled = {
            name: None for name in _NULLABLE_SETTINGS if provided.get(name) is False
        }
        return cls(**provided | disabled)

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load settings from a TOML file with one key per attribute."""
        try:
            return cls.from_mapping(
                tomllib.loads(Path(path).read_text(encoding="utf-8"))
            )
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"cannot read settings from {path}: {error}") from error


@dataclasses.dataclass(frozen=True, kw_only=True)
class ServiceSettings(Settings):
    """Settings for the collector service, extending those of the daily job.

    Attributes:
        feed_path: Landing directory for JSON Lines files.
        checkpoint_path: Checkpoint location of the streaming query.
        language: The account language to collect.
        interval: Trigger interval. ``None`` processes the available files and stops.
        bytes_per_batch: Micro-batch size in bytes when processing a backlog.
        defer_late_rows: Defer reprocessing a completed day with late-arriving rows until the next
            rollover or restart. This avoids rewriting its index files for every small batch.
        raw_table_name: The raw table's name in the ``database``, or ``None``.
        track_terms: Collect only statuses containing one of these terms. With no terms, collect all.
        track_terms_path: Path to a Parquet table with additional terms in a ``term`` column.
    """

    feed_path: str
    checkpoint_path: str
    language: str
    rows_per_file: int = dataclasses.field()
    interval: str | None = "1 minute"
    bytes_per_batch: int | None = None
    defer_late_rows: bool = False
    raw_table_name: str | None = None
    track_terms: Sequence[str] = ()
    track_terms_path: str | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        if isinstance(self.track_terms, str):
            raise SettingsError("track_terms must be a list")
        if self.raw_table_name is not None and self.database is None:
            raise SettingsError("raw_table_name needs a database")
        _validate_identifier("raw_table_name", self.raw_table_name)


def validate_days(days: Iterable[str]) -> list[str]:
    """Check that each day is a valid ``yyyyMMdd`` date and return them deduplicated and sorted."""
    days = [days] if isinstance(days, str) else list(days)
    for day in days:
        try:
            is_valid = re.fullmatch("[0-9]{8}", day) and date.fromisoformat(day)
        except (TypeError, ValueError):
            is_valid = False
        if not is_valid:
            raise SettingsError(f"not a day of the form yyyyMMdd: {day!r}")
    return sorted(set(days))


def _reject_missing_settings(names: Iterable[str]) -> None:
    if missing := sorted(names):
        raise SettingsError(f"missing settings: {', '.join(missing)}")


def _validate_identifier(setting: str, identifier: str | None) -> None:
    if identifier is not None and not re.fullmatch(r"\w+", identifier, re.ASCII):
        raise SettingsError(f"{setting} may hold only letters, digits and underscores")


def _reject_nested_paths(paths: Mapping[str, str]) -> None:
    for (name, path), (other_name, other_path) in itertools.permutations(
        paths.items(), 2
    ):
        if f"{path.rstrip('/')}/".startswith(f"{other_path.rstrip('/')}/"):
            raise SettingsError(f"{name} must not be or lie inside {other_name}")
