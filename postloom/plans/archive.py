"""Archive and restore raw day partitions. The source of a copy is never modified."""

from collections.abc import Iterable

from postloom.settings import validate_days
from postloom.sources.journal import Journal
from postloom.sources.tables import PartitionedTable


def finished_days(raw: PartitionedTable) -> list[str]:
    """Return all stored days except the latest, which is still being ingested."""
    return raw.partitions()[:-1]


def archive_days(
    raw: PartitionedTable, archive_path: str, days: Iterable[str] | None = None
) -> list[str]:
    """Archive days (default: finished days), overwriting old copies. Returns the days copied."""
    return _copy_days(raw, archive_path, finished_days(raw) if days is None else days)


def restore_days(
    raw: PartitionedTable, archive_path: str, days: Iterable[str] | None = None
) -> list[str]:
    """Overwrite raw days (default: all archived) from the archive. Returns the days restored."""
    archive = raw.at(archive_path)
    Journal(raw).recover()
    return _copy_days(archive, raw.path, archive.partitions() if days is None else days)


def open_copy_table(source: PartitionedTable, path: str) -> PartitionedTable:
    """Return the target table for copying ``source.verbatim()`` to a non-overlapping path."""
    target = source.at(path)
    if source.location.overlaps(target.location):
        raise ValueError(f"{source.path} and {target.path} must be separate locations")
    return target.verbatim()


def _copy_days(source: PartitionedTable, path: str, days: Iterable[str]) -> list[str]:
    target = open_copy_table(source, path)
    # Skip days missing from the source to avoid overwriting their only remaining copy.
    stored_days = source.stored(validate_days(days))
    if stored_days:
        Journal(source).require_settled(stored_days)
        target.replace(source.verbatim().read(stored_days), stored_days, cluster=False)
    return stored_days
