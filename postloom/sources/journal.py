"""Write-ahead journal for exactly-once table writes that survive interruption at any point.

Overwriting a partition from another table is idempotent. Appending is not, and neither is
rewriting a partition from its own rows. Such a change is first written in full to a staging
directory, then recorded as pending, and only then applied. The next writer completes any pending
change before making its own. Only one writer per table may run at a time.

A run removes only its own staging directory. Those left by interrupted runs can be deleted
manually whenever no writer is running and ``pending.json`` is empty.
"""

import dataclasses
import json
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame

from postloom.execution import cached
from postloom.sources.locations import Location, NewFolder
from postloom.sources.tables import PartitionedTable

_MOVE_THREADS = 64
_FILES_PER_CHUNK = 16


class BatchLabel(NamedTuple):
    """Identifies a stream's micro-batch. Batches arrive in order, so only the latest is tracked."""

    stream: str
    number: int = 0


Label = str | BatchLabel


@dataclasses.dataclass(frozen=True)
class _Change:
    staging: str
    partitions: list[str]
    labels: list[BatchLabel]
    overwrite: bool


class Journal:
    """Applies changes to a table, storing their labels in ``_journal`` as idempotency keys."""

    def __init__(self, table: PartitionedTable):
        self.table = table
        self._folder = table.location / "_journal"
        self._pending = self._folder / "pending.json"
        self._changes = self._folder / "changes.json"

    def recover(self) -> None:
        """Complete any pending change left by an interrupted run."""
        if change := self._pending_change():
            self._apply(change, resumed=True)

    def require_settled(self, partitions: Sequence[str]) -> None:
        """Raise if a pending rewrite may have left these partitions empty. Intended for readers."""
        change = self._pending_change()
        if change and change.overwrite and set(partitions) & set(change.partitions):
            raise RuntimeError(
                f"a rewrite of {self.table.path} is unfinished; run it again first"
            )

    def has(self, label: Label) -> bool:
        """Return whether a change with this label has been committed."""
        self.recover()
        stream, batch_id = _as_batch_label(label)
        return _read_json_or_empty(self._receipt(stream)).get("number", -1) >= batch_id

    def latest_changes(self) -> dict[str, str]:
        """Return a version token per partition, so that readers can detect journaled changes."""
        return _read_json_or_empty(self._changes)

    def append(self, df: DataFrame, label: Label | None = None) -> list[str]:
        """Append rows unless the label is already committed. Return their partitions either way."""
        self.recover()
        if label is not None and self.has(label):
            return _read_json_or_empty(self._receipt(_as_batch_label(label).stream))[
                "partitions"
            ]
        return self._commit(
            df, None, [] if label is None else [label], cluster=True
        ).partitions

    def append_missing(self, df: DataFrame, key: str) -> None:
        """Append rows whose unique ``key`` is not in the table, so reruns add no duplicates."""
        self.recover()
        if any(self.table.location.names()):
            existing_df = self.table.read(self.table.partitions_of(df, with_null=True))
            df = df.join(existing_df.select(key), key, "left_anti")
        self.append(df)

    def rewrite(
        self,
        partitions: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        labels: Sequence[Label] = (),
        cluster: bool = True,
    ) -> None:
        """Overwrite the given partitions by applying ``transform`` to their current rows.

        This is a no-op if labels are given and all of them are already committed.
        """
        self.recover()
        if partitions and not (labels and all(map(self.has, labels))):
            self._commit(
                transform(self.table.read(partitions)), partitions, labels, cluster
            )

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], labels: Sequence[Label] = ()
    ) -> None:
        """Replace existing rows that match on ``key_cols`` and insert the rest."""
        self.rewrite(
            self.table.partitions_of(df),
            lambda existing_df: existing_df.join(
                df, list(key_cols), "left_anti"
            ).unionByName(df),
            labels,
        )

    def accumulate(
        self,
        df: DataFrame,
        agg_fn: Callable[[DataFrame], DataFrame],
        labels: Sequence[Label],
    ) -> None:
        """Merge rows into an aggregate table. ``agg_fn`` must also re-aggregate its own output."""
        with cached(agg_fn(df)) as agg_df:
            partitions = self.table.partitions_of(agg_df)
            self.rewrite(
                partitions,
                lambda existing_df: agg_fn(existing_df.unionByName(agg_df)),
                labels,
            )

    def _commit(
        self,
        df: DataFrame,
        replaced_partitions: Sequence[str] | None,
        labels: Sequence[Label],
        cluster: bool,
    ) -> _Change:
        staging_dir = NewFolder(self._folder, "staged")
        staged = self._staged(staging_dir.name)
        try:
            staged.append(df, cluster)
        except Exception:
            staging_dir.remove()
            raise
        change = _Change(
            staging=staging_dir.name,
            partitions=list(replaced_partitions or staged.partitions()),
            labels=[_as_batch_label(label) for label in labels],
            overwrite=any(
                self.table.folder(name).exists() for name in replaced_partitions or ()
            ),
        )
        self._pending.write_text(json.dumps(dataclasses.asdict(change)))
        self._apply(change)
        staging_dir.remove()
        return change

    def _apply(self, change: _Change, resumed: bool = False) -> None:
        staged = self._staged(change.staging)
        if not staged.location.exists():
            raise FileNotFoundError(
                f"the rows of a pending change are gone from {staged.path}"
            )
        if change.overwrite:
            self.table.replace(staged.read(), change.partitions, cluster=False)
        else:
            with ThreadPoolExecutor(_MOVE_THREADS) as pool:
                list(
                    pool.map(
                        _move,
                        _pending_moves(staged.location, self.table.location, resumed),
                    )
                )
        versions = self.latest_changes() | dict.fromkeys(
            change.partitions, change.staging
        )
        self._changes.write_text(json.dumps(versions))
        for stream, batch_id in change.labels:
            commit_record = {"number": batch_id, "partitions": change.partitions}
            self._receipt(stream).write_text(json.dumps(commit_record))
        self._pending.write_text("")

    def _pending_change(self) -> _Change | None:
        # A missing or truncated entry means the table has not been modified yet.
        entry = _read_json_or_empty(self._pending)
        return _Change(**entry) if entry else None

    def _staged(self, name: str) -> PartitionedTable:
        return self.table.at(f"{self._folder.path}/{name}")

    def _receipt(self, stream: str) -> Location:
        return self._folder / f"applied/{quote(stream, safe='')}.json"


class _Move(NamedTuple):
    source: Location
    target: Location
    names: list[str]


def _pending_moves(
    source: Location, target: Location, resumed: bool
) -> Iterator[_Move]:
    """Yield the remaining moves in chunks for the thread pool. New directories are moved whole.

    Spark's file names are unique, so the target's files are listed only during recovery, when a
    store that renames by copying may have left a file in both locations.
    """
    names = source.all_names()
    may_collide = resumed or any("=" in name for name in names)
    existing_names = set(target.all_names() if may_collide else ())
    for name in names:
        if name in existing_names and "=" in name:
            yield from _pending_moves(source / name, target / name, resumed)
    new_names = [name for name in names if name not in existing_names]
    for start in range(0, len(new_names), _FILES_PER_CHUNK):
        yield _Move(source, target, new_names[start : start + _FILES_PER_CHUNK])


def _move(share: _Move) -> None:
    for name in share.names:
        (share.source / name).move_to(share.target / name)


def _as_batch_label(label: Label) -> BatchLabel:
    return BatchLabel(label) if isinstance(label, str) else label


def _read_json_or_empty(file: Location) -> dict:
    """Read a JSON file, returning an empty dict if it is missing or truncated."""
    try:
        return json.loads(file.read_text() or "")
    except json.JSONDecodeError:
        return {}
