"""Command-line interface: ``python -m postloom COMMAND ...``."""

import argparse
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from postloom.execution import create_literal_df
from postloom.operators.ingest import DEFAULT_LANGUAGE, to_raw
from postloom.plans import (
    archive,
    compaction,
    corrections,
    daily,
    index_updates,
    loading,
)
from postloom.plans.authors import AuthorTable
from postloom.plans.reconciliation import reconcile_indexes
from postloom.queries import all_queries
from postloom.schemas import DAY, SEARCHES
from postloom.search.published import PublishedSearch
from postloom.search.saved import SEARCH_KINDS
from postloom.session import get_session
from postloom.settings import ServiceSettings, Settings, SettingsError, validate_days
from postloom.sources.feed import read_statuses
from postloom.sources.tsv import raw_tsv_table
from postloom.streaming.collector import collect
from postloom.streaming.service import Analysis, collect_and_index

Arguments = argparse.Namespace
Command = Callable[[Arguments], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        result = args.command(args)
    except SettingsError as error:
        parser.error(str(error))
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=60)


def _collect(args: Arguments) -> None:
    """Ingest the feed and publish each day once it has ended."""
    settings = ServiceSettings.from_file(args.settings)
    start_stream = collect if args.no_analysis else collect_and_index
    start_stream(get_session(), settings).awaitTermination()


def _analyse(args: Arguments) -> None:
    """Publish completed days ingested by a separately running collector."""
    settings = ServiceSettings.from_file(args.settings)
    analysis = Analysis(_create_daily_job(args), settings.defer_late_rows)
    analysis.catch_up()
    while args.every:
        time.sleep(args.every)
        analysis.catch_up()


def _backlog(args: Arguments) -> DataFrame:
    """Report the status of each raw day partition: open, missing, stale or current."""
    return daily.backlog(_create_daily_job(args)).orderBy(DAY, ascending=False)


def _register(args: Arguments) -> None:
    """Register the four tables' existing day partitions in the catalog without moving data."""
    warehouse = _create_daily_job(args).warehouse
    if warehouse.database is None:
        raise SettingsError("database is switched off")
    warehouse.register_stored_days()


def _reconcile(args: Arguments) -> DataFrame:
    """List the index entries that differ from those of an older installation."""
    old_job = daily.DailyJob.from_settings(
        get_session(), Settings.from_file(args.old_settings)
    )
    return reconcile_indexes(old_job.warehouse, _create_daily_job(args).warehouse)


def _load(args: Arguments) -> DataFrame:
    """Load a folder of JSON Lines files into the raw table for the next backfill to publish."""
    job = _create_daily_job(args)
    raw_df = to_raw(
        read_statuses(job.raw.spark, args.folder), args.language, keep=["status_id"]
    )
    return (loading.merge_raw if args.merge else loading.append_raw)(job.raw, raw_df)


def _daily(args: Arguments) -> None:
    """Back up, analyse and publish the given days."""
    settings = Settings.from_file(args.settings)
    days = validate_days(args.days)
    daily.run_daily(get_session(), settings, days)


def _backfill(args: Arguments) -> DataFrame:
    """Backfill unpublished partitions."""
    job = _create_daily_job(args)
    return daily.backfill(job, _resolve_days(args, job))


def _compact(args: Arguments) -> None:
    """Compact raw day partitions that have many small files."""
    job = _create_daily_job(args)
    days = _resolve_days(args, job)
    with job.keeping_current(days):
        print("compacted:", *compaction.compact_days(job.raw, days))


def _archive(args: Arguments) -> None:
    """Copy raw day partitions to the backup location."""
    job = _create_daily_job(args, needs_backup=True)
    print(
        "archived:",
        *archive.archive_days(job.raw, job.backup_path, _resolve_days(args, job)),
    )


def _restore(args: Arguments) -> None:
    """Restore raw day partitions from the backup location."""
    job = _create_daily_job(args, needs_backup=True)
    print("restored:", *archive.restore_days(job.raw, job.backup_path, args.days))


def _export(args: Arguments) -> None:
    """Export raw day partitions to a folder as TSV."""
    job = _create_daily_job(args)
    days = _resolve_days(args, job)
    target = raw_tsv_table(job.raw.spark, args.folder)
    if existing_days := target.stored(days):
        raise SettingsError(f"{args.folder} already holds {', '.join(existing_days)}")
    target.append(job.raw.read(days), cluster=False)


def _withdraw(args: Arguments) -> DataFrame:
    """Apply delete notices from a folder of JSON Lines files."""
    job = _create_daily_job(args)
    return corrections.apply_delete_notices(
        job, read_statuses(job.raw.spark, args.folder)
    )


def _purge(args: Arguments) -> DataFrame:
    """Purge accounts with excessive daily post volume from the published tables."""
    return corrections.purge_flooding_authors(_create_daily_job(args))


def _weekly(args: Arguments) -> None:
    """Roll up the weeks containing the given days into the weekly_index table."""
    job = _create_daily_job(args)
    path = f"{job.warehouse.path}/weekly_index"
    weekly_table = index_updates.weekly_table(job.raw.spark, path, job.warehouse.layout)
    index_updates.roll_up_weeks(job.warehouse, weekly_table, _resolve_days(args, job))


def _authors(args: Arguments) -> DataFrame:
    """Merge the given days into the authors table."""
    job = _create_daily_job(args)
    days = _resolve_days(args, job)
    authors = AuthorTable(job.raw.spark, f"{job.warehouse.path}/authors")
    authors.merge_days(job.raw.read(days), days)
    return authors.profiles()


def _search(args: Arguments) -> DataFrame:
    """Search the published indexes."""
    job = _create_daily_job(args)
    search_rows = [(1, args.kind, args.terms, None, None)]
    search = PublishedSearch(job.raw, job.warehouse, _resolve_days(args, job))
    return getattr(search, args.kind)(
        create_literal_df(job.raw.spark, search_rows, SEARCHES.toDDL())
    )


def _query(args: Arguments) -> DataFrame:
    """Run a named query on a captured dataset."""
    return all_queries()[args.name](get_session(), args.data_dir)


def _queries(_: Arguments) -> None:
    """List the available queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")


def _create_daily_job(args: Arguments, needs_backup: bool = False) -> daily.DailyJob:
    settings = Settings.from_file(args.settings)
    if needs_backup and settings.backup_path is None:
        raise SettingsError("backup_path is switched off")
    return daily.DailyJob.from_settings(get_session(), settings)


def _resolve_days(args: Arguments, job: daily.DailyJob) -> list[str]:
    return validate_days(args.days) or archive.finished_days(job.raw)


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "settings": {"help": "a TOML file of settings"},
        "old_settings": {"help": "the settings of the tables to compare with"},
        "--no-analysis": {
            "action": "store_true",
            "help": "leave that to the analyse command",
        },
        "--every": {
            "type": float,
            "help": "seconds between passes (default: one pass)",
        },
        "folder": {},
        "days": {"nargs": "+", "help": "as yyyyMMdd"},
        "--days": {
            "nargs": "+",
            "default": [],
            "help": "as yyyyMMdd (default: all finished)",
        },
        "--language": {"default": DEFAULT_LANGUAGE},
        "--merge": {
            "action": "store_true",
            "help": "insert only the posts that are missing",
        },
        "kind": {"choices": SEARCH_KINDS},
        "terms": {},
        "name": {"choices": list(all_queries()), "metavar": "name"},
        "data_dir": {},
        "--output": {"help": "a new folder to store the result in as Parquet"},
        "--show": {
            "type": int,
            "default": 20,
            "help": "how many rows to print otherwise",
        },
    }
    output_args = ["--output", "--show"]
    commands: dict[Command, list[str]] = {
        _collect: ["settings", "--no-analysis"],
        _analyse: ["settings", "--every"],
        _backlog: ["settings", *output_args],
        _register: ["settings"],
        _reconcile: ["settings", "old_settings", *output_args],
        _load: ["settings", "folder", "--language", "--merge", *output_args],
        _daily: ["settings", "days"],
        _backfill: ["settings", "--days", *output_args],
        _compact: ["settings", "--days"],
        _archive: ["settings", "--days"],
        _restore: ["settings", "days"],
        _export: ["settings", "folder", "--days"],
        _withdraw: ["settings", "folder", *output_args],
        _purge: ["settings", *output_args],
        _weekly: ["settings", "--days"],
        _authors: ["settings", "--days", *output_args],
        _search: ["settings", "kind", "terms", "--days", *output_args],
        _query: ["name", "data_dir", *output_args],
        _queries: [],
    }
    parser = argparse.ArgumentParser(prog="postloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **arg_specs[name])
    return parser
