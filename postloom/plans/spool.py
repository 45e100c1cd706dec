"""Validate and migrate legacy raw TSV files."""

from pyspark.sql import DataFrame, SparkSession

from postloom.execution import run_concurrently
from postloom.operators.spool import filter_damaged_lines, validate_lines, recover_rows
from postloom.schemas import BOOLEAN, LONG, RAW_POSTS, SPOOL_LINES, STRING, record
from postloom.sources.journal import Journal
from postloom.sources.tables import ROWS_PER_RAW_FILE, PartitionedTable


def quarantine_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the table that stores damaged lines verbatim with their ``verdict``."""
    return PartitionedTable(spark, path, record(SPOOL_LINES, verdict=STRING))


def migrated_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open a raw table that also records each row's source line and whether it moved partitions."""
    schema = record(record(line_id=LONG), RAW_POSTS, refiled=BOOLEAN)
    return PartitionedTable(spark, path, schema, rows_per_file=ROWS_PER_RAW_FILE)


def validate_spool(lines: DataFrame, quarantine: PartitionedTable) -> DataFrame:
    """Quarantine the damaged lines, and return ``n_fields`` and the ``verdict`` of every line."""
    Journal(quarantine).append_missing(filter_damaged_lines(lines), "line_id")
    return validate_lines(lines).drop("line")


def migrate_spool(
    lines: DataFrame, raw: PartitionedTable, quarantine: PartitionedTable
) -> None:
    """Write valid lines to the raw partition for their event date, and quarantine the rest.

    Lines that are already stored are skipped, so the migration is idempotent and can be run in
    batches. Each batch must contain whole files.
    """
    run_concurrently(
        lines.sparkSession,
        lambda: Journal(raw).append_missing(recover_rows(lines), "line_id"),
        lambda: validate_spool(lines, quarantine),
    )
