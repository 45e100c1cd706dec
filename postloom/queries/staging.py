"""Stage a captured dataset in the storage formats that the jobs expect."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from postloom.execution import is_small_input, spread
from postloom.plans.daily import DailyJob
from postloom.settings import Settings
from postloom.sources.dataset import load, table_path
from postloom.sources.scratch import scratch_path
from postloom.sources.tables import PartitionedTable, raw_table
from postloom.sources.tsv import TsvTable, raw_tsv_table


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load and repartition a table for expensive per-row work that has no initial shuffle."""
    return spread(load(spark, data_dir, name))


def store_and_read_by_day(df: DataFrame, purpose: str, *sort_by: str) -> DataFrame:
    """Write a day-partitioned table and read it back. Reruns overwrite only their partitions."""
    spark = df.sparkSession
    table = PartitionedTable(
        spark, scratch_path(spark, purpose), df.schema, sort_by=sort_by
    )
    # Sorted tables are indexes. Their posting lists are already shuffled, so they can skip this one.
    table.replace(df, cluster=not sort_by or is_small_input(df))
    return table.read()


def stage_raw_posts(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> PartitionedTable:
    """Append ``raw_posts`` to a raw table and return the table."""
    table = raw_table(spark, path or scratch_path(spark, "raw"))
    posts = load(spark, data_dir, "raw_posts")
    # Raw files are small anyway, so the tasks of a large input fill them without a shuffle.
    table.append(posts, cluster=is_small_input(posts))
    return table


def stage_spool(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> TsvTable:
    """Write ``spool_lines`` verbatim to text files partitioned by day."""
    table = raw_tsv_table(spark, path or scratch_path(spark, "spool"))
    table.verbatim().append(load(spark, data_dir, "spool_lines"))
    return table


def new_database_name() -> str:
    """Generate a unique database name so that queries in a session do not collide."""
    return f"postloom_{uuid.uuid4().hex}"


def scratch_settings(
    spark: SparkSession, data_dir: str, **overrides: object
) -> dict[str, object]:
    """Build settings for a daily job in scratch space, with its own backup path and database."""
    base_dir = scratch_path(spark, "daily")
    return {
        "raw_path": f"{base_dir}/raw",
        "tables_path": f"{base_dir}/tables",
        "backup_path": f"{base_dir}/backup",
        "lexicon_path": table_path(data_dir, "lexicon"),
        "database": new_database_name(),
    } | overrides


def job_on_raw_posts(spark: SparkSession, data_dir: str) -> DailyJob:
    """Stage ``raw_posts`` and return a daily job with backup disabled. Nothing is published yet."""
    settings = Settings.from_mapping(
        scratch_settings(spark, data_dir, backup_path=None)
    )
    stage_raw_posts(spark, data_dir, settings.raw_path)
    return DailyJob.from_settings(spark, settings)
