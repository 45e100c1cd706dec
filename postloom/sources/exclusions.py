"""Persistent exclusion lists that keep rows out of the published tables across rebuilds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postloom.operators.joins import join_lookup
from postloom.schemas import DAY, LONG, STRING, record
from postloom.sources.tables import PartitionedTable, bucket_of


class Exclusions:
    """Two tombstone tables under ``path``: purged authors per day, and withdrawn statuses."""

    def __init__(self, spark: SparkSession, path: str):
        author_schema = record(name=STRING, yymmdd=STRING)
        status_schema = record(status_id=LONG, bucket=STRING)
        self.authors = PartitionedTable(spark, f"{path}/purged_authors", author_schema)
        self.statuses = PartitionedTable(
            spark, f"{path}/withdrawn_statuses", status_schema, ("bucket",)
        )

    def purge(self, authors: DataFrame) -> None:
        """Record ``yymmdd`` and ``name`` pairs as purged. This is idempotent."""
        _append_new_rows(self.authors, authors.select(DAY, "name"))

    def withdraw(self, statuses: DataFrame) -> None:
        """Record each ``status_id`` as withdrawn, even if the status has not arrived yet."""
        _append_new_rows(
            self.statuses, statuses.select("status_id", bucket_of("status_id"))
        )

    def without_withdrawn(self, raw: DataFrame) -> DataFrame:
        """Filter out withdrawn statuses. Rows without a ``status_id`` cannot be withdrawn."""
        if "status_id" not in raw.columns or not self.statuses.partitions():
            return raw
        return join_lookup(
            raw, self.statuses.read().select("status_id"), "status_id", "left_anti"
        )

    def publishable(self, raw: DataFrame, days: Sequence[str]) -> DataFrame:
        """Filter withdrawn statuses and purged authors out of the raw rows for the given days."""
        active_df = self.without_withdrawn(raw)
        if not self.authors.location.exists() or not self.authors.stored(days):
            return active_df
        return join_lookup(
            active_df, self.authors.read(days), [DAY, "name"], "left_anti"
        )


def _append_new_rows(table: PartitionedTable, df: DataFrame) -> None:
    table.append(df.dropna().distinct().join(table.read(), df.columns, "left_anti"))
