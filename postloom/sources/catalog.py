"""Register external tables in the Spark catalog."""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from postloom.sources.locations import locate
from postloom.sources.tables import NULL_PARTITION, PartitionedTable


@dataclass(frozen=True)
class CatalogTable:
    """An external table named ``database.name``. Catalog queries see only registered partitions."""

    table: PartitionedTable
    database: str
    name: str

    @property
    def full_name(self) -> str:
        return f"`{self.database}`.`{self.name}`"

    def exists(self) -> bool:
        return self.table.spark.catalog.tableExists(self.full_name)

    def read(self) -> DataFrame:
        return self.table.spark.table(self.full_name).select(self.table.schema.names)

    def register(
        self, partitions: Iterable[str], earlier: Callable[[], list[str]] = list
    ) -> None:
        """Add or refresh partitions. When creating the table, also add those from ``earlier``."""
        spark = self.table.spark
        partitions = set(partitions)
        if self.exists():
            self._check_location()
        else:
            self._create()
            partitions.update(earlier())
        if partitions:
            clauses = " ".join(map(self._partition_clause, sorted(partitions)))
            spark.sql(f"ALTER TABLE {self.full_name} ADD IF NOT EXISTS {clauses}")
            spark.catalog.refreshTable(self.full_name)

    def _partition_clause(self, partition: str) -> str:
        value = "NULL" if partition == NULL_PARTITION else _sql_literal(partition)
        return f"PARTITION ({self.table.partition_by[0]} = {value})"

    def _create(self) -> None:
        table, uri = self.table, self.table.location.uri
        db_location = _sql_literal(uri.rpartition("/")[0])
        table.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {db_location}"
        )
        table.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name} ({table.schema.toDDL()}) "
            f"USING {table.sql_format} PARTITIONED BY ({', '.join(table.partition_by)}) "
            f"LOCATION {_sql_literal(uri)}"
        )

    def _check_location(self) -> None:
        spark = self.table.spark
        description = spark.sql(
            f"DESCRIBE EXTENDED {self.full_name} AS JSON"
        ).collect()[0][0]
        location = json.loads(description).get("location")
        if location is None or locate(spark, location).uri != self.table.location.uri:
            raise ValueError(
                f"{self.full_name} already names {location}, not {self.table.path}"
            )


def _sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
