"""Tables with Hive-style partition directories, such as ``yymmdd=20130102``."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from typing import ClassVar
from urllib.parse import unquote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postloom.execution import cluster_by
from postloom.schemas import DAY, STORED_RAW
from postloom.sources.locations import Location, locate, split_paths

ROWS_PER_RAW_FILE = 10_000
KEY_BUCKETS = 8

# Spark's partition name for null values. Rows without a date are stored here.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A reader may load a whole row group at once, and by default Parquet checks the row group size
# only every 10,000 rows. With posting lists, that many rows could take gigabytes.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}


@dataclasses.dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table. A "partition" is a value of its first partition column.

    Attributes:
        rows_per_file: Maximum number of rows per output file; 0 for no limit.
        sort_by: Columns to sort by within each file, for tables that serve lookups. Setting this
            also enables small row groups.
        optional: Columns that are written as null when missing from the input.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = (DAY,)
    rows_per_file: int = 0
    sort_by: Sequence[str] = ()
    optional: Sequence[str] = ()

    sql_format: ClassVar[str] = "parquet"

    @cached_property
    def location(self) -> Location:
        return locate(self.spark, self.path)

    def folder(self, partition: str) -> Location:
        if "/" in partition:
            raise ValueError(f"not a partition of {self.path}: {partition!r}")
        return self.location / f"{self.partition_by[0]}={partition}"

    def partitions(self, with_null: bool = False) -> list[str]:
        """List existing partitions in ascending order, excluding the null partition by default."""
        prefix = f"{self.partition_by[0]}="
        names = self.location.all_names()
        values = {
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        }
        return sorted(values if with_null else values - {NULL_PARTITION})

    def stored(self, partitions: Iterable[str]) -> list[str]:
        """Filter the given partitions to those that exist in the table."""
        return [
            partition for partition in partitions if self.folder(partition).exists()
        ]

    def partitions_of(self, df: DataFrame, with_null: bool = False) -> list[str]:
        """Return the distinct partition values in ``df``, in ascending order."""
        values = {
            value for (value,) in df.select(self._partition()).distinct().collect()
        }
        return sorted(values if with_null else values - {NULL_PARTITION})

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing any others."""
        if partitions is None:
            folders = (self.location / name for name in self.location.names())
            paths = [self.path]
        else:
            folders = [
                self.folder(name) for name in self.stored(sorted(set(partitions)))
            ]
            paths = [folder.path for folder in folders]
        # Spark needs at least one file to discover the partition columns.
        if not any(any(folder.names()) for folder in folders):
            return self._no_rows()
        return self._scan(paths)

    def files(
        self, partitions: Sequence[str], scan: DataFrame | None = None
    ) -> dict[str, frozenset[str]]:
        """Return each partition's file names, either current or as of when ``scan`` was created."""
        file_names: dict[str, set[str]] = {partition: set() for partition in partitions}
        df = self.read(partitions) if scan is None else scan
        for *_, folder, name in split_paths(df._jdf.inputFiles()):
            file_names[folder.partition("=")[2]].add(unquote(name))
        return {partition: frozenset(names) for partition, names in file_names.items()}

    def read_files(self, files: Mapping[str, Iterable[str]]) -> DataFrame:
        """Read one or more of the files returned by :meth:`files`."""
        folders = {
            self.folder(partition).path: names for partition, names in files.items()
        }
        return self._scan(
            [f"{folder}/{name}" for folder in folders for name in folders[folder]]
        )

    def append(self, df: DataFrame, cluster: bool = True) -> None:
        """Append rows as new files, creating partitions as needed. See also ``Journal``.

        With ``cluster``, rows are first shuffled by the partition columns, so that each task does
        not write a small file to every partition. Disable it if the data is already clustered.
        """
        self._save(self._writer(df, cluster).mode("append"), self.path)

    def replace(
        self,
        df: DataFrame,
        partitions: Sequence[str] | None = None,
        cluster: bool = True,
    ) -> None:
        """Overwrite partitions with the rows in ``df``, leaving other partitions unchanged.

        If ``partitions`` is given, only those are written, and any that get no rows are truncated.
        Otherwise, the partitions present in ``df`` are overwritten.
        """
        if partitions is not None:
            if not partitions:
                return
            df = df.filter(self._partition().isin(list(partitions)))
        old_files = {
            partition: self._any_file(partition) for partition in partitions or ()
        }
        writer = self._writer(df, cluster and len(old_files) != 1)
        self._save(
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic"),
            self.path,
        )
        # Dynamic partition overwrite skips partitions with no input rows, so truncate them here.
        for partition, old_file in old_files.items():
            if old_file is not None and old_file.exists():
                empty_df = self._encode(self._no_rows()).drop(*self.partition_by)
                self._save(
                    empty_df.write.mode("overwrite"), self.folder(partition).path
                )

    def verbatim(self) -> PartitionedTable:
        """Return a table over the same files whose rows can be copied losslessly."""
        return self

    def at(self, path: str) -> PartitionedTable:
        """Return a table with the same layout at another path."""
        return dataclasses.replace(self, path=path)

    def _scan(self, paths: list[str]) -> DataFrame:
        df = self._load(self.spark.read.option("basePath", self.path), paths)
        return df.select(self.schema.names)

    def _partition(self) -> Column:
        return F.coalesce(self.partition_by[0], F.lit(NULL_PARTITION))

    def _writer(self, df: DataFrame, cluster: bool) -> DataFrameWriter:
        if (
            missing_cols := set(self.schema.names)
            - set(df.columns)
            - set(self.optional)
        ):
            raise ValueError(
                f"rows for {self.path} lack {', '.join(sorted(missing_cols))}"
            )
        df = df.to(self.schema)
        if cluster:
            df = cluster_by(df, self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = self._encode(df).write.partitionBy(*self.partition_by)
        return writer.option("maxRecordsPerFile", self.rows_per_file)

    def _any_file(self, partition: str) -> Location | None:
        folder = self.folder(partition)
        return next((folder / name for name in folder.names()), None)

    def _no_rows(self) -> DataFrame:
        null_struct = F.lit(None).cast(self.schema).alias("row")
        return self.spark.range(1).select(null_struct).select("row.*").limit(0)

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.schema(self.schema).parquet(*paths)

    def _encode(self, df: DataFrame) -> DataFrame:
        return df

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        # Ids are hex strings, which Spark's default codec cannot compress.
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        writer.options(**_SMALL_ROW_GROUPS if self.sort_by else {}).parquet(
            path, compression=codec
        )


def bucket_of(key: str, n_buckets: int = KEY_BUCKETS) -> Column:
    """Hash ``key`` into a ``bucket`` partition column, for tables not partitioned by time."""
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("string").alias("bucket")


def raw_table(
    spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_RAW_FILE
) -> PartitionedTable:
    """Return the raw table at ``path``. Rows from older collectors lack ``ts`` and ``status_id``."""
    return PartitionedTable(
        spark,
        path,
        STORED_RAW,
        rows_per_file=rows_per_file,
        optional=("ts", "status_id"),
    )
