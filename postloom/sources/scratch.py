"""Materialize intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from postloom.sources.locations import NewFolder, locate

_application_folders: dict[str, NewFolder] = {}


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, deleted when the application exits."""
    return f"{_application_folder(spark).path}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a scratch table and return a scan of that table.

    This truncates the lineage in a way that survives executor loss, lets several consumers share
    one computation, and gives downstream joins the actual size instead of an estimate. The table
    is kept until the application exits; see :class:`ScratchTables` for shorter-lived tables.
    """
    return _write_and_read_back(df, scratch_path(df.sparkSession, "step"))


class ScratchTables:
    """Context manager for a job's scratch tables, which are deleted on release or on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, NewFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but track the table for cleanup."""
        folder = NewFolder(_application_folder(df.sparkSession), "step")
        try:
            table = _write_and_read_back(df, f"{folder.path}/rows")
        except BaseException:
            folder.remove()
            raise
        self._folders[table] = folder
        return table

    def replace(self, table: DataFrame, df: DataFrame) -> DataFrame:
        """Materialize the next version of a table, then release the one it was derived from."""
        new_table = self.store(df)
        self.release(table)
        return new_table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They cannot be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _application_folder(spark: SparkSession) -> NewFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = NewFolder(locate(spark, _shared_folder(spark)), "postloom")
        folder.remove_at_exit()
        _application_folders[app_id] = folder
    return _application_folders[app_id]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
