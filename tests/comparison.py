"""Helpers for comparing results with DuckDB reference queries and tables with a full rebuild."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from postloom.plans.daily import DailyJob
from postloom.sources.scratch import scratch_path
from postloom.sources.warehouse import Warehouse
from tests.builders import collect_sorted_rows


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual = result_df.toArrow()
    assert _columns(actual) == _columns(expected)
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    unexpected = sorted((actual_rows - expected_rows).elements(), key=_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"


def assert_matches_full_rebuild(job: DailyJob, days: list[str]) -> None:
    """Assert that the four warehouse tables and the backup match a full rebuild of ``days``."""
    path = scratch_path(job.raw.spark, "fresh")
    layout = job.warehouse.layout
    rebuilt = Warehouse(job.raw.spark, path, None, type(job.raw), layout)
    DailyJob(job.raw, rebuilt, job.lexicon).run(days)
    for name in rebuilt.tables:
        assert collect_sorted_rows(job.warehouse.read(name)) == collect_sorted_rows(
            rebuilt.read(name)
        ), name
    assert collect_sorted_rows(
        job.raw.at(job.backup_path).read()
    ) == collect_sorted_rows(job.raw.read(days))
    assert not any(job.missing(days).values())


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _rows(table: pa.Table) -> Counter:
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return Counter(zip(*columns, strict=True))


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _is_close(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-11)
    return actual == wanted
