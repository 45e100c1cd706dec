"""Helpers for running vectorized code over text columns in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_BYTES_PER_VALUE = 32


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 binary. Nulls become empty and invalid bytes become U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit("")).cast(
        "binary"
    )


def iter_batch_slices(
    values: pa.Array, slice_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return slices of about ``slice_size`` text bytes or list items, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    bounds = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // slice_size)) + 1).tolist(),
        len(values),
    ]
    return map(slice, bounds, bounds[1:])


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str, slice_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each batch one slice at a time.

    Slices are sized by the first argument; see :func:`iter_batch_slices`.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = iter_batch_slices(columns[0], slice_size)
        return pa.concat_arrays(
            [func(*(column[s] for column in columns)) for s in slices]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples, using Arrow for input and output."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns))
        )
        buffer, n_bytes = [], 0
        for row in transform(rows):
            buffer.append(row)
            n_bytes += sum(
                len(v) if isinstance(v, str | bytes) else _BYTES_PER_VALUE for v in row
            )
            if n_bytes >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a Python UDF's struct result into columns, replacing any of the same name."""
    limit_arrow_batch_size(df.sparkSession)
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(lengths: np.ndarray, items: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(run_offsets(lengths), pa.int32()), items)


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def reduce_runs(
    values: np.ndarray, lengths: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each consecutive run with ``ufunc`` (sum by default). Empty runs produce 0."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    result = np.zeros((len(lengths), *values.shape[1:]), dtype)
    non_empty = lengths > 0
    result[non_empty] = ufunc.reduceat(
        values, run_offsets(lengths)[:-1][non_empty], dtype=dtype
    )
    return result
