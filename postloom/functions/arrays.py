"""Array expressions and generators shared across jobs."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_filter_pushdown(value: Column | str) -> Column:
    """Wrap a value in a single-row generator to block filter pushdown.

    Spark pushes a filter below the projection it references, evaluating an expensive column twice,
    but does not push it through a generator. Use at the top level of ``select`` or ``withColumn``.
    """
    return F.explode(F.array(value))


def explode_with_total(items: Column | str) -> Column:
    """Explode an array and emit one extra null row, even if the array itself is null.

    Grouping by the result gives per-item counts, with the total row count under the null key.
    Ratios can then be computed without a second pass over the posts.
    """
    total_marker = F.array(F.lit(None).cast("string"))
    return F.explode(F.coalesce(F.concat(items, total_marker), total_marker))


def explode_named(values: Mapping[str, Column]) -> Column:
    """Unpivot a mapping of columns into one (name, value) row per entry."""
    stack_args = [arg for name, value in values.items() for arg in (F.lit(name), value)]
    return F.stack(F.lit(len(values)), *stack_args)


def items_after(items: str, position: Column) -> Column:
    """Return the array elements after a zero-based position."""
    return F.slice(items, position + 2, F.size(items))


def join_slice(words: str, start: Column, length: Column | int) -> Column:
    """Join up to ``length`` words with spaces, beginning at the zero-based ``start``."""
    return F.concat_ws(" ", F.slice(words, start + 1, length))


def word_at(words: str, position: Column) -> Column:
    """Return the word at a zero-based position, or an empty string if out of bounds."""
    return F.coalesce(F.get(words, position), F.lit(""))
