"""Deterministic filtering of late data.

With a watermark alone, which rows are dropped depends on micro-batch boundaries, and a single
future-dated row would make all others late. Lateness is therefore evaluated per row, by comparing
``ts`` with ``received_at``. The watermark is applied to the remaining rows only to evict state,
and never drops any of them as long as they are processed in arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.functions.dates import add_seconds


def received_within(seconds: int) -> Column:
    """Return a predicate for rows received between ``ts`` and ``seconds`` later, inclusive."""
    return F.col("received_at").between(F.col("ts"), add_seconds(F.col("ts"), seconds))


def filter_on_time_rows(raw: DataFrame, seconds: int) -> DataFrame:
    """Keep rows received within ``seconds`` of their event time and set a matching watermark."""
    # Add a second: Spark treats a row exactly on the watermark as late, but our bound is inclusive.
    return raw.filter(received_within(seconds)).withWatermark(
        "ts", f"{seconds + 1} seconds"
    )
