"""Validate and repair lines from legacy tab-separated raw files.

The legacy collector did not escape tabs or carriage returns, and assigned a whole file to the day
of its last line. Each line starts with the MD5 digest of its remaining content, which
distinguishes lines that are only unescaped from those that are damaged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions.dates import (
    SECONDS_PER_HOUR,
    day_from_number,
    day_number,
    seconds_of_day,
)
from postloom.operators.joins import join_lookup
from postloom.schemas import DAY, RAW_FIELDS
from postloom.sources.scratch import materialize
from postloom.sources.tsv import parse_lines

DAMAGED_VERDICTS = ["short", "bad_id"]


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add ``n_fields`` and a ``verdict``, set by the first matching rule.

    ``short``: fields are missing. ``bad_id``: the id does not match the digest of the content.
    ``unescaped``: intact, but a plain TSV reader would truncate or split it. ``ok``: all others.
    """
    line, n_fields = F.col("line"), F.col("n_fields")
    stored_id = F.substring_index(line, "\t", 1)
    content = F.substr(line, F.instr(line, "\t") + 1)
    verdict = (
        F.when(n_fields < len(RAW_FIELDS), "short")
        .when(stored_id != F.md5(content), "bad_id")
        .when((n_fields > len(RAW_FIELDS)) | line.contains("\r"), "unescaped")
        .otherwise("ok")
    )
    n_tabs = F.octet_length(line) - F.octet_length(F.replace(line, F.lit("\t")))
    return lines.withColumn("n_fields", n_tabs + 1).withColumn("verdict", verdict)


def filter_damaged_lines(lines: DataFrame) -> DataFrame:
    """Return the damaged lines, unchanged, with their ``verdict``."""
    return (
        validate_lines(lines)
        .filter(F.col("verdict").isin(DAMAGED_VERDICTS))
        .drop("n_fields")
    )


def recover_rows(lines: DataFrame, slack_seconds: int = SECONDS_PER_HOUR) -> DataFrame:
    """Parse intact lines into raw rows with their full text and the correct day partition.

    A line whose time of day is more than ``slack_seconds`` after that of its file's last line
    was written before midnight. It is assigned to the previous day and flagged as ``refiled``.
    """
    intact = validate_lines(lines).filter(~F.col("verdict").isin(DAMAGED_VERDICTS))
    parsed = parse_lines(intact, RAW_FIELDS, keep_tail=True).drop("n_fields", "verdict")
    df = materialize(parsed).withColumn("second", seconds_of_day(F.col("time")))
    file_end_times = (
        df.filter(F.col("second").isNotNull())
        .groupBy("file_id")
        .agg(F.max_by("second", "line_id").alias("closing"))
    )
    is_previous_day = F.coalesce(
        F.col("second") - F.col("closing") > slack_seconds, F.lit(False)
    )
    previous_day = day_from_number(day_number(F.col(DAY)) - 1)
    return join_lookup(df, file_end_times, "file_id", "left").select(
        "line_id",
        *RAW_FIELDS.names,
        F.when(is_previous_day, previous_day).otherwise(F.col(DAY)).alias(DAY),
        is_previous_day.alias("refiled"),
    )
