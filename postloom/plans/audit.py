"""Audit the feed by classifying and counting every line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.functions.dates import day_of
from postloom.functions.values import is_blank
from postloom.operators.ingest import DEFAULT_LANGUAGE
from postloom.schemas import DAY, STREAM_LINES, STRING, record
from postloom.sources.feed import with_message
from postloom.sources.journal import Journal
from postloom.sources.scratch import materialize
from postloom.sources.tables import PartitionedTable

LINE_OUTCOMES = ["blank", "broken", "notice", "other_lang", "no_text", "kept"]


def broken_lines_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of raw lines that are not valid JSON objects, partitioned by arrival day."""
    return PartitionedTable(spark, path, record(STREAM_LINES, yymmdd=STRING))


def classify_lines(lines: DataFrame, language: str = DEFAULT_LANGUAGE) -> DataFrame:
    """Add each line's ``fate`` (its first match in ``LINE_OUTCOMES``) and ``withheld`` count."""
    message = F.col("message")
    outcome = (
        F.when(is_blank(F.col("line")), "blank")
        .when(message.isNull(), "broken")
        .when(message["delete"].isNotNull() | message["limit"].isNotNull(), "notice")
        .when(~message["user"]["lang"].eqNullSafe(language), "other_lang")
        .when(message["text"].isNull(), "no_text")
        .otherwise("kept")
    )
    new_columns = {"fate": outcome, "withheld": message["limit"]["track"]}
    return with_message(lines).withColumns(new_columns).drop("message")


def audit_feed(
    lines: DataFrame, quarantine: PartitionedTable, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Quarantine malformed lines and return each connection's line counts by outcome.

    ``withheld`` is the number of statuses the service did not deliver. Its limit notices are
    cumulative per connection, so the maximum is the total.
    """
    is_malformed = F.col("fate") == "broken"
    # Materialize to parse each line once, keeping the raw text only for malformed lines.
    classified = materialize(
        classify_lines(lines, language).withColumn(
            "line", F.when(is_malformed, F.col("line"))
        )
    )
    malformed_lines = classified.filter(is_malformed).withColumn(
        DAY, day_of(F.col("received_at"))
    )
    Journal(quarantine).append_missing(malformed_lines, "line_id")
    return classified.groupBy("conn_id").agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        *[
            F.count_if(F.col("fate") == outcome).alias(f"n_{outcome}")
            for outcome in LINE_OUTCOMES
        ],
        F.coalesce(F.max("withheld"), F.lit(0)).alias("withheld"),
    )
