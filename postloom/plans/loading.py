"""Load batches of rows into a raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.execution import union_all
from postloom.operators.ingest import to_raw
from postloom.schemas import DAY, POST_KEY, RAW, STRING, record
from postloom.sources.journal import Journal
from postloom.sources.scratch import materialize
from postloom.sources.tables import ROWS_PER_RAW_FILE, PartitionedTable


def append_raw(table: PartitionedTable, rows: DataFrame) -> DataFrame:
    """Append rows to their daily partitions as new files, without deduplicating.

    Returns one row per day in the table: yymmdd, rows_before, rows_added, rows_after, posts_after
    and rtcnt. The result is evaluated lazily.
    """
    journal = Journal(table)
    journal.recover()
    # A scan snapshots its file listing when it is created, so it won't see the appended files.
    before = table.read()
    journal.append(rows)
    metrics = [
        before.groupBy(DAY).agg(F.count("*").alias("rows_before")),
        rows.groupBy(DAY).agg(F.count("*").alias("rows_added")),
        table.read()
        .groupBy(DAY)
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("id").alias("posts_after"),
            F.sum("rtcnt").alias("rtcnt"),
        ),
    ]
    count_columns = ["rows_before", "rows_added", "rows_after", "posts_after"]
    totals = [F.sum(name).alias(name) for name in [*count_columns, "rtcnt"]]
    return union_all(metrics).groupBy(DAY).agg(*totals).fillna(0, count_columns)


def merge_raw(table: PartitionedTable, rows: DataFrame) -> DataFrame:
    """Insert one row per dated post not already in the table, reading only affected partitions.

    Returns one row per incoming post: yymmdd, id, deliveries, action (``inserted`` or ``present``)
    and rows_after.
    """
    journal = Journal(table)
    journal.recover()
    days = table.partitions_of(rows)
    content = F.struct(*[name for name in rows.columns if name not in POST_KEY])
    incoming = (
        rows.filter(F.col(DAY).isNotNull())
        .groupBy(POST_KEY)
        .agg(F.count("*").alias("deliveries"), F.min(content).alias("content"))
    )
    existing_keys = (
        table.read(days).select(*POST_KEY, F.lit("present").alias("action")).distinct()
    )
    posts = materialize(
        incoming.join(existing_keys, POST_KEY, "left").fillna("inserted", ["action"])
    )

    new_posts = posts.filter(F.col("action") == "inserted").select(
        *POST_KEY, "content.*"
    )
    journal.append(new_posts)
    row_counts = (
        table.read(days).groupBy(POST_KEY).agg(F.count("*").alias("rows_after"))
    )
    return posts.drop("content").join(row_counts, POST_KEY)


def language_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open a raw table for all languages, partitioned by ``lang`` and day."""
    schema = record(RAW, lang=STRING)
    return PartitionedTable(spark, path, schema, ("lang", DAY), ROWS_PER_RAW_FILE)


def append_by_language(table: PartitionedTable, statuses: DataFrame) -> DataFrame:
    """Append the statuses of every account language to a :func:`language_table`.

    Returns one row per language and day in the table: n_rows, n_posts, n_authors and rtcnt.
    """
    with_lang = statuses.withColumn("lang", F.col("user.lang"))
    Journal(table).append(to_raw(with_lang, language=None, keep=["lang"]))
    per_post = (
        table.read()
        .groupBy("lang", *POST_KEY, "name")
        .agg(F.count("*").alias("n_rows"), F.sum("rtcnt").alias("rtcnt"))
    )
    return per_post.groupBy("lang", DAY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("id").alias("n_posts"),
        F.count_distinct("name").alias("n_authors"),
        F.sum("rtcnt").alias("rtcnt"),
    )
