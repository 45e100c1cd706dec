"""Post volume by time, location and tracked term."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.arrays import explode_with_total
from postloom.functions.dates import day_from_number, day_number
from postloom.operators.posts import distinct_posts
from postloom.operators.tracking import TrackedTerms
from postloom.schemas import DAY
from postloom.sources.scratch import materialize


def activity_totals(raw: DataFrame) -> DataFrame:
    """Count posts, authors and reposts over a cube of day, hour and time zone.

    ``level`` is the grouping id, a bitmask of the rolled-up dimensions: 4 for day, 2 for hour and 1
    for time zone. Posts are pre-aggregated by author so that fewer rows are expanded into the
    eight grouping sets.
    """
    dimensions = [DAY, "hour", "usertz"]
    per_author = (
        distinct_posts(raw, "name", "usertz", "time", "place", "rtcnt")
        .withColumn("hour", F.floor(F.col("time") / 10_000).cast("int"))
        .groupBy(*dimensions, "name")
        .agg(
            F.count("*").alias("n_posts"),
            F.count("place").alias("n_placed"),
            F.sum("rtcnt").alias("rtcnt"),
        )
    )
    totals = per_author.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("n_posts").alias("n_posts"),
        F.count_distinct("name").alias("n_authors"),
        F.sum("n_placed").alias("n_placed"),
        F.sum("rtcnt").alias("rtcnt"),
    )
    return totals.select(
        "level", *dimensions, "n_posts", "n_authors", "n_placed", "rtcnt"
    )


def tracked_term_series(raw: DataFrame, terms: TrackedTerms) -> DataFrame:
    """Return a gap-filled daily series per term: post count, share and seven-day rolling sum."""
    matched = terms.match(distinct_posts(raw, "mess"), "mess")
    counts = materialize(
        matched.select(DAY, explode_with_total("terms").alias("term"))
        .groupBy(DAY, "term")
        .agg(F.count("*").alias("cnt"))
    )
    posts_per_day = counts.filter(F.col("term").isNull()).select(
        DAY, F.col("cnt").alias("posts")
    )
    min_day, max_day = posts_per_day.agg(
        day_number(F.min(DAY)), day_number(F.max(DAY))
    ).first()
    calendar = F.sequence(F.lit(min_day).cast("int"), F.lit(max_day).cast("int"))

    rolling_window = Window.partitionBy("term").orderBy("number").rangeBetween(-6, 0)
    return (
        terms.table.withColumn("number", F.explode(calendar))
        .withColumn(DAY, day_from_number(F.col("number")))
        .join(counts, ["term", DAY], "left")
        .join(posts_per_day, DAY, "left")
        .fillna(0, ["cnt"])
        .select(
            "term",
            DAY,
            "cnt",
            (F.col("cnt") / F.col("posts")).alias("share"),
            F.sum("cnt").over(rolling_window).alias("cnt_7d"),
        )
    )
