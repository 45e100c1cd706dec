"""Maintain a table of authors and their latest profiles, updated incrementally by raw day.

Each profile value is stored with the day, time and id of its source post. Merging then needs only
min, max and sum, so days can be merged in any order and high-volume authors are partially
aggregated before the shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from postloom.operators.posts import distinct_posts
from postloom.schemas import DAY, INT, LONG, STRING, record
from postloom.settings import validate_days
from postloom.sources.journal import Journal
from postloom.sources.tables import PartitionedTable, bucket_of

_PROFILE = ["usertz", "followers", "friends"]


def _observation_schema(value_type: DataType) -> StructType:
    return record(yymmdd=STRING, time=INT, id=STRING, value=value_type)


_STORED_SCHEMA = record(
    name=STRING,
    first_day=STRING,
    last_day=STRING,
    n_posts=LONG,
    first_followers=_observation_schema(INT),
    usertz=_observation_schema(STRING),
    followers=_observation_schema(INT),
    friends=_observation_schema(INT),
    bucket=STRING,
)


class AuthorTable:
    """The author table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(
            spark, path, _STORED_SCHEMA, ("bucket",), sort_by=("name",)
        )

    def merge_days(self, raw: DataFrame, days: Iterable[str]) -> list[str]:
        """Upsert the authors of finished raw days. Returns the newly merged days."""
        journal = Journal(self._table)
        new_days = [day for day in validate_days(days) if not journal.has(day)]
        if new_days:
            observations = _author_observations(raw.filter(F.col(DAY).isin(new_days)))
            journal.accumulate(observations, _fold, labels=new_days)
        return new_days

    def profiles(self) -> DataFrame:
        """Return each author's first and last day, post count and latest non-null profile values.

        ``follower_change`` is the last known follower count minus the first.
        """
        follower_change = F.col("followers.value").cast("long") - F.col(
            "first_followers.value"
        )
        return self._table.read().select(
            "name",
            "first_day",
            "last_day",
            "n_posts",
            *[F.col(f"{field}.value").alias(field) for field in _PROFILE],
            follower_change.alias("follower_change"),
        )


def _build_observation(field: str) -> Column:
    value = F.col(field)
    return F.when(value.isNotNull(), F.struct(DAY, "time", "id", value.alias("value")))


def _author_observations(raw: DataFrame) -> DataFrame:
    posts = distinct_posts(
        raw.filter(F.col("name").isNotNull()), "name", "time", *_PROFILE
    )
    return posts.select(
        "name",
        F.col(DAY).alias("first_day"),
        F.col(DAY).alias("last_day"),
        F.lit(1).alias("n_posts"),
        _build_observation("followers").alias("first_followers"),
        *[_build_observation(field).alias(field) for field in _PROFILE],
    )


def _fold(rows: DataFrame) -> DataFrame:
    aggregated = rows.groupBy("name").agg(
        F.sum("n_posts").alias("n_posts"),
        *[F.min(field).alias(field) for field in ["first_day", "first_followers"]],
        *[F.max(field).alias(field) for field in ["last_day", *_PROFILE]],
    )
    return aggregated.select("*", bucket_of("name"))
