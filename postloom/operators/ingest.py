"""Convert decoded statuses to raw rows. Every step supports batch and streaming DataFrames."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.functions.arrays import prevent_filter_pushdown
from postloom.functions.dates import to_hhmmss, format_hhmmss, day_of, parse_created_at
from postloom.functions.values import format_field, parse_field, replace_with_spaces
from postloom.schemas import DAY, RAW_FIELDS

DEFAULT_LANGUAGE = "en"

# Maps each raw field to its source field in the status.
_COPIED_FIELDS = {
    "name": "user.screen_name",
    "usertz": "user.time_zone",
    "followers": "user.followers_count",
    "friends": "user.friends_count",
    "place": "place.country_code",
    "rtcnt": "retweet_count",
    "mess": "text",
}
CONTENT_FIELDS = [name for name in RAW_FIELDS.names if name != "id"]


def has_account_language(language: str | None) -> Column:
    """Check that the account language equals ``language``; ``None`` matches any non-empty value."""
    account_language = F.col("user.lang")
    return account_language != "" if language is None else account_language == language


def filter_language(
    statuses: DataFrame, language: str | None = DEFAULT_LANGUAGE
) -> DataFrame:
    """Filter statuses by account language, regardless of the language of the text."""
    return statuses.filter(has_account_language(language))


def filter_has_text(statuses: DataFrame) -> DataFrame:
    """Drop messages with null text, such as notices. Empty strings are kept."""
    return statuses.filter(F.col("text").isNotNull())


def flatten_status(statuses: DataFrame) -> DataFrame:
    """Copy status fields to top-level string columns; missing values become empty strings."""
    return statuses.withColumns(_copied_fields())


def with_event_time(statuses: DataFrame) -> DataFrame:
    """Add ``ts``, ``yymmdd`` and the six-digit ``time``; all null if the date cannot be parsed."""
    parsed = statuses.withColumn(
        "ts", prevent_filter_pushdown(parse_created_at(F.col("created_at")))
    )
    return parsed.withColumns(_day_and_time())


def with_hashtag_string(statuses: DataFrame) -> DataFrame:
    """Add ``hash``: the space-separated hashtags before the first entry with null text."""
    tags = F.col("entities.hashtags.text")
    null_flags = F.array_append(F.transform(tags, lambda tag: tag.isNull()), True)
    leading_tags = F.slice(tags, 1, F.array_position(null_flags, True).cast("int") - 1)
    return statuses.withColumn("hash", format_field(F.array_join(leading_tags, " ")))


def sanitize_fields(rows: DataFrame) -> DataFrame:
    """Replace line feeds in every raw field, and tabs in the time zone, with spaces."""
    present_fields = [name for name in CONTENT_FIELDS if name in rows.columns]
    return rows.withColumns({name: _sanitize_field(name) for name in present_fields})


def with_content_id(rows: DataFrame) -> DataFrame:
    """Add ``id``: the MD5 hash of the nine tab-separated text fields, which exclude the day."""
    return rows.withColumn("id", _content_id())


def with_raw_fields(statuses: DataFrame) -> DataFrame:
    """Add all raw fields in the string form used to compute the id."""
    return (
        statuses.transform(flatten_status)
        .transform(with_event_time)
        .transform(with_hashtag_string)
        .transform(sanitize_fields)
        .transform(with_content_id)
    )


def to_raw(
    statuses: DataFrame,
    language: str | None = DEFAULT_LANGUAGE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert statuses with text and a matching language to typed raw rows plus ``keep`` columns.

    Duplicate deliveries are kept, as are undated rows, whose ``yymmdd`` is null.
    """
    rows = with_raw_fields(filter_has_text(filter_language(statuses, language)))
    return rows.select("id", *map(_parse_raw_field, CONTENT_FIELDS), "ts", DAY, *keep)


def to_dated_raw(
    statuses: DataFrame,
    language: str | None = DEFAULT_LANGUAGE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`to_raw`, but drop rows with a null timestamp."""
    return to_raw(statuses, language, keep).filter(F.col("ts").isNotNull())


# These expressions are cached because they are constant and take about 2,000 JVM calls to build.


@cache
def _copied_fields() -> dict[str, Column]:
    return {
        name: format_field(F.col(source)) for name, source in _COPIED_FIELDS.items()
    }


@cache
def _day_and_time() -> dict[str, Column]:
    return {DAY: day_of(F.col("ts")), "time": format_hhmmss(to_hhmmss(F.col("ts")))}


@cache
def _sanitize_field(name: str) -> Column:
    return replace_with_spaces(F.col(name), "\n\t" if name == "usertz" else "\n")


@cache
def _content_id() -> Column:
    return F.md5(
        F.concat_ws("\t", *[format_field(F.col(name)) for name in CONTENT_FIELDS])
    )


@cache
def _parse_raw_field(name: str) -> Column:
    return parse_field(F.col(name), RAW_FIELDS[name].dataType).alias(name)
