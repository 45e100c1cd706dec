"""Match each repost to its original post.

Comparing a repost with every post by its source account would be quadratic for high-volume
accounts and frequently repeated texts. Instead, both sides get a single join key, a hash of the
author and the quoted text, and each key's events are scanned once in timestamp order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.execution import union_all
from postloom.functions.cleaners import ACCOUNT_NAME
from postloom.functions.dates import SECONDS_PER_DAY, day_of, moment
from postloom.functions.values import ascii_lower
from postloom.operators.joins import join_lookup
from postloom.operators.ordering import with_preceding_max
from postloom.schemas import DAY, POST_KEY
from postloom.sources.scratch import materialize

# Reposts have the format "RT @name: text" and end with " ..." if the text was truncated.
_REPOST_PREFIX_PATTERN = rf"\ART @({ACCOUNT_NAME}): "
_TRUNCATION_SUFFIX = " ..."
_FULL_TEXT_LENGTH = -1


def repost_origins(raw: DataFrame) -> DataFrame:
    """Return each repost's ``source`` account and that account's latest earlier matching post.

    origin_day, origin_id and delay_seconds are null if there is no match. Posts without a valid
    timestamp are excluded from both sides.
    """
    posts = raw.withColumn("moment", moment(F.col(DAY), F.col("time"))).dropna(
        subset=["moment"]
    )
    reposts = materialize(_extract_reposts(posts))
    events = union_all(
        [_candidate_originals(posts, reposts), reposts.select("quote", "moment")]
    )
    timeline = materialize(
        events.groupBy("quote", "moment").agg(F.min("id").alias("id"))
    )

    post = F.when(F.col("id").isNotNull(), F.struct("moment", "id"))
    origins = with_preceding_max(
        timeline.withColumn("post", post),
        ["quote"],
        "moment",
        {"origin": "post"},
        SECONDS_PER_DAY,
    )
    return reposts.join(origins.drop("id"), ["quote", "moment"]).select(
        *POST_KEY,
        "source",
        day_of(F.timestamp_seconds("origin.moment")).alias("origin_day"),
        F.col("origin.id").alias("origin_id"),
        (F.col("moment") - F.col("origin.moment")).alias("delay_seconds"),
    )


def _extract_reposts(posts: DataFrame) -> DataFrame:
    """Return distinct reposts with their ``source``, quoted ``length`` and ``quote`` join key."""
    body = F.col("body")
    truncated_length = F.length(body) - len(_TRUNCATION_SUFFIX)
    return (
        posts.filter(F.col("mess").rlike(_REPOST_PREFIX_PATTERN))
        .withColumn(
            "source", F.lower(F.regexp_extract("mess", _REPOST_PREFIX_PATTERN, 1))
        )
        .withColumn("body", F.regexp_replace("mess", _REPOST_PREFIX_PATTERN, ""))
        .withColumn(
            "length",
            F.when(body.endswith(_TRUNCATION_SUFFIX), truncated_length).otherwise(
                _FULL_TEXT_LENGTH
            ),
        )
        .select(*POST_KEY, "moment", "source", "length", _quote_join_key(body))
        .distinct()
    )


def _candidate_originals(posts: DataFrame, reposts: DataFrame) -> DataFrame:
    """Return posts with each ``quote`` key they match, trying only lengths found in reposts."""
    lengths = reposts.select("source", "length").distinct()
    source_posts = posts.dropna(subset=["mess"]).select(
        "id", "moment", "mess", ascii_lower(F.col("name")).alias("source")
    )
    candidates = join_lookup(source_posts, lengths, "source").select(
        "id", "moment", _quote_join_key(F.col("mess"))
    )
    return join_lookup(
        candidates, reposts.select("quote").distinct(), "quote", "left_semi"
    )


def _quote_join_key(text: Column) -> Column:
    length = F.col("length")
    quoted = F.when(length == _FULL_TEXT_LENGTH, text).otherwise(
        F.substring(text, 1, length)
    )
    return F.unhex(F.sha2(F.concat_ws(" ", "source", length, quoted), 256)).alias(
        "quote"
    )
