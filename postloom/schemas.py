"""Schemas of the feed, the raw table, the published tables and the side inputs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()

# Day partition column. Despite the name, its values have eight digits: yyyyMMdd.
DAY = "yymmdd"

# Composite key of a post. Raw rows with the same key are duplicates.
POST_KEY = [DAY, "id"]

PARTS_OF_SPEECH = ["adj", "adv", "verb", "noun"]
PATTERN_WORDS = ["first", "second", "last"]


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``fields`` as nullable fields."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Counts are strings because the content id hashes them as received, including values like "100+".
STATUS = record(
    text=STRING,
    created_at=STRING,
    retweet_count=STRING,
    user=record(
        screen_name=STRING,
        lang=STRING,
        time_zone=STRING,
        followers_count=STRING,
        friends_count=STRING,
    ),
    place=record(country_code=STRING),
    entities=record(hashtags=ArrayType(record(text=STRING))),
)

# Each feed line is a status, a delete notice or a limit notice.
FEED_MESSAGE = record(
    STATUS, id=LONG, delete=record(status=record(id=LONG)), limit=record(track=LONG)
)

# Raw fields in TSV column order. "hash" holds the hashtags, "rtcnt" the repost count,
# "mess" the text and "time" the time of day as an HHmmss integer.
RAW_FIELDS = record(
    id=STRING,
    name=STRING,
    usertz=STRING,
    followers=INT,
    friends=INT,
    time=INT,
    place=STRING,
    hash=STRING,
    rtcnt=INT,
    mess=STRING,
)
RAW_POSTS = record(RAW_FIELDS, yymmdd=STRING)
RAW = record(RAW_FIELDS, ts=TIMESTAMP, yymmdd=STRING)

# The raw table also stores the upstream status id, which delete notices reference.
STORED_RAW = record(RAW, status_id=LONG)

# In an index, "id" is the posting list: comma-separated distinct post ids in ascending order.
POSTINGS = record(cnt=LONG, id=STRING, rtcnt=LONG)
WORD_CLASSES = record(**dict.fromkeys(PARTS_OF_SPEECH, BOOLEAN))

SENTENCES = record(yymmdd=STRING, id=STRING, mess=STRING, hash=STRING, rtcnt=INT)
WORD_INDEX = record(record(yymmdd=STRING, word=STRING), WORD_CLASSES, POSTINGS)
PATTERN_INDEX = record(
    record(yymmdd=STRING, first=STRING, second=STRING, last=STRING), POSTINGS
)
HASHTAG_INDEX = record(record(yymmdd=STRING, word=STRING), POSTINGS)
TERM_INDEX = record(record(kind=STRING, yymmdd=STRING, term=STRING), POSTINGS)

DELIVERIES = record(record(seq=LONG, received_at=TIMESTAMP, status_id=LONG), STATUS)
STREAM_LINES = record(line_id=LONG, conn_id=LONG, received_at=TIMESTAMP, line=STRING)
SPOOL_LINES = record(line_id=LONG, file_id=LONG, yymmdd=STRING, line=STRING)
LEXICON = record(word=STRING, pos=STRING)
TRACK_TERMS = record(term=STRING)
SEARCHES = record(
    search_id=LONG, kind=STRING, terms=STRING, first_day=STRING, last_day=STRING
)
