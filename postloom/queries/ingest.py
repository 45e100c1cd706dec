"""Queries that ingest the feed and legacy files into the raw table, end to end and step by step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.operators import ingest, tracking
from postloom.operators.ingest import DEFAULT_LANGUAGE
from postloom.plans import audit, loading, spool
from postloom.queries.staging import load_repartitioned, stage_raw_posts, stage_spool
from postloom.schemas import DAY, RAW, RAW_POSTS
from postloom.sources import feed
from postloom.sources.dataset import load
from postloom.sources.scratch import scratch_path
from postloom.sources.tables import raw_table
from postloom.sources.tsv import raw_tsv_table

_COPIED_FIELDS = ["name", "usertz", "followers", "friends", "place", "rtcnt", "mess"]


def read_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed as JSON Lines files and parse them, skipping malformed lines."""
    feed_dir = scratch_path(spark, "feed")
    load_repartitioned(spark, data_dir, "stream_lines").select("line").write.text(
        feed_dir
    )
    tags = F.col("entities.hashtags.text")
    return feed.read_statuses(spark, feed_dir).select(
        "text",
        "created_at",
        "retweet_count",
        "user.*",
        "place.country_code",
        F.array_size(tags).alias("n_tags"),
        F.array_join(tags, "|", null_replacement="").alias("tags"),
    )


def filter_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses whose text contains a tracked term, with the number of matching terms."""
    terms = tracking.TrackedTerms(load(spark, data_dir, "track_terms"))
    statuses = load_repartitioned(spark, data_dir, "statuses").select("seq", "text")
    return tracking.filter_track(statuses, terms)


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses from accounts whose language is set to English."""
    return ingest.filter_language(load(spark, data_dir, "statuses")).select(
        "seq", "text"
    )


def filter_has_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses that have text."""
    return ingest.filter_has_text(load(spark, data_dir, "statuses")).select(
        "seq", "text"
    )


def flatten_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each status's nested fields into string columns named as in the raw schema."""
    return ingest.flatten_status(load(spark, data_dir, "statuses")).select(
        "seq", *_COPIED_FIELDS
    )


def sanitize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line feeds from each status's flattened fields."""
    return ingest.sanitize_fields(flatten_status(spark, data_dir))


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each status's event timestamp, day and time of day."""
    statuses = load(spark, data_dir, "statuses")
    return ingest.with_event_time(statuses).select("seq", "ts", DAY, "time")


def with_hashtag_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each status's hashtags into a single string."""
    return ingest.with_hashtag_string(load(spark, data_dir, "statuses")).select(
        "seq", "hash"
    )


def with_content_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each status's content id."""
    return ingest.with_raw_fields(
        load_repartitioned(spark, data_dir, "statuses")
    ).select("seq", "id")


def to_raw(
    spark: SparkSession, data_dir: str, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Convert the statuses in the given language to raw rows, without writing them."""
    return ingest.to_raw(load_repartitioned(spark, data_dir, "statuses"), language)


def statuses_to_raw(
    spark: SparkSession, data_dir: str, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Load the statuses in the given language into a new raw table."""
    table = raw_table(spark, scratch_path(spark, "raw"))
    table.append(to_raw(spark, data_dir, language))
    return table.read().select(RAW.names)


def append_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the statuses to the stored posts, and count each day's rows before and after."""
    return loading.append_raw(stage_raw_posts(spark, data_dir), to_raw(spark, data_dir))


def merge_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only the statuses that are not already stored, and report the action for each post."""
    return loading.merge_raw(stage_raw_posts(spark, data_dir), to_raw(spark, data_dir))


def split_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all statuses partitioned by language, and return counts per language and day."""
    table = loading.language_table(spark, scratch_path(spark, "languages"))
    return loading.append_by_language(
        table, load_repartitioned(spark, data_dir, "statuses")
    )


def feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every feed line by connection, and quarantine the malformed ones."""
    quarantine = audit.broken_lines_table(spark, scratch_path(spark, "quarantine"))
    return audit.audit_feed(
        load_repartitioned(spark, data_dir, "stream_lines"), quarantine
    )


def read_raw_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the posts partitioned by day and read them back with an explicit partition list."""
    table = stage_raw_posts(spark, data_dir)
    return table.read(table.partitions()).select(RAW_POSTS.names)


def read_raw_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily directories of legacy TSV files into typed rows."""
    return stage_spool(spark, data_dir).read()


def write_raw_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the posts as TSV files partitioned by day."""
    table = raw_tsv_table(spark, scratch_path(spark, "export"))
    table.replace(load(spark, data_dir, "raw_posts"))
    return table.verbatim().read()


def validate_spool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each line of the legacy files against its id, and quarantine the damaged ones."""
    quarantine = spool.quarantine_table(spark, scratch_path(spark, "quarantine"))
    return spool.validate_spool(load(spark, data_dir, "spool_lines"), quarantine)


def migrate_spool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy files to a raw table, recovering full text and partitioning by event date."""
    raw = spool.migrated_table(spark, scratch_path(spark, "raw"))
    quarantine = spool.quarantine_table(spark, scratch_path(spark, "quarantine"))
    spool.migrate_spool(load(spark, data_dir, "spool_lines"), raw, quarantine)
    return raw.read()
