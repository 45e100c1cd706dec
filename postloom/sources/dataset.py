"""Load a captured dataset: a directory with one Parquet file or subdirectory per input table."""

from pyspark.sql import DataFrame, SparkSession

from postloom import schemas

TABLE_SCHEMAS = {
    "raw_posts": schemas.RAW_POSTS,
    "statuses": schemas.DELIVERIES,
    "stream_lines": schemas.STREAM_LINES,
    "spool_lines": schemas.SPOOL_LINES,
    "lexicon": schemas.LEXICON,
    "track_terms": schemas.TRACK_TERMS,
    "searches": schemas.SEARCHES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
