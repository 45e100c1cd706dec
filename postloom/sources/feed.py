"""Read and parse the incoming JSON Lines feed."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from postloom.functions.arrays import prevent_filter_pushdown
from postloom.schemas import BOOLEAN, FEED_MESSAGE, STATUS, STRING, record

# from_json ignores trailing content after the first value. To detect it, each line is parsed as the
# first item of a two-item array. The array and second item use a random key that input cannot spoof.
_SENTINEL = f"seal_{uuid.uuid4().hex}"
_ITEM_SCHEMA = record(FEED_MESSAGE, **{_SENTINEL: BOOLEAN})
_ENVELOPE_SCHEMA = record(**{_SENTINEL: ArrayType(_ITEM_SCHEMA)}, malformed=STRING)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_NUMERIC_COUNTER = (
    r'(_count"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])'
)


def with_message(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``message``, which is null unless the line is one complete JSON object."""
    # Quote counters so the parser cannot normalize 1.50 to 1.5, which would change the content id.
    line = F.regexp_replace("line", _NUMERIC_COUNTER, '$1"$2"')
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), line, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    envelope = prevent_filter_pushdown(
        F.from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON)
    )
    items = F.col("envelope")[_SENTINEL]
    has_sentinel = (F.size(items) == 2) & F.get(items, 1)[_SENTINEL]
    message = F.when(
        has_sentinel & F.col("envelope.malformed").isNull(), F.get(items, 0)
    )
    return (
        lines.withColumn("envelope", envelope)
        .withColumn("message", message)
        .drop("envelope")
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Return one row per complete JSON object, replacing ``line`` with the status fields.

    ``status_id`` is the upstream service's id for a status, and ``deleted_id`` is the id withdrawn
    by a delete notice. Malformed lines are dropped.
    """
    valid_df = with_message(lines).filter(F.col("message").isNotNull())
    return valid_df.select(
        *[name for name in lines.columns if name != "line"],
        *[f"message.{name}" for name in STATUS.names],
        F.col("message.id").alias("status_id"),
        F.col("message.delete.status.id").alias("deleted_id"),
    )


def read_statuses(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read and parse the JSON Lines files under a directory, in batch or streaming mode.

    ``bytes_per_batch`` sets the approximate micro-batch size when a stream processes a backlog.
    """
    reader = spark.readStream if streaming else spark.read
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    lines = reader.text(path, recursiveFileLookup=True)
    return decode_lines(lines.select(F.col("value").alias("line")))
