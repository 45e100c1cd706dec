"""Builders for small test inputs. All posts, accounts and malformed lines are synthetic."""

import hashlib
import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postloom import schemas
from postloom.plans.daily import DailyJob
from postloom.settings import Settings

NOON = datetime(2013, 1, 2, 12, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return a timestamp offset from 2013-01-02 12:00 UTC."""
    return NOON + timedelta(**offset)


def digest(value: object) -> str:
    return hashlib.md5(str(value).encode()).hexdigest()


def arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, struct_type), struct_type)


def post(
    key: object, mess: str | None = None, day: str = "20130102", **fields: object
) -> dict:
    """Build a raw post record whose ID is the MD5 digest of ``key``."""
    return {"id": digest(key), "yymmdd": day, "mess": mess} | fields


def posts(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.RAW_POSTS)


def status(
    text: str | None,
    creation_time: datetime = NOON,
    tags: Iterable[str | None] = (),
    name: str | None = "ann",
    lang: str | None = "en",
    **fields: object,
) -> dict:
    return {
        "text": text,
        "created_at": f"{creation_time:%a %b %d %H:%M:%S +0000 %Y}",
        "user": {"screen_name": name, "lang": lang},
        "entities": {"hashtags": [{"text": tag} for tag in tags]},
    } | fields


def delivery(
    text: str | None, creation_time: datetime = NOON, late: float = 0, **fields: object
) -> dict:
    """Build a status that is received ``late`` seconds after its creation time."""
    return status(text, creation_time, **fields) | {
        "received_at": creation_time + timedelta(seconds=late)
    }


def spool_line(
    timestamp: str, mess: str = "text", name: str = "ann", rtcnt: str = "1"
) -> str:
    content = "\t".join([name, "", "10", "20", timestamp, "", "", rtcnt, mess])
    return f"{digest(content)}\t{content}"


def land_json(folder: Path, messages: Iterable[dict | str]) -> None:
    """Write the messages to a new JSON Lines file in ``folder``."""
    folder.mkdir(exist_ok=True)
    lines = [
        message if isinstance(message, str) else json.dumps(message)
        for message in messages
    ]
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    temp_path = folder / f"_{uuid.uuid4().hex}.json"
    temp_path.write_text("\n".join(lines), encoding="utf-8")
    temp_path.rename(folder / temp_path.name.lstrip("_"))


def make_settings(folder: Path, **overrides: object) -> dict:
    """Write a small lexicon to ``folder`` and return daily job settings rooted there."""
    lexicon = [("big", "adj"), ("big", "adv"), ("data", "noun"), ("is", "verb")]
    lexicon += [("fun", "adj"), ("fun", "noun")]
    pq.write_table(arrow_table(lexicon, schemas.LEXICON), folder / "lexicon.parquet")
    return {
        "raw_path": f"{folder}/raw",
        "tables_path": f"{folder}/tables",
        "backup_path": f"{folder}/backup",
        "lexicon_path": f"{folder}/lexicon.parquet",
        "database": f"test_{uuid.uuid4().hex}",
    } | overrides


def make_daily_job(
    spark: SparkSession, folder: Path, rows: Iterable[dict], **overrides: object
) -> DailyJob:
    """Create a daily job rooted at ``folder`` and seed its raw table with ``rows``."""
    job = DailyJob.from_settings(spark, Settings(**make_settings(folder, **overrides)))
    job.raw.append(make_df(spark, rows, schemas.STORED_RAW))
    return job


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def data_files(path: str) -> dict[Path, int]:
    """Map each data file under ``path`` to its modification time, excluding journal files."""
    files = Path(path).rglob("part-*")
    return {
        file: file.stat().st_mtime_ns for file in files if "_journal" not in file.parts
    }
