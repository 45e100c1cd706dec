"""Write pages to WARC archives with payload deduplication, and look up captures by URL.

An archive is a directory containing ``records/*.warc.gz`` and an ``index``; see
:mod:`postloom.llm.capture_index`. Each task writes the files for its own partition, and only output
from successful task attempts is indexed.
"""

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.execution import shuffle_partitions
from postloom.llm.batches import map_rows, encode_utf8
from postloom.llm.capture_index import LOCATION_SCHEMA, look_up_captures, write_index
from postloom.llm.task_files import SharedFolder
from postloom.llm.warc_records import (
    Capture,
    build_warcinfo_record,
    build_page_record,
    parse_record,
    url_key,
)
from postloom.operators.joins import join_lookup
from postloom.sources.locations import locate
from postloom.sources.scratch import ScratchTables, materialize

RECORD_SCHEMA = """page_id long, url string, record_type string, record_id string, original_id string,
    original_url string, payload binary"""

_RECORDS_PER_FILE = 250_000
_BYTES_PER_READ_TASK = 4 << 20


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    block_lines: int = 3000,
) -> None:
    """Write one record per ``page_id, url, html`` row to a new archive and build its index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    id gets a response record and the rest get revisit records. Files roll over at ``file_bytes``.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and null ids
    sort lowest. Ties on id go to the greater URL. Duplicate rows produce duplicate records. Empty
    input produces an archive with no captures. Raises ``FileExistsError`` if ``path`` is not empty.
    """
    folder = locate(pages.sparkSession, path)
    if any(folder.names()):
        raise FileExistsError(f"{path} is not empty")
    records_uri = f"{folder.uri}/records"
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for file_index, first_row in enumerate(rows):
            prefix, entries = (
                f"{TaskContext.get().partitionId():05}-{file_index:03}",
                [],
            )
            with SharedFolder(records_uri).create(prefix, ".warc.gz") as file:
                file.append(build_warcinfo_record(prefix, date))
                for page_id, url, payload, original in chain([first_row], rows):
                    digest = hashlib.sha1(payload).digest()
                    refers_to = original and Capture(**original, digest=digest)
                    record = build_page_record(
                        Capture(page_id, url, digest), payload, date, refers_to
                    )
                    entries.append((url_key(url), *file.append(record)))
                    if file.size >= file_bytes or len(entries) == _RECORDS_PER_FILE:
                        break
            yield from (
                (key, file.name, offset, length) for key, offset, length in entries
            )

    with ScratchTables() as scratch:
        captures = _with_originals(pages, min_revisit_bytes, scratch)
        locations = scratch.store(map_rows(captures, write_partition, LOCATION_SCHEMA))
        write_index(locations, f"{folder.uri}/index", block_lines)


def read_captures(urls: DataFrame, path: str) -> DataFrame:
    """Return all captures of each ``url`` as ``RECORD_SCHEMA`` rows, using indexed range reads.

    URLs are deduplicated by :func:`url_key`, so each record is returned once. Revisit records have
    the id and URL of their original instead of a payload; see :func:`resolve_revisits`.
    """
    spark = urls.sparkSession
    uri = locate(spark, path).uri

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for file_name, entries in groupby(rows, itemgetter(0)):
            with SharedFolder(f"{uri}/records").open(file_name) as file:
                for _, offset, length in entries:
                    yield _record_row(*parse_record(file.read_at(length, offset)))

    requested_urls = urls.select(F.col("url").cast("string"))
    keys = map_rows(
        requested_urls, lambda rows: ((url_key(url),) for (url,) in rows), "key string"
    )
    locations = look_up_captures(keys, f"{uri}/index").select(
        "file", "offset", "length"
    )
    # These rows are small but trigger large reads, so AQE must not coalesce the partitions.
    offset_bucket = F.floor(F.col("offset") / _BYTES_PER_READ_TASK)
    partitioned = locations.repartition(
        shuffle_partitions(spark), "file", offset_bucket
    )
    return map_rows(
        partitioned.sortWithinPartitions("file", "offset"),
        read_partition,
        RECORD_SCHEMA,
    )


def resolve_revisits(
    records: DataFrame, columns: tuple[str, ...] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its original, and add that page's id as ``refers_to``.

    The originals must be present in ``records``. To resolve a value derived from the payload,
    compute it first and list it in ``columns``, which avoids materializing or shuffling payloads.
    """
    records = materialize(records)
    revisit_counts = records.groupBy("original_id").agg(F.count("*").alias("_revisits"))
    original_struct = F.struct("page_id", *columns).alias("_original")
    originals = records.select(F.col("record_id").alias("original_id"), original_struct)
    originals = materialize(
        originals.dropDuplicates(["original_id"]).join(revisit_counts, "original_id")
    )

    is_revisit = F.col("original_id").isNotNull()
    revisits = join_lookup(
        records.filter(is_revisit), originals, "original_id", "left", "_revisits"
    )
    resolved_columns = {name: F.col("_original")[name] for name in columns}
    revisits = revisits.withColumns(
        resolved_columns | {"refers_to": F.col("_original.page_id")}
    )
    responses = records.filter(~is_revisit).withColumn(
        "refers_to", F.lit(None).cast("long")
    )
    return responses.unionByName(revisits.drop("_original", "_revisits"))


def _with_originals(
    pages: DataFrame, min_bytes: int, scratch: ScratchTables
) -> DataFrame:
    """Return ``page_id, url, payload`` and, for revisits, the ``original`` page's id and URL."""
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string")
    )
    hashed = pages.select(
        page.cast("struct<page_id:long,url:string>").alias("page"),
        encode_utf8("html").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    by_hash = hashed.filter(F.length("payload") >= min_bytes).groupBy("content")
    groups = by_hash.agg(F.max("page").alias("original"), F.count("*").alias("copies"))
    duplicates = scratch.store(groups.filter(F.col("copies") > 1).drop("copies"))
    original = F.when(F.col("original") != F.col("page"), F.col("original"))
    return join_lookup(hashed, duplicates, "content", "left").select(
        "page.*", "payload", original
    )


def _record_row(headers: dict[str, str], payload: bytes) -> tuple:
    page_id = headers.get("Page-ID")
    record_type = headers["WARC-Type"]
    return (
        None if page_id is None else int(page_id),
        headers["WARC-Target-URI"],
        record_type,
        headers["WARC-Record-ID"],
        headers.get("WARC-Refers-To"),
        headers.get("WARC-Refers-To-Target-URI"),
        payload if record_type == "response" else None,
    )
