"""A two-level index from URL keys to record locations.

Lines of ``key file offset length`` are sorted and range-partitioned into shards. A shard is a file
of independently compressed blocks, with a small block index of each block's first key, last key and
location. A lookup binary-searches the shards, then the block index, and reads only the blocks that
may contain its key.
"""

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame

from postloom.llm.batches import map_rows
from postloom.llm.task_files import SharedFolder

LOCATION_SCHEMA = "key string, file string, offset long, length long"

_SHARD_SCHEMA = (
    "first_key string, last_key string, number int, blocks string, directory string"
)


def write_index(locations: DataFrame, uri: str, lines_per_block: int) -> None:
    """Index ``LOCATION_SCHEMA`` rows at ``uri``. The shard manifest is written last, as the commit."""

    def write_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        blocks = iter(lambda: list(islice(rows, lines_per_block)), [])
        if not (first_block := next(blocks, None)):
            return
        folder = SharedFolder(uri)
        partition_id = TaskContext.get().partitionId()
        entries = []
        with folder.create(f"{partition_id:05}", ".cdx.gz") as shard:
            for block in chain([first_block], blocks):
                location = shard.append(gzip.compress(_encode_lines(block), mtime=0))
                entries.append((block[0][0], block[-1][0], *location))
        with folder.create(f"{partition_id:05}", ".idx") as block_index:
            block_index.append(_encode_lines(entries))
        yield entries[0][0], entries[-1][1], partition_id, shard.name, block_index.name

    # Include the location in the sort key so that captures of one host or URL can span many shards.
    sort_cols = ["key", "file", "offset"]
    sorted_locations = locations.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    map_rows(sorted_locations, write_shard, _SHARD_SCHEMA).write.parquet(
        f"{uri}/shards"
    )


def look_up_captures(keys: DataFrame, uri: str) -> DataFrame:
    """Return a ``LOCATION_SCHEMA`` row per capture of each distinct ``key``, skipping unknown keys."""
    # Safe to collect: one row per writer task, regardless of the number of captures.
    shards = (
        keys.sparkSession.read.schema(_SHARD_SCHEMA).parquet(f"{uri}/shards").collect()
    )
    shards = [tuple(shard) for shard in sorted(shards, key=itemgetter("number"))]

    def route_to_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (shard, key)
            for (key,) in rows
            for shard in _find_covering_spans(shards, key)
        )

    def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, lookups in groupby(rows, itemgetter(0)):
            *_, shard_name, index_name = shards[shard]
            yield from search_shard(
                SharedFolder(uri), shard_name, index_name, (k for _, k in lookups)
            )

    routed = map_rows(
        keys.select("key").distinct(), route_to_shards, "shard int, key string"
    )
    by_shard = routed.repartitionById(max(len(shards), 1), "shard")
    return map_rows(
        by_shard.sortWithinPartitions("shard", "key"), search_partition, LOCATION_SCHEMA
    )


def search_shard(
    folder: SharedFolder, shard_name: str, index_name: str, keys: Iterable[str]
) -> Iterator[tuple]:
    """Yield record locations for keys in one shard. With ascending keys, no block is read twice."""
    with folder.open(index_name) as file:
        block_index = _fields(file.read())
    with folder.open(shard_name) as file:

        @lru_cache(maxsize=1)
        def read_block(block_id: int) -> list[list[str]]:
            *_, offset, length = block_index[block_id]
            return _fields(gzip.decompress(file.read_at(int(length), int(offset))))

        for key in keys:
            for lines in map(read_block, _find_covering_spans(block_index, key)):
                for i in _find_covering_spans(lines, key, last_key=0):
                    _, file_name, offset, length = lines[i]
                    yield key, file_name, int(offset), int(length)


def _find_covering_spans(
    spans: Sequence[Sequence], key: str, last_key: int = 1
) -> range:
    """Return the indices of the sorted spans whose inclusive key range contains ``key``.

    Each span holds its lower bound at position 0 and its upper bound at position ``last_key``.
    """
    start = bisect_left(spans, key, key=itemgetter(last_key))
    return range(start, bisect_right(spans, key, start, key=itemgetter(0)))


def _encode_lines(rows: Iterable[tuple]) -> bytes:
    return "".join(" ".join(map(str, row)) + "\n" for row in rows).encode()


def _fields(data: bytes) -> list[list[str]]:
    return [line.split(" ") for line in data.decode().splitlines()]
