"""Replay a captured feed through a streaming job."""

import dataclasses
from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.execution import estimated_bytes, spread
from postloom.sources.feed import read_statuses
from postloom.sources.locations import locate
from postloom.streaming.runner import RunningJob, StreamRun, wait_until_idle

_BYTES_PER_CORE = 128 << 20
_MAX_CHUNKS = 1_000
_CHUNK_COLUMN = "stretch"

Starter = Callable[[DataFrame, StreamRun], RunningJob]


class Replay:
    """Delivers rows to a landing directory as Parquet files, in chunks ordered by ``received_at``.

    Rows are staged once, in one directory per chunk, so landing a chunk is just a rename. Each
    chunk becomes one micro-batch. There are at least ``least_stretches`` chunks, and more if needed
    for the cluster to read each batch in one or two waves of tasks. The job is stopped and resumed
    once: at the midpoint, or after the rows received up to ``pause_micros``.
    """

    def __init__(
        self,
        feed_df: DataFrame,
        folder: str,
        least_stretches: int = 2,
        pause_micros: int | None = None,
    ):
        spark = feed_df.sparkSession
        n_cores = spark.sparkContext.defaultParallelism
        self.captured = feed_df
        self.landing_path = f"{folder}/landing"
        self.run = StreamRun(f"{folder}/checkpoint", state_partitions=n_cores)

        chunks_by_size = estimated_bytes(feed_df) // (n_cores * _BYTES_PER_CORE)
        boundaries = self._even_cuts(
            min(max(least_stretches, chunks_by_size, 2), _MAX_CHUNKS)
        )
        pause_at = (
            boundaries[len(boundaries) // 2] if pause_micros is None else pause_micros
        )
        boundaries = sorted({*boundaries, pause_at})
        resume_chunk_id = bisect_left(boundaries, pause_at) + 1
        self.halves = range(resume_chunk_id), range(
            resume_chunk_id, len(boundaries) + 1
        )

        self._waiting = locate(spark, f"{folder}/waiting")
        self._landing = locate(spark, self.landing_path)
        df = feed_df.withColumn(
            _CHUNK_COLUMN, _bisect_left(F.unix_micros("received_at"), boundaries)
        )
        # Without a shuffle, each task of a large input would write a file for every chunk.
        self._write(
            df.hint("rebalance", _CHUNK_COLUMN) if chunks_by_size > 2 else spread(df)
        )
        self._landing.make_folder()

    def stream(self) -> DataFrame:
        """Read the landing directory as a streaming DataFrame."""
        reader = self.captured.sparkSession.readStream.schema(self.captured.schema)
        return reader.parquet(self.landing_path, recursiveFileLookup=True)

    def play(self, start_job: Starter) -> None:
        """Run the job on the first half of the feed, then restart it for the second half."""
        for chunk_ids in self.halves:
            self.play_half(chunk_ids, start_job)

    def play_half(self, chunk_ids: range, start_job: Starter) -> None:
        """Start the job, deliver the chunks in one of the ``halves``, and stop it."""
        if len(chunk_ids) == 1:
            self._land(chunk_ids[0])
            start_job(self.stream(), self.run).awaitTermination()
            return
        job = start_job(
            self.stream(), dataclasses.replace(self.run, interval="200 milliseconds")
        )
        try:
            for chunk_id in chunk_ids:
                self._land(chunk_id)
                wait_until_idle(job)
        finally:
            job.stop()

    def _even_cuts(self, n_chunks: int) -> list[int]:
        quantiles = [i / n_chunks for i in range(1, n_chunks)]
        boundaries = F.percentile_approx(
            F.unix_micros("received_at"), quantiles, 20 * n_chunks
        )
        return self.captured.agg(boundaries).first()[0] or [0]

    def _write(self, df: DataFrame) -> None:
        df.write.partitionBy(_CHUNK_COLUMN).parquet(self._waiting.path)

    def _land(self, chunk_id: int) -> None:
        chunk_dir = self._waiting / f"{_CHUNK_COLUMN}={chunk_id}"
        if chunk_dir.exists():
            chunk_dir.move_to(self._landing / str(chunk_id))


class LineReplay(Replay):
    """Replays only the ``line`` column, as text files in the format of the live feed."""

    def stream(self) -> DataFrame:
        """Read the landing directory as a stream of decoded statuses."""
        return read_statuses(
            self.captured.sparkSession, self.landing_path, streaming=True
        )

    def _write(self, df: DataFrame) -> None:
        df.select("line", _CHUNK_COLUMN).write.partitionBy(_CHUNK_COLUMN).text(
            self._waiting.path
        )


def _bisect_left(value: Column, boundaries: Sequence[int], offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted boundaries less than ``value``."""
    if not boundaries:
        return F.lit(offset)
    mid = len(boundaries) // 2
    lower = _bisect_left(value, boundaries[:mid], offset)
    upper = _bisect_left(value, boundaries[mid + 1 :], offset + mid + 1)
    return F.when(value <= boundaries[mid], lower).otherwise(upper)
