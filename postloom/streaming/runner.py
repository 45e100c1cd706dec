"""Start or resume a checkpointed streaming job."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postloom.execution import cached, session_setting
from postloom.sources.journal import BatchLabel

# Receives a micro-batch and a label that stays the same if the batch is replayed after a restart.
BatchHandler = Callable[[DataFrame, BatchLabel], object]

_ADAPTIVE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class RunningJob(Protocol):
    """A streaming query, or a service with the same lifecycle methods."""

    def processAllAvailable(self) -> None: ...

    def awaitTermination(self) -> object: ...

    def stop(self) -> None: ...


def wait_until_idle(job: RunningJob) -> None:
    """Block until the job has processed every file that has arrived so far."""
    # The first call can return early if its directory listing began before the last file arrived.
    job.processAllAvailable()
    job.processAllAvailable()


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming query.

    Attributes:
        checkpoint_path: Shared directory for progress and state. Reusing it resumes the query.
        interval: Trigger interval. ``None`` processes all available data and then stops.
        state_partitions: Number of state store partitions, defaulting to the shuffle partition
            count. It cannot be changed after the first run on a checkpoint.
    """

    checkpoint_path: str
    interval: str | None = None
    state_partitions: int | None = None

    def to_files(self, df: DataFrame, path: str) -> StreamingQuery:
        """Append rows exactly once to a Parquet table. This stream must be its only writer."""
        return self._start(df, df.writeStream.format("parquet").option("path", path))

    def each_batch(
        self, df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler`` on every micro-batch of a stateless stream."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch ids reset on a new checkpoint, but its new query id keeps the label unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, BatchLabel(query_id, batch_id))

        return self._start(
            df, df.writeStream.outputMode(output_mode).foreachBatch(run_batch)
        )

    def each_stateful_batch(
        self, df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler`` on every non-empty micro-batch, cached so it can be read repeatedly."""
        aqe_enabled = df.sparkSession.conf.get(_ADAPTIVE_ENABLED_KEY)

        def materialize_and_handle(batch_df: DataFrame, label: BatchLabel) -> None:
            # State is committed only when the batch is fully evaluated, hence the count. The
            # remaining work is stateless, so it can use AQE, which stateful queries disable.
            with cached(batch_df):
                if batch_df.count():
                    with session_setting(
                        batch_df.sparkSession, _ADAPTIVE_ENABLED_KEY, aqe_enabled
                    ):
                        handler(batch_df, label)

        return self.each_batch(df, materialize_and_handle, output_mode)

    def _start(self, df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        spark = df.sparkSession
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        n_partitions = self.state_partitions or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        # A streaming query snapshots the session configuration when it starts.
        with session_setting(spark, _SHUFFLE_PARTITIONS_KEY, str(n_partitions)):
            return writer.trigger(**trigger).start(
                checkpointLocation=self.checkpoint_path
            )
