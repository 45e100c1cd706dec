"""The end-to-end service: a collector and a background analysis that never blocks it."""

import logging
from concurrent.futures import Future, ThreadPoolExecutor
from threading import Lock

from pyspark.sql import SparkSession

from postloom.plans.archive import finished_days
from postloom.plans.daily import DailyJob
from postloom.settings import ServiceSettings
from postloom.sources.journal import Journal
from postloom.streaming.collector import collect
from postloom.streaming.runner import wait_until_idle

_log = logging.getLogger(__name__)


class Analysis:
    """Publishes and refreshes finished days. Can run in a separate application from the collector.

    A day is finished once a row for a later day has arrived. Pending work is derived from the
    stored tables alone, so none is lost on restart. With ``defer_late_rows``, late rows for a
    finished day are not processed until the next day rollover or restart.
    """

    def __init__(self, job: DailyJob, defer_late_rows: bool = False):
        self.job = job
        self.defer_late_rows = defer_late_rows
        self._examined: dict[str, str | None] = {}

    def catch_up(self) -> None:
        """Update the finished days, skipping those unchanged since the previous call."""
        changes = Journal(self.job.raw).latest_changes()
        day_versions = {day: changes.get(day) for day in finished_days(self.job.raw)}
        if self.defer_late_rows and day_versions.keys() <= self._examined.keys():
            return
        self.job.update(day for day, _ in day_versions.items() - self._examined.items())
        self._examined = day_versions


class Service:
    """A running collector that triggers the analysis on a background thread after every batch.

    It has the lifecycle methods of a streaming query. A failed analysis is logged and retried
    after the next batch, and its exception propagates to callers waiting on the service.
    """

    def __init__(self, spark: SparkSession, settings: ServiceSettings):
        self.analysis = Analysis(
            DailyJob.from_settings(spark, settings), settings.defer_late_rows
        )
        self.analysis.job.warehouse.sync_catalog()
        # Under fair scheduling, a separate pool keeps collector tasks from queuing behind a build.
        pool_property = ("spark.scheduler.pool", "analysis")
        self._worker = ThreadPoolExecutor(
            1, initializer=spark.sparkContext.setLocalProperty, initargs=pool_property
        )
        self._lock = Lock()
        self._latest = self._worker.submit(self._analyse)
        self.collector = collect(spark, settings, after_batch=self._wake)

    def processAllAvailable(self) -> None:
        """Block until all available data has been ingested and analysed."""
        wait_until_idle(self.collector)
        self._latest.result()

    def awaitTermination(self) -> None:
        """Block until the collector terminates and its last batch has been analysed."""
        try:
            self.collector.awaitTermination()
            self._latest.result()
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop the collector and wait for any submitted analysis runs to finish."""
        self.collector.stop()
        self._worker.shutdown()

    def _wake(self) -> None:
        with self._lock:
            if not _is_pending(self._latest):
                self._latest = self._worker.submit(self._analyse)

    def _analyse(self) -> None:
        try:
            self.analysis.catch_up()
        except Exception:
            _log.exception(
                "the analysis failed and will be tried again; collection goes on"
            )
            raise


def collect_and_index(spark: SparkSession, settings: ServiceSettings) -> Service:
    """Start ingesting the feed, and back up, analyse and publish each day once it is finished."""
    return Service(spark, settings)


def _is_pending(future: Future) -> bool:
    return not (future.running() or future.done())
