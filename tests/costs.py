"""Helpers for measuring Spark job costs from the task metrics in the in-memory status store."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class JobMetrics(NamedTuple):
    shuffled_bytes: int
    shuffled_rows: int
    written_bytes: int
    shuffles: int


def measure_job_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> JobMetrics:
    """Run ``action`` and sum the shuffle and output metrics across its stages."""
    stages = _run_and_collect_stages(spark, action)
    return JobMetrics(
        sum(stage.shuffleWriteBytes() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.outputBytes() for stage in stages),
        sum(stage.shuffleWriteRecords() > 0 for stage in stages),
    )


def measure_max_task_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the maximum number of shuffle records read by a single task."""
    store = spark.sparkContext._jsc.sc().statusStore()
    max_rows = 0
    for stage in _run_and_collect_stages(spark, action):
        if stage.numTasks() == 0:
            continue
        tasks = store.taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks()
        ).iterator()
        while tasks.hasNext():
            max_rows = max(
                max_rows,
                tasks.next().taskMetrics().get().shuffleReadMetrics().recordsRead(),
            )
    return max_rows


def _run_and_collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = _probe_next_stage_id(spark)
    action()
    stages = []
    for stage_id in range(first_stage_id, _probe_next_stage_id(spark) - 1):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stages.append(jvm_context.statusStore().lastStageAttempt(stage_id))
    return stages


def _probe_next_stage_id(spark: SparkSession) -> int:
    """Run a single-stage probe job and return the next stage ID."""
    spark.range(1, numPartitions=1).collect()
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().jobsList(None).head().stageIds().head() + 1
