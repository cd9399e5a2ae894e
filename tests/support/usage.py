"""Helpers for capturing Spark stage metrics from a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StageMetrics:
    tasks: int
    rows_fetched: int
    rows_shuffled: int


@contextmanager
def finished_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    stages = []
    yield stages
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        # Long-running sessions evict stages from the status store, starting with skipped ones.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id) is None:
            continue
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        if task_count := stage.numCompleteTasks():
            shuffle_counts = stage.shuffleReadRecords(), stage.shuffleWriteRecords()
            stages.append(StageMetrics(task_count, *shuffle_counts))
