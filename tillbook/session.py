"""Helpers for creating and configuring Spark sessions and running actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

JOIN_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join if all of one side's partitions fit this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Rows expand to roughly 20 times their compressed size in a sort or a hash table.
SMALL_TASK_BYTES = 16 * 2**20
SMALL_TASK_ROWS = 500_000

_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_PARTITION_COUNT_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def build_session(
    app_name: str = "tillbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource sizing are left to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return apply_join_defaults(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def apply_join_defaults(spark: SparkSession) -> SparkSession:
    """Apply any ``JOIN_SETTINGS`` not already set on the session. They do not affect results."""
    _apply_settings(spark, get_missing_settings(spark, JOIN_SETTINGS))
    return spark


def compute_task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the task count for about ``rows_per_task`` rows each, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, rows // rows_per_task)


def get_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    _apply_settings(spark, settings)
    try:
        yield
    finally:
        _apply_settings(spark, previous_settings)


@contextmanager
def small_tasks(spark: SparkSession, rows: int = 0) -> Iterator[int]:
    """Cap task size within a ``with`` block, so that the task count scales with the data.

    A task reads at most about ``SMALL_TASK_BYTES``, or one Parquet row group, and shuffles get
    enough partitions for the row count ``rows``. Yields the computed task count. Existing settings
    that produce smaller tasks are preserved.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        key: str(min(parse_bytes(spark.conf.get(key, None) or "1g"), SMALL_TASK_BYTES))
        for key in _PARTITION_SIZE_KEYS
    }
    shuffle_key, aqe_initial_key = _PARTITION_COUNT_KEYS
    configured_partitions = int(
        spark.conf.get(aqe_initial_key, None) or spark.conf.get(shuffle_key)
    )
    task_count = compute_task_count(spark, rows, SMALL_TASK_ROWS)
    if task_count > configured_partitions:
        settings |= dict.fromkeys(_PARTITION_COUNT_KEYS, str(task_count))
    with temporary_settings(spark, settings):
        yield task_count


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that stragglers don't idle the cluster.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
