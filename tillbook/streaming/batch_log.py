"""A log of streaming state, appended per micro-batch and retained indefinitely."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillbook.sources.parquet import publish
from tillbook.sources.storage import StoragePath
from tillbook.sources.stored_table import (
    CombineFn,
    Journal,
    id_bucket,
    collect_partition_values,
)

_MAX_RANGES = 32


class BatchLog:
    """An LSM-style log of Parquet runs, each partitioned by shard and sorted by ``key``.

    Compaction follows a binary counter: after n batches there is one run per set bit of n. A lookup
    therefore opens at most log n runs, and a row is rewritten at most log n times. A batch writes
    only to a previously inactive run, so it can be safely retried after a failure.

    ``shard`` is a small integer derived from a row, such as its month. ``combine_fn`` reduces
    the rows of the runs being merged to their current state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        shard: Column,
        key: str,
        combine_fn: CombineFn = lambda rows: rows,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._shard = coalesce(shard, lit(-1)).alias("shard")
        self._key = key
        self._combine = combine_fn
        self._journal = Journal(spark, path)

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return its rows read from storage. Batch ids must have no gaps."""
        run = (batch_id ^ (batch_id + 1)).bit_length() - 1
        if run:
            rows = publish(rows, f"{self.path}/latest")
            self._write(self._combine(rows.unionByName(self._read(range(run)))), run)
        else:
            self._write(rows, run)
            rows = self._read([run])
        self._journal.write({"batches": batch_id + 1})
        return rows

    def read(self) -> DataFrame:
        """Read and combine the rows of all batches."""
        entry = self._journal.read()
        return self._combine(
            self._read(_get_active_runs(entry["batches"] if entry else 0))
        )

    def read_around(
        self, rows: DataFrame, last_batch_id: int, ids: DataFrame | None = None
    ) -> DataFrame:
        """Read the entries up to ``last_batch_id`` from the shards that ``rows`` belong to.

        ``last_batch_id`` must be the current or previous batch. If ``ids`` is given, only the key
        ranges covering those ids are read.
        """
        runs = _get_active_runs(last_batch_id + 1)
        if not runs:
            return self._read(runs)
        entries = self._read(
            runs, collect_partition_values(rows.select(self._shard), "shard")
        )
        return (
            entries
            if ids is None
            else entries.filter(build_id_range_filter(ids, self._key))
        )

    def _read(self, runs: Iterable[int], shards: Sequence = ("*",)) -> DataFrame:
        pattern = f"{self.path}/run-{_glob_alternatives(runs)}/shard={_glob_alternatives(shards)}"
        reader = self.spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*StoragePath(self.spark, pattern).matches())

    def _write(self, rows: DataFrame, run: int) -> None:
        sharded = rows.select("*", self._shard).hint("rebalance", "shard")
        writer = sharded.sortWithinPartitions("shard", self._key).write.partitionBy(
            "shard"
        )
        writer.parquet(f"{self.path}/run-{run}", mode="overwrite")


def build_id_range_filter(rows: DataFrame, key: str) -> Column:
    """Build a filter covering all ids in ``rows`` with a few ranges, for predicate pushdown."""
    bucket_stats = rows.groupBy(id_bucket(key)).agg(
        F.min(key).alias("low"), F.max(key).alias("high")
    )
    bucket_bounds = bucket_stats.select("low", "high").collect()
    ranges = []
    for low, high in sorted(
        bounds for bounds in bucket_bounds if bounds.low is not None
    ):
        if ranges and low <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], high)
        else:
            ranges.append([low, high])
    widest_gaps = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = sorted({0, *widest_gaps[: _MAX_RANGES - 1], len(ranges)})

    predicate = col(key).isNull() if (None, None) in bucket_bounds else lit(False)
    for start, stop in zip(split_points, split_points[1:]):
        predicate |= col(key).between(ranges[start][0], ranges[stop - 1][1])
    return predicate


def _get_active_runs(batch_count: int) -> list[int]:
    return [run for run in range(batch_count.bit_length()) if batch_count >> run & 1]


def _glob_alternatives(values: Iterable) -> str:
    return "{" + ",".join(map(str, values)) + "}"
