"""Crash-safe upserts into a partitioned Parquet table."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, shiftright, struct, when
from pyspark.sql.types import StructType

from tillbook.operators.joins import null_safe_join, union_by_name
from tillbook.session import SMALL_TASK_ROWS, compute_task_count
from tillbook.sources.parquet import publish, write_partitions
from tillbook.sources.storage import StoragePath

CombineFn = Callable[[DataFrame], DataFrame]
UpdateFn = Callable[[Column, Column], Column]

# Each update writes its partitions twice, so stronger compression is worth the cost.
_WRITE_OPTIONS = {"compression": "zstd"}

# Stored tables depend on these two values: 2**22 consecutive ids share a bucket, and bucket
# numbers wrap around after 2**16.
_BUCKET_BITS = 22
_BUCKET_COUNT = 1 << 16


def id_bucket(column: str) -> Column:
    """Bucket sequential ids by range, so that inserts touch few buckets and leave old ones as is."""
    return pmod(shiftright(column, _BUCKET_BITS), lit(_BUCKET_COUNT)).cast("int")


def collect_partition_values(rows: DataFrame, partition: str) -> list:
    """Collect the distinct values of a low-cardinality partition column (day, month or bucket)."""
    return [row[0] for row in rows.select(partition).distinct().collect()]


def build_partition_filter(column: Column, values: Sequence) -> Column:
    """Build a partition pruning predicate for ``values``; None matches the null partition."""
    in_values = column.isin([value for value in values if value is not None])
    return in_values | column.isNull() if None in values else in_values


class Journal:
    """A small JSON record, written to two files in sequence so that one is always intact."""

    def __init__(self, spark: SparkSession, folder: str):
        self._main = StoragePath(spark, f"{folder}/journal.json")
        self._spare = StoragePath(spark, f"{folder}/journal.spare.json")

    def read(self) -> dict | None:
        if not self._main.exists():
            return None
        try:
            return json.loads(self._main.read_text())
        except json.JSONDecodeError:
            return json.loads(self._spare.read_text())

    def write(self, entry: dict | None) -> None:
        for path in (self._spare, self._main):
            path.write_text(json.dumps(entry))


class StoredTable:
    """A single-writer keyed table whose updates rewrite only the affected partitions.

    Spark's partition overwrite is not atomic, and the table holds the only copy of its rows. New
    partitions are therefore staged in full under ``PATH.pending`` and recorded in a journal, so
    the next access can complete an interrupted overwrite. The table folder itself is plain
    Parquet that any reader can use.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition: str,
        partition_of_key: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.partition = partition
        self._derived = (
            {} if partition_of_key is None else {partition: partition_of_key}
        )
        self._pending = f"{path}.pending"
        self._journal = Journal(spark, self._pending)

    def exists(self) -> bool:
        return self._recover() is not None

    def holds(self, batch_id: int) -> bool:
        """Return whether this is the last applied micro-batch, to detect replay after a restart."""
        entry = self._recover()
        return entry is not None and entry["batch_id"] == batch_id

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the table, optionally restricted to the given partitions."""
        entry = self._recover()
        if entry is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        rows = self._scan(self.path, entry)
        if partitions is not None:
            rows = rows.filter(build_partition_filter(col(self.partition), partitions))
        return rows.drop(*self._derived)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` belong to."""
        return self.read(self._partitions_of(rows))

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        rows = rows.withColumns(self._derived)
        if self._journal.read():
            self._journal.write(None)
        write_partitions(
            rows, self.path, self.partition, keep_others=False, **_WRITE_OPTIONS
        )
        self._note(rows, batch_id, applied=True)

    def replace_partitions(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite only the partitions present in ``rows``."""
        rows = rows.withColumns(self._derived)
        self._recover()
        rows.write.mode("overwrite").parquet(f"{self._pending}/partitions")
        self._note(rows, batch_id, applied=False)
        self._recover()

    def upsert(
        self,
        rows: DataFrame,
        combine_fn: CombineFn | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique by key, replacing existing rows with the same key.

        If given, ``combine_fn`` receives the union of existing and incoming rows and must reduce
        it to one row per key.
        """
        if not self.exists():
            self.replace(rows, batch_id)
            return
        incoming = publish(rows, f"{self._pending}/changes")
        affected_partitions = self._partitions_of(incoming)
        if not affected_partitions:
            return
        existing = self.read(affected_partitions)
        if combine_fn:
            merged = combine_fn(existing.unionByName(incoming))
        else:
            merged = null_safe_join(
                existing, incoming, self.keys, "left_anti"
            ).unionByName(incoming)
        self.replace_partitions(merged, batch_id)

    def upsert_differing(self, rows: DataFrame, update_fn: UpdateFn) -> None:
        """Compare ``rows``, unique by key, with a ``bucketed_table`` and upsert in one shuffle.

        ``update_fn`` takes a key's existing and incoming fields as structs; the first is null for
        a new key. It returns the fields to store, or null to leave the row unchanged. Partitions
        without changes are not rewritten.
        """
        incoming = publish(rows, f"{self._pending}/changes", **_WRITE_OPTIONS)
        existing = self.read_around(incoming)
        combined = union_by_name([existing, incoming.withColumn("_offered", lit(True))])

        def aggregate_fields(source: DataFrame, is_from_source: Column) -> Column:
            return F.max(when(is_from_source, struct(*source.drop(*self.keys).columns)))

        existing_fields = aggregate_fields(existing, col("_offered").isNull())
        incoming_fields = aggregate_fields(incoming, col("_offered"))
        updated_fields = when(
            incoming_fields.isNotNull(), update_fn(existing_fields, incoming_fields)
        )
        # Range partitioning co-locates both versions of a key and also matches the table layout.
        shuffle_keys = [self.partition, *self.keys]
        merged = (
            combined.withColumns(self._derived)
            .repartitionByRange(
                compute_task_count(self.spark, combined.count(), SMALL_TASK_ROWS),
                *shuffle_keys,
            )
            .groupBy(shuffle_keys)
            .agg(
                coalesce(updated_fields, existing_fields).alias("row"),
                updated_fields.isNotNull().alias("_revised"),
            )
            .select(*self.keys, "row.*", self.partition, "_revised")
        )
        staged = publish(merged, f"{self._pending}/partitions", **_WRITE_OPTIONS)
        if changed_partitions := collect_partition_values(
            staged.filter("_revised"), self.partition
        ):
            self._note(
                staged.drop("_revised"),
                None,
                applied=False,
                clustered=changed_partitions,
            )
            self._recover()

    def _partitions_of(self, rows: DataFrame) -> list:
        return collect_partition_values(rows.withColumns(self._derived), self.partition)

    def _recover(self) -> dict | None:
        """Complete any pending overwrite and return the journal entry if the table exists."""
        entry = self._journal.read()
        if entry and not entry["applied"]:
            staged = self._scan(f"{self._pending}/partitions", entry)
            if is_clustered := "clustered" in entry:
                staged = staged.filter(
                    build_partition_filter(col(self.partition), entry["clustered"])
                )
            write_partitions(
                staged,
                self.path,
                self.partition,
                keep_others=True,
                clustered=is_clustered,
                **_WRITE_OPTIONS,
            )
            self._journal.write(entry | {"applied": True})
        return entry

    def _note(
        self, rows: DataFrame, batch_id: int | None, applied: bool, **extra_fields: list
    ) -> None:
        schema = rows.schema.jsonValue()
        self._journal.write(
            {"schema": schema, "batch_id": batch_id, "applied": applied, **extra_fields}
        )

    def _scan(self, path: str, entry: dict) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        return self.spark.read.schema(schema).parquet(path).select(schema.names)


def bucketed_table(spark: SparkSession, path: str, key: str) -> StoredTable:
    """Return a ``StoredTable`` keyed by a sequential id and partitioned by ``id_bucket``."""
    return StoredTable(spark, path, [key], "id_bucket", id_bucket(key))
