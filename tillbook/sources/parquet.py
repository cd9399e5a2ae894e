"""Idempotent Parquet writers."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import run_concurrently
from tillbook.sources.storage import StoragePath


def publish(rows: DataFrame, path: str, *partitions: str, **options: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` and return a DataFrame that reads the written files."""
    writer = rows.write.options(**options)
    writer.parquet(path, mode="overwrite", partitionBy=list(partitions) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def publish_all(
    spark: SparkSession, outputs: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Publish several outputs concurrently and return the written tables in input order."""
    return run_concurrently(
        spark, (partial(publish, rows, path) for path, rows in outputs.items())
    )


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the ``_SUCCESS`` marker of a completed write."""
    return StoragePath(spark, f"{path}/_SUCCESS").exists()


def write_partitions(
    rows: DataFrame,
    path: str,
    *columns: str,
    keep_others: bool,
    tiny: bool = False,
    clustered: bool = False,
    **options: str,
) -> None:
    """Overwrite only the partitions in ``rows`` if ``keep_others``, otherwise the whole table.

    Rebalancing writes one file per small partition and splits large ones across tasks. It would
    coalesce hundreds of very small partitions into one task, so ``tiny`` repartitions across all
    cores instead. Rows already ``clustered`` by partition are written without a shuffle.
    """
    if tiny:
        rows = rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *columns
        )
    elif not clustered:
        rows = rows.hint("rebalance", *columns)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .options(**options)
        .partitionBy(*columns)
        .parquet(path)
    )
