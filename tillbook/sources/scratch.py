"""Scratch space in the cluster's shared checkpoint folder.

Intermediate tables are written there rather than cached, so they survive executor loss.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.storage import StoragePath


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    StoragePath(spark, path).make_temporary_folder()
    return path


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch folder for a trial run."""
    return output_dir or create_scratch_folder(spark, "output")


def materialize(
    rows: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write rows to scratch space and read them back to truncate lineage and get size statistics."""
    spark = rows.sparkSession
    path = create_scratch_folder(spark, prefix)
    rows.write.mode("append").parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)
