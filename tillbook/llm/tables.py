"""Helpers for reading corpus tables and applying operator decisions to their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    xxhash64,
)

from tillbook.operators.joins import broadcast_if_small, null_safe_join
from tillbook.session import get_missing_settings, apply_join_defaults
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import table_path

_ROW_KEY = ["doc_id", "row_hash"]
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Set a small Arrow batch size unless already configured, then call ``apply_join_defaults``."""
    for key, value in get_missing_settings(spark, _ARROW_BATCH_CONF).items():
        spark.conf.set(key, value)
    return apply_join_defaults(spark)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages``, ``benchmark`` or ``conversations``."""
    return configure_for_text(spark).read.parquet(table_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def row_key(*content_columns: str) -> list[Column]:
    """Return ``doc_id`` and a ``row_hash`` that distinguishes rows with null or duplicate ids."""
    return [
        col("doc_id").cast("long"),
        xxhash64("text", *content_columns).alias("row_hash"),
    ]


def replicate_rows(
    docs: DataFrame, decisions: DataFrame, copies: Column, *content_columns: str
) -> DataFrame:
    """Repeat each row of ``docs`` ``copies`` times, preserving all columns.

    ``decisions`` must have one row per row of ``docs``, keyed by ``row_key(*content_columns)``.
    Copies are summed per key. If the sum differs from the key's row count, one representative row
    is replicated that many times.
    """
    changes = (
        decisions.groupBy(*_ROW_KEY)
        .agg(count("*").alias("rows"), F.sum(copies.cast("long")).alias("copies"))
        .filter(col("rows") != col("copies"))
    )
    changes = broadcast_if_small(materialize(changes, "changes"))
    keyed = docs.select(struct("*").alias("row"), *row_key(*content_columns))
    with_counts = null_safe_join(keyed, changes, _ROW_KEY, "left").fillna(
        1, ["rows", "copies"]
    )
    retained = with_counts.filter("rows = 1 AND copies > 0")
    duplicate_keys = changes.filter("rows > 1 AND copies > 0")
    if not duplicate_keys.isEmpty():
        retained = retained.unionByName(
            null_safe_join(keyed, duplicate_keys, _ROW_KEY).dropDuplicates(_ROW_KEY)
        )
    return retained.select("row", explode(sequence(lit(1), "copies"))).select("row.*")
