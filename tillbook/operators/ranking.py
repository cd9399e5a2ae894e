"""Exact ranks and percentiles within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    count,
    desc,
    lit,
    shiftright,
    when,
)

from tillbook.operators.ordering import with_running_totals

# A value distribution block spans 2**16 consecutive integers, so it has at most that many rows.
_BLOCK_BITS = 16


def filter_top_ranked(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_rank: int,
    rank_col: str = "sales_rank",
) -> DataFrame:
    """Keep the rows of each group whose rank by descending value is at most ``max_rank``.

    Ties share a rank, leave a gap and are all kept; nulls rank last. Spark pushes the rank limit
    into each task before the shuffle, so a large group shuffles only its top candidates.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(value_col)))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= max_rank)


def limit_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Keep the first ``limit`` rows per group with their ``place``; prunes like ``filter_top_ranked``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def compute_value_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the distribution of an integer column, with one row per group and distinct value.

    ``lower``, ``equal`` and ``higher`` count the group's rows below, at and above the value, with
    nulls lowest; ``size`` is their sum. Equal values are pre-aggregated before the first shuffle.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("equal"))
    blocks = counts.withColumn("block", shiftright(value_col, _BLOCK_BITS))
    return with_running_totals(
        blocks, keys, [value_col], {"rows": col("equal")}
    ).select(
        *keys,
        value_col,
        (col("running_rows") - col("equal")).alias("lower"),
        "equal",
        (col("total_rows") - col("running_rows")).alias("higher"),
        col("total_rows").alias("size"),
    )


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Rank each distinct value as ``filter_top_ranked`` would, but without a rank limit."""
    rank = (col("higher") + 1).cast("int")
    return compute_value_distribution(df, keys, value_col).select(
        *keys, value_col, rank.alias(rank_col)
    )


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], num_buckets: int
) -> DataFrame:
    """Score each named integer metric from 1 to ``num_buckets``, giving ties the same score.

    A score is 1 plus the floor of ``num_buckets`` times the fraction of rows with a lower value.
    Only the exact bucket boundaries are collected, so the input needs no sort or join.
    It is read twice and should be materialized.
    """
    metric_df = df.select(
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items())
    )
    counts = compute_value_distribution(
        metric_df.unpivot([], list(metrics), "score", "merit"), ["score"], "merit"
    )
    cutoff_exprs = (
        F.min(when(col("lower") * num_buckets >= col("size") * bucket, col("merit")))
        for bucket in range(1, num_buckets)
    )
    cutoffs = dict(
        counts.groupBy("score").agg(array_compact(array(*cutoff_exprs))).collect()
    )
    return df.withColumns(
        {
            name: sum(
                ((metric >= cutoff).cast("int") for cutoff in cutoffs.get(name, [])),
                lit(1),
            )
            for name, metric in metrics.items()
        }
    )


def percentile_from_distribution(value_col: str, percentile: int) -> Column:
    """Aggregate ``compute_value_distribution`` output into an exact, interpolated percentile."""
    scaled_position = (col("size") - 1) * percentile
    position = call_function("div", scaled_position, lit(100))

    def value_at(index: Column) -> Column:
        return F.max(when(col("lower") <= index, col(value_col)))

    lower_value = value_at(position)
    upper_value = value_at(position + 1)
    return lower_value + (upper_value - lower_value) * (
        F.max(scaled_position % 100) / 100
    )
