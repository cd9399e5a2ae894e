"""Row numbers and running totals over data too large to sort in a single task.

Rows are range-partitioned by sort order into *blocks*. Each block is processed independently,
and only one summary row per block is needed to compute the offsets between blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillbook.operators.joins import null_safe_join
from tillbook.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its lowest 33 bits.
_ROW_MASK = (1 << 33) - 1


def assign_range_blocks(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add each row's ``block`` and 1-based ``place_in_block``. Blocks are of similar size.

    Range boundaries are sampled and differ between executions, so the result is materialized.
    The source partition id breaks ties, which spreads a skewed sort key across blocks.
    """
    partitioned = (
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .sortWithinPartitions(*order_by)
    )
    numbered = partitioned.select(
        *df.columns,
        spark_partition_id().alias("block"),
        (monotonically_increasing_id().bitwiseAND(_ROW_MASK) + 1).alias(
            "place_in_block"
        ),
    )
    return materialize(numbered, "blocks")


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number in the given sort order."""
    blocks = assign_range_blocks(df, order_by)
    rows_before = F.sum("count").over(Window.orderBy("block")) - col("count")
    offsets = (
        blocks.groupBy("block")
        .count()
        .select("block", rows_before.alias("rows_before"))
    )
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    return blocks.join(broadcast(offsets), "block").select(
        *df.columns, (col("rows_before") + col("place_in_block")).alias(output_col)
    )


def with_exclusive_prefix_sums(blocks: DataFrame, **measures: Column) -> DataFrame:
    """Add each named measure's sum over all preceding rows of an ``assign_range_blocks`` result."""
    preceding = Window.unboundedPreceding, -1
    across_blocks = Window.orderBy("block").rowsBetween(*preceding)
    within_block = (
        Window.partitionBy("block").orderBy("place_in_block").rowsBetween(*preceding)
    )
    block_sums = blocks.groupBy("block").agg(
        *(F.sum(measures[name]).alias(name) for name in measures)
    )
    offsets = block_sums.withColumns(
        {name: _sum_over(name, across_blocks) for name in measures}
    )
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    return blocks.join(broadcast(offsets), "block").withColumns(
        {name: col(name) + _sum_over(measures[name], within_block) for name in measures}
    )


def with_running_totals(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's inclusive running sum ``running_NAME`` and group total ``total_NAME``.

    ``blocks`` needs a ``block`` column that is non-decreasing in the sort order, with nulls first.
    Measures must not be null.
    """
    across_blocks = Window.partitionBy(*keys).orderBy("block")
    whole_group = across_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    within_block = (
        Window.partitionBy(*keys, "block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_sums = blocks.groupBy(*keys, "block").agg(
        *(F.sum(measures[name]).alias(name) for name in measures)
    )
    offsets = block_sums.select(
        *keys,
        "block",
        *(
            (F.sum(name).over(across_blocks) - col(name)).alias(f"running_{name}")
            for name in measures
        ),
        *(F.sum(name).over(whole_group).alias(f"total_{name}") for name in measures),
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(measure).over(within_block)
        for name, measure in measures.items()
    }
    return null_safe_join(blocks, offsets, [*keys, "block"]).withColumns(running_totals)


def _sum_over(measure: Column | str, window: WindowSpec) -> Column:
    return coalesce(F.sum(measure).over(window), lit(0))
