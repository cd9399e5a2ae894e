"""Distribution of order values (ticket sizes) per store and month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.functions.money import amount, safe_divide
from tillbook.functions.periods import month_label
from tillbook.operators.ranking import (
    percentile_from_distribution,
    compute_value_distribution,
)
from tillbook.operators.sales import aggregate_order_totals, sale_month
from tillbook.sources.tables import ITEMS, ORDERS, read_tables


def compute_ticket_percentiles(
    orders: DataFrame, items: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Compute the ticket count, mean, exact percentiles and maximum per store and month.

    Spark's built-in ``percentile`` holds all of a group's values in one task's memory. Using a
    frequency table distributes even the largest store across many tasks.
    """
    group_keys = ["store_id", "month"]
    tickets = aggregate_order_totals(orders, items, ["store_id", sale_month()]).dropna(
        subset="cents"
    )
    ticket_count = F.sum("equal")
    ticket_stats = (
        compute_value_distribution(tickets, group_keys, "cents")
        .groupBy(group_keys)
        .agg(
            ticket_count.alias("ticket_count"),
            amount(safe_divide(F.sum(col("cents") * col("equal")), ticket_count)).alias(
                "mean_ticket"
            ),
            *(
                amount(percentile_from_distribution("cents", p)).alias(f"p{p}")
                for p in percentiles
            ),
            amount(F.max("cents")).alias("max_ticket"),
        )
    )
    return ticket_stats.select(
        "store_id", month_label("month").alias("sale_month"), *ticket_stats.columns[2:]
    )


def store_ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact order value percentiles per store and month."""
    return compute_ticket_percentiles(*read_tables(spark, data_dir, ORDERS, ITEMS))
