"""Approximate ticket percentiles and best sellers using fixed-size sketches per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    get,
    inline,
    lit,
    percentile_approx,
    struct,
)

from tillbook.functions.money import amount
from tillbook.functions.periods import month_label
from tillbook.operators.joins import null_safe_join
from tillbook.operators.sales import (
    build_category_sales,
    aggregate_order_headers,
    sale_month,
    sum_measures,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import ITEMS, ORDERS, PRODUCTS, read_tables

# The relative rank error of a percentile within its group is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# With this many counters, the error in a product's count is less than 0.05% of all lines.
TRACKED_PRODUCTS = 6_000


def estimate_ticket_percentiles(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of revenue per order for each month and category."""
    tickets = (
        build_category_sales(orders, items, products, [sale_month()])
        .groupBy("month", "category", "order_id")
        .agg(*sum_measures("cents"))
        .dropna(subset="cents")
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    ticket_stats = tickets.groupBy("month", "category").agg(
        count("*").alias("ticket_count"),
        percentile_approx("cents", quantiles, PERCENTILE_ACCURACY).alias("estimates"),
    )
    return ticket_stats.select(
        month_label("month").alias("sale_month"),
        "category",
        "ticket_count",
        *(
            amount(get("estimates", i)).alias(f"p{p}")
            for i, p in enumerate(percentiles)
        ),
    )


def estimate_frequent_products(
    orders: DataFrame, items: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return the products estimated to appear on at least ``min_share`` of a month's lines.

    Each task keeps a frequent-items sketch per month, so long-tail products are never shuffled.
    The sketch does not support weights, so lines of duplicate orders get a separate exact count.
    The default threshold finds every product on at least 0.5% of lines and none below 0.4%.
    """
    summaries = materialize(_build_frequency_summaries(orders, items), "line-summaries")
    monthly_totals = summaries.groupBy("month").agg(F.sum("lines").alias("month_lines"))
    product_counts = (
        summaries.select("month", inline("leaders").alias("product_id", "lines"))
        .groupBy("month", "product_id")
        .agg(F.sum("lines").alias("line_estimate"))
    )
    frequent_products = null_safe_join(
        product_counts, monthly_totals, ["month"]
    ).filter(col("line_estimate") >= min_share * col("month_lines"))
    return frequent_products.select(
        month_label("month").alias("sale_month"), *frequent_products.columns[1:]
    )


def approx_ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of ticket size per month and category."""
    return estimate_ticket_percentiles(
        *read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS)
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's most frequently sold products, within a known error bound."""
    return estimate_frequent_products(*read_tables(spark, data_dir, ORDERS, ITEMS))


def _build_frequency_summaries(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build partial monthly aggregates of line count (``lines``) and top product counts (``leaders``)."""
    headers = aggregate_order_headers(orders, [sale_month()])
    sales = items.dropna(subset="product_id").join(headers, "order_id")
    is_unique_order = col("copies") == 1
    num_counters = lit(TRACKED_PRODUCTS)
    sketch = call_function(
        "approx_top_k", col("product_id"), num_counters, num_counters
    )
    exact_counts = array(
        struct(col("product_id").alias("item"), F.sum("copies").alias("count"))
    )
    line_count = F.sum("copies").alias("lines")
    approx_summaries = (
        sales.filter(is_unique_order)
        .groupBy("month")
        .agg(line_count, sketch.alias("leaders"))
    )
    grouped_duplicates = sales.filter(~is_unique_order).groupBy("month", "product_id")
    return approx_summaries.unionByName(
        grouped_duplicates.agg(line_count, exact_counts.alias("leaders")).drop(
            "product_id"
        )
    )
