"""Detect demand spikes and dormant products."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, lit

from tillbook.functions.money import amount
from tillbook.functions.periods import REPORT_DATE
from tillbook.operators.sales import (
    select_line_measures,
    build_line_sales,
    aggregate_order_headers,
    preaggregate_skewed_lines,
    sale_date,
    sum_measures,
    weight_by_copies,
)
from tillbook.operators.trailing import (
    HISTORY_LENGTH,
    history_moments,
    is_spike,
    with_trailing_moments,
)
from tillbook.sources.tables import ITEMS, ORDERS, PRODUCTS, read_tables

DORMANT_AFTER_DAYS = 90


def detect_demand_spikes(
    orders: DataFrame, items: DataFrame, history_days: int = HISTORY_LENGTH
) -> DataFrame:
    """Find days when a product's units sold far exceed its trailing mean over prior sale days."""
    sales = build_line_sales(
        orders.dropna(subset="order_date"),
        items.dropna(subset=["product_id", "quantity"]),
        [sale_date()],
    )
    daily_units = sales.groupBy("product_id", "sale_date").agg(*sum_measures("units"))
    trailing_stats = with_trailing_moments(
        daily_units, ["product_id"], ["sale_date"], "units", history_days
    )
    return trailing_stats.filter(is_spike("units")).select(
        *daily_units.columns,
        history_moments().count.cast("int").alias("history_days"),
        history_moments().mean().alias("trailing_mean"),
        history_moments().stddev().alias("trailing_stddev"),
    )


def find_idle_products(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    report_date: date = REPORT_DATE,
    min_idle_days: int = DORMANT_AFTER_DAYS,
) -> DataFrame:
    """Find catalog products never sold or unsold for at least ``min_idle_days``, ignoring returns."""
    orders_to_date = orders.filter(col("order_date") <= lit(report_date))
    headers = aggregate_order_headers(
        orders_to_date, ["store_id"], F.max("order_date").alias("sale_date")
    )
    lines = select_line_measures(items.filter(col("quantity") > 0), ["product_id"])
    sales = weight_by_copies(
        preaggregate_skewed_lines(lines, orders_to_date).join(headers, "order_id")
    )
    sales_history = sales.groupBy("product_id").agg(
        F.max("sale_date").alias("last_sale_date"),
        count_distinct("store_id").alias("store_count"),
        *sum_measures("cents"),
    )
    catalog = products.join(sales_history, "product_id", "left").fillna(
        0, ["cents", "store_count"]
    )
    idle_days = datediff(lit(report_date), "last_sale_date")
    return catalog.filter(idle_days.isNull() | (idle_days >= min_idle_days)).select(
        "product_id",
        "category",
        "last_sale_date",
        idle_days.alias("idle_days"),
        amount("cents").alias("past_revenue"),
        "store_count",
    )


def product_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect demand spikes by applying the store outlier rule to each product's daily units."""
    return detect_demand_spikes(*read_tables(spark, data_dir, ORDERS, ITEMS))


def dormant_products(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """List catalog products that never sold or have not sold for ninety days."""
    return find_idle_products(
        *read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS), report_date
    )
