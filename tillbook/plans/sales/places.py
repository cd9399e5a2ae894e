"""Sales by store and city. Null or unknown stores and customers are kept with a null city."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillbook.functions.money import amount, safe_divide, sum_or_zero
from tillbook.functions.periods import month_label
from tillbook.functions.text import normalize_text
from tillbook.operators.grains import aggregate_by_grains
from tillbook.operators.joins import null_safe_join, union_by_name
from tillbook.operators.sales import (
    count_distinct_customers,
    count_distinct_orders,
    order_sales,
    sale_month,
    sum_measures,
)
from tillbook.plans.reports.core import average_ticket
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import CUSTOMERS, ITEMS, ORDERS, STORES, read_tables

ROLLUP_GRAINS = {
    "store_month": ["city", "store_id", "month"],
    "store": ["city", "store_id"],
    "city_month": ["city", "month"],
    "city": ["city"],
    "month": ["month"],
    "total": [],
}


def roll_up_sales(orders: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute exact orders, customers, revenue and average ticket at each of ``ROLLUP_GRAINS``.

    Revenue and counts of non-duplicated orders are additive, so they roll up from store-month
    totals. Only duplicate orders and each store-month's distinct customers are recounted per grain.
    """
    store_month_keys = ["store_id", "month"]
    sales = order_sales(orders, items)
    sales = sales.select("order_id", "customer_id", "store_id", sale_month(), "cents")
    sales = materialize(sales, "order-sales")
    duplicate_ids = sales.groupBy("order_id").count().filter(col("count") > 1)
    duplicate_sales = null_safe_join(sales, duplicate_ids, ["order_id"], "left_semi")

    def aggregate_all_grains(df: DataFrame, *measures: Column) -> DataFrame:
        with_city = df.join(stores.select("store_id", "city"), "store_id", "left")
        return aggregate_by_grains(with_city, ROLLUP_GRAINS, measures)

    monthly_totals = sales.groupBy(store_month_keys).agg(
        count("*").alias("order_count"), *sum_measures("cents")
    )
    duplicate_count = count("*") - count_distinct("order_id")
    partial_aggregates = [
        aggregate_all_grains(monthly_totals, *sum_measures("order_count", "cents")),
        aggregate_all_grains(duplicate_sales, (-duplicate_count).alias("order_count")),
        aggregate_all_grains(
            sales.select(*store_month_keys, "customer_id").distinct(),
            count_distinct_customers(),
        ),
    ]
    grouped = union_by_name(partial_aggregates).groupBy(
        "grain", "city", *store_month_keys
    )
    return grouped.agg(
        *sum_measures("order_count", "unique_customers", "cents")
    ).select(
        "grain",
        "city",
        "store_id",
        month_label("month").alias("sale_month"),
        "order_count",
        "unique_customers",
        amount("cents").alias("revenue"),
        average_ticket(),
    )


def aggregate_sales_by_city_pair(
    orders: DataFrame, items: DataFrame, customers: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate sales by customer city and store city, ignoring case and surrounding whitespace."""
    city_pair_totals = (
        order_sales(orders, items)
        .join(
            customers.select("customer_id", _normalize_city("home_city")),
            "customer_id",
            "left",
        )
        .join(
            stores.select("store_id", _normalize_city("store_city")), "store_id", "left"
        )
        .groupBy("home_city", "store_city")
        .agg(
            count_distinct_customers(),
            count_distinct_orders(),
            sum_or_zero("cents").alias("cents"),
        )
    )
    home_city_cents = F.sum("cents").over(Window.partitionBy("home_city"))
    return city_pair_totals.withColumns(
        {
            "revenue": amount("cents"),
            "home_share": safe_divide("cents", home_city_cents),
        }
    ).drop("cents")


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, orders and unique customers by city, store and month, with all subtotals."""
    return roll_up_sales(*read_tables(spark, data_dir, ORDERS, ITEMS, STORES))


def city_sales_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales for each pair of customer home city and store city."""
    return aggregate_sales_by_city_pair(
        *read_tables(spark, data_dir, ORDERS, ITEMS, CUSTOMERS, STORES)
    )


def _normalize_city(alias: str) -> Column:
    return normalize_text("city").alias(alias)
