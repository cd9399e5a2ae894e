"""Denormalized sales fact table, partitioned by month, that supports any report without joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.functions.money import amount, line_cents
from tillbook.functions.periods import month_label
from tillbook.operators.sales import sales_lines
from tillbook.sources.parquet import publish
from tillbook.sources.scratch import resolve_output_folder
from tillbook.sources.tables import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    read_tables,
)


def build_sales_fact_table(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Enrich each sales line with its category and cities, keeping unmatched lines with nulls.

    Cities are joined at the order level, before the join to lines increases the row count.
    """
    enriched_orders = (
        orders.join(
            customers.select("customer_id", col("city").alias("customer_city")),
            "customer_id",
            "left",
        )
        .join(
            stores.select("store_id", col("city").alias("store_city")),
            "store_id",
            "left",
        )
        .withColumn("sale_month", month_label("order_date"))
    )
    catalog = products.select("product_id", "category", lit(True).alias("listed"))
    return sales_lines(
        enriched_orders, items.join(catalog, "product_id", "left")
    ).select(
        "order_item_id",
        *ORDERS.columns,
        "sale_month",
        "store_city",
        "customer_city",
        "product_id",
        col("listed").isNotNull().alias("product_known"),
        "category",
        "quantity",
        "unit_price",
        amount(line_cents()).alias("line_revenue"),
    )


def sales_fact_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all order lines with their order, product, store and customer in one table."""
    facts = build_sales_fact_table(
        *read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS, STORES, CUSTOMERS)
    )
    return publish(
        facts,
        f"{resolve_output_folder(spark, output_dir)}/sales_fact_table",
        "sale_month",
    )
