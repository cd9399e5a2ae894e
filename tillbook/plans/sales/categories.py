"""Category sales by payment method, month and discount band.

Categories are matched exactly, null is its own category, and lines with unknown products are excluded.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, year

from tillbook.functions.money import (
    amount,
    to_hundredths,
    line_cents,
    safe_divide,
    sum_or_zero,
)
from tillbook.functions.periods import month_label, month_index
from tillbook.operators.sales import (
    build_category_sales,
    count_distinct_customers,
    count_distinct_orders,
    sale_month,
    sum_measures,
)
from tillbook.sources.tables import ITEMS, ORDERS, PRODUCTS, read_tables

# Inclusive upper bound of each discount band. Anything outside all bands is invalid.
DISCOUNT_BANDS = {"none": 0.0, "low": 0.10, "medium": 0.20, "high": 0.35}


def sales_by_payment(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute orders, customers, units, revenue and revenue share by payment method per category."""
    sales = build_category_sales(
        orders, items, products, ["payment_method", "customer_id"]
    )
    payment_totals = sales.groupBy("category", "payment_method").agg(
        count_distinct_orders(),
        count_distinct_customers(),
        *sum_measures("units", "cents")
    )
    category_cents = F.sum("cents").over(Window.partitionBy("category"))
    return payment_totals.withColumns(
        {
            "revenue": amount("cents"),
            "category_share": safe_divide("cents", category_cents),
        }
    ).drop("cents")


def compute_monthly_growth(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each category's monthly revenue, month-over-month growth, share and YTD total."""
    dated_orders = orders.filter(col("order_date").isNotNull())
    monthly_totals = (
        build_category_sales(dated_orders, items, products, [sale_month()])
        .groupBy("category", "month")
        .agg(sum_or_zero("cents").alias("cents"))
    )
    month_window = Window.partitionBy("category").orderBy(month_index("month"))
    ytd_window = Window.partitionBy("category", year("month")).orderBy("month")
    previous_cents = F.sum("cents").over(month_window.rangeBetween(-1, -1))
    return monthly_totals.select(
        "category",
        month_label("month").alias("sale_month"),
        amount("cents").alias("revenue"),
        amount(previous_cents).alias("previous_revenue"),
        when(
            previous_cents > 0,
            safe_divide(col("cents") - previous_cents, previous_cents),
        ).alias("growth"),
        safe_divide("cents", F.sum("cents").over(Window.partitionBy("month"))).alias(
            "month_share"
        ),
        amount(F.sum("cents").over(ytd_window)).alias("year_to_date"),
    )


def sales_by_discount(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales and the amount discounted from list price by category and discount band."""
    band = when(col("discount") < 0, "invalid")
    for name, upper_bound in DISCOUNT_BANDS.items():
        band = band.when(col("discount") <= upper_bound, name)
    cents = line_cents()
    list_cents = col("quantity") * to_hundredths("list_price")
    return (
        items.join(products, "product_id")
        .groupBy("category", band.otherwise("invalid").alias("band"))
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            amount(F.sum(cents)).alias("revenue"),
            amount(F.sum(list_cents)).alias("list_value"),
            amount(F.sum(list_cents - cents)).alias("given_away"),
        )
    )


def category_payment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break sales down by product category and payment method."""
    return sales_by_payment(*read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS))


def category_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's monthly revenue, growth, revenue share and year-to-date total."""
    return compute_monthly_growth(
        *read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS)
    )


def discount_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and total discount amount by category and discount band."""
    return sales_by_discount(*read_tables(spark, data_dir, ITEMS, PRODUCTS))
