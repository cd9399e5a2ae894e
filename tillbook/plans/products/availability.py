"""Infer likely stockouts from sales gaps, since the source tables have no inventory levels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
    when,
)

from tillbook.functions.money import INTEGER_DECIMAL_TYPE, amount, safe_divide
from tillbook.functions.periods import REPORT_DATE
from tillbook.operators.sales import build_line_sales, sale_date, sum_measures
from tillbook.plans.products.demand import DORMANT_AFTER_DAYS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import ITEMS, ORDERS, read_tables

# With Poisson arrivals, the chance of seeing no lines when this many are expected is 1 in 160,000.
MIN_MISSED_LINES = 12
# Minimum number of days with sales for a reliable estimate of a product's baseline sales rate.
STEADY_SALE_DAYS = 14


def detect_sales_gaps(
    orders: DataFrame,
    items: DataFrame,
    min_missed_lines: int = MIN_MISSED_LINES,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Find statistically significant gaps following a product's sale days.

    Expected sales use the product's share of chain-wide order lines over the rest of its selling
    period, so chain-wide slow days do not cause false positives. A gap still open at the report
    date is marked ``ongoing`` and ends on the chain's last trading day.
    ``kind`` is thin_history if the product has too few sale days for a reliable estimate,
    long_absence if the gap reaches the dormancy threshold (a possible delisting), else stockout.
    """
    sold_items = items.dropna(subset="product_id").filter(col("quantity") > 0)
    sales = build_line_sales(
        orders.filter(col("order_date") <= lit(report_date)), sold_items, [sale_date()]
    )
    daily_sales = sales.groupBy("product_id", "sale_date").agg(
        *sum_measures("line_count", "cents")
    )
    daily_sales = materialize(daily_sales, "product-days")

    product_window = Window.partitionBy("product_id")
    date_window = product_window.orderBy("sale_date")
    next_sale_date = lead("sale_date").over(date_window)
    gap_traffic = lead("traffic_before").over(date_window) - col("traffic_through")
    lifetime_traffic = F.max("traffic_through").over(product_window) - F.min(
        "traffic_before"
    ).over(product_window)
    gaps = daily_sales.join(_compute_chain_traffic(daily_sales), "sale_date").select(
        "product_id",
        date_add("sale_date", 1).alias("first_date"),
        coalesce(date_sub(next_sale_date, 1), "last_trade").alias("last_date"),
        next_sale_date.isNull().alias("ongoing"),
        coalesce(gap_traffic, "traffic_after").alias("during"),
        (lifetime_traffic - coalesce(gap_traffic, lit(0))).alias("otherwise"),
        count("*").over(product_window).alias("sale_days"),
        F.sum("line_count").over(product_window).alias("lines"),
        F.sum("cents").over(product_window).alias("cents"),
    )
    day_count = datediff("last_date", "first_date") + 1
    expected_lines_numerator = col("lines").cast(INTEGER_DECIMAL_TYPE) * col("during")
    gap_kind = (
        when(col("sale_days") < STEADY_SALE_DAYS, "thin_history")
        .when(day_count >= DORMANT_AFTER_DAYS, "long_absence")
        .otherwise("stockout")
    )
    traffic_ratio = safe_divide("during", "otherwise")
    return gaps.filter(
        expected_lines_numerator >= min_missed_lines * col("otherwise")
    ).select(
        "product_id",
        "first_date",
        "last_date",
        day_count.alias("day_count"),
        (col("lines") * traffic_ratio).alias("missed_lines"),
        (amount("cents") * traffic_ratio).alias("missed_revenue"),
        "ongoing",
        gap_kind.alias("kind"),
    )


def stockout_suspects(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find suspected stockouts of regularly selling products and estimate the lost revenue."""
    return detect_sales_gaps(
        *read_tables(spark, data_dir, ORDERS, ITEMS), report_date=report_date
    )


def _compute_chain_traffic(daily_sales: DataFrame) -> DataFrame:
    """Count chain-wide lines before, through and after each date, windowing over daily totals."""
    date_window = Window.orderBy("sale_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_lines = F.sum("line_count").over(date_window)
    daily_totals = daily_sales.groupBy("sale_date").agg(*sum_measures("line_count"))
    return daily_totals.select(
        "sale_date",
        (cumulative_lines - col("line_count")).alias("traffic_before"),
        cumulative_lines.alias("traffic_through"),
        (F.sum("line_count").over(unbounded_window) - cumulative_lines).alias(
            "traffic_after"
        ),
        F.max("sale_date").over(unbounded_window).alias("last_trade"),
    )
