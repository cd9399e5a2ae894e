"""Product revenue rankings: daily, by store and month, and overall."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    unix_date,
    when,
)

from tillbook.functions.money import INTEGER_DECIMAL_TYPE, amount, safe_divide
from tillbook.functions.periods import month_label
from tillbook.operators.joins import null_safe_join
from tillbook.operators.ordering import assign_range_blocks, with_running_totals
from tillbook.operators.ranking import (
    rank_distinct_values,
    compute_value_distribution,
    filter_top_ranked,
)
from tillbook.operators.sales import (
    build_line_sales,
    sale_date,
    sale_month,
    sum_measures,
)
from tillbook.plans.reports.core import TOP_PRODUCT_COUNT, product_days
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import ITEMS, ORDERS, PRODUCTS, read_tables

# A product gets the first class whose limit exceeds the revenue percentage of those ranked above it.
ABC_LIMITS = {"A": 80, "B": 95, "C": 100}


def rank_all_daily(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each product's daily units, revenue, rank by each measure and revenue share.

    One date can include every product, so ranks are joined by value to avoid sorting its rows.
    """
    daily_sales = materialize(
        product_days(build_line_sales(orders, items, [sale_date()])), "product-days"
    )
    unpivoted = daily_sales.unpivot("sale_date", ["cents", "units"], "measure", "value")
    value_counts = materialize(
        compute_value_distribution(unpivoted, ["sale_date", "measure"], "value"),
        "tallies",
    )
    cents_counts, units_counts = (
        value_counts.filter(col("measure") == name) for name in ("cents", "units")
    )
    value = col("value")
    rank = (col("higher") + 1).cast("int")
    revenue_ranks = cents_counts.select(
        "sale_date", value.alias("cents"), rank.alias("sales_rank")
    )
    units_ranks = null_safe_join(
        units_counts.select(
            "sale_date", value.alias("units"), rank.alias("units_rank")
        ),
        cents_counts.groupBy("sale_date").agg(
            F.sum(value * col("equal")).alias("day_cents")
        ),
        ["sale_date"],
    )
    ranked = null_safe_join(daily_sales, revenue_ranks, ["sale_date", "cents"])
    ranked = null_safe_join(ranked, units_ranks, ["sale_date", "units"])
    return ranked.select(
        "sale_date",
        "product_id",
        "units",
        amount("cents").alias("revenue"),
        "sales_rank",
        "units_rank",
        safe_divide("cents", "day_cents").alias("day_share"),
    )


def rank_store_products(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    top_n: int = TOP_PRODUCT_COUNT,
) -> DataFrame:
    """Return the top products per store and month, with their chain-wide rank for that month."""
    sales = build_line_sales(orders, items, ["store_id", sale_month()])
    store_sales = materialize(
        sales.groupBy("store_id", "month", "product_id").agg(
            *sum_measures("units", "cents")
        ),
        "store-products",
    )
    chain_sales = store_sales.groupBy("month", "product_id").agg(
        F.sum("cents").alias("chain_cents")
    )
    chain_ranks = rank_distinct_values(
        chain_sales, ["month"], "chain_cents", "chain_rank"
    )
    top_products = filter_top_ranked(store_sales, ["store_id", "month"], "cents", top_n)
    top_products = null_safe_join(top_products, chain_sales, ["month", "product_id"])
    top_products = null_safe_join(top_products, chain_ranks, ["month", "chain_cents"])
    return top_products.join(products, "product_id", "left").select(
        "store_id",
        month_label("month").alias("sale_month"),
        "product_id",
        "product_name",
        "units",
        amount("cents").alias("revenue"),
        "sales_rank",
        "chain_rank",
    )


def find_top_rank_streaks(
    orders: DataFrame, items: DataFrame, top_n: int = TOP_PRODUCT_COUNT
) -> DataFrame:
    """Find each product's streaks of consecutive calendar days in the daily ``top_n``."""
    daily_sales = product_days(build_line_sales(orders, items, [sale_date()]))
    top_products = filter_top_ranked(daily_sales, ["sale_date"], "cents", top_n).dropna(
        subset=["sale_date", "product_id"]
    )
    # Gaps and islands: the date minus the row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("product_id").orderBy("sale_date")
    )
    return (
        top_products.withColumn("run", unix_date("sale_date") - row_number)
        .groupBy("product_id", "run")
        .agg(
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            count("*").cast("int").alias("day_count"),
            F.min("sales_rank").alias("best_rank"),
            count_if(col("sales_rank") == 1).cast("int").alias("days_first"),
            amount(F.sum("cents")).alias("revenue"),
        )
        .drop("run")
    )


def assign_abc_classes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Rank products with positive revenue, highest first, and add cumulative share and ABC class."""
    product_revenue = (
        build_line_sales(orders, items.filter(col("product_id").isNotNull()), [])
        .groupBy("product_id")
        .agg(*sum_measures("cents"))
        .filter(col("cents") > 0)
    )
    sort_order = [desc("cents"), asc("product_id")]
    measures = {"places": lit(1), "cents": col("cents")}
    ranked = with_running_totals(
        assign_range_blocks(product_revenue, sort_order), [], sort_order, measures
    )
    preceding_cents = (col("running_cents") - col("cents")).cast(INTEGER_DECIMAL_TYPE)
    total_cents = col("total_cents").cast(INTEGER_DECIMAL_TYPE)
    class_exprs = (
        when(preceding_cents * 100 < total_cents * limit, name)
        for name, limit in ABC_LIMITS.items()
    )
    return ranked.select(
        "product_id",
        amount("cents").alias("revenue"),
        col("running_places").alias("place"),
        safe_divide("running_cents", "total_cents").alias("cumulative_share"),
        coalesce(*class_exprs).alias("abc_class"),
    )


def daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily units, revenue, ranks and revenue share for each product."""
    return rank_all_daily(*read_tables(spark, data_dir, ORDERS, ITEMS))


def top_products_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each store's top ten products per month with their chain-wide rank."""
    return rank_store_products(*read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS))


def top_product_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how many consecutive days products stay in the daily top ten."""
    return find_top_rank_streaks(*read_tables(spark, data_dir, ORDERS, ITEMS))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes covering the top 80%, next 15% and last 5% of revenue."""
    return assign_abc_classes(*read_tables(spark, data_dir, ORDERS, ITEMS))
