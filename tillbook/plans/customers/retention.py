"""Customer retention metrics.

Visits are reduced to one row per customer and day or month before any window function, so
partition size is bounded by the date range, even for a high-volume house account.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    lag,
    lead,
    least,
    posexplode,
    when,
)

from tillbook.functions.money import amount, safe_divide, sum_or_zero
from tillbook.functions.periods import month_label, month_index, month_start
from tillbook.operators.sales import (
    build_category_sales,
    count_distinct_orders,
    sale_month,
    sum_measures,
)
from tillbook.sources.tables import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    read_table,
    read_tables,
)


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the share of each signup cohort that orders in its signup month and each later one."""
    cohort_members = customers.dropna(subset="signup_date").select(
        "customer_id", month_start("signup_date").alias("cohort")
    )
    cohort_sizes = cohort_members.groupBy("cohort").agg(count("*").alias("cohort_size"))
    activity = (
        orders.join(cohort_members, "customer_id")
        .withColumn("month_offset", month_index("order_date") - month_index("cohort"))
        .filter(col("month_offset") >= 0)
        .groupBy("cohort", "month_offset")
        .agg(
            count_distinct("customer_id").alias("active_customers"),
            count_distinct_orders(),
        )
    )
    return activity.join(cohort_sizes, "cohort").select(
        month_label("cohort").alias("cohort_month"),
        "month_offset",
        "cohort_size",
        "active_customers",
        "order_count",
        safe_divide("active_customers", "cohort_size").alias("retention"),
    )


def compute_buyer_lifecycle(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Count each category's monthly buyers: new, retained from last month, or returning after a gap."""
    valid_orders = orders.dropna(subset=["customer_id", "order_date"])
    visits = (
        build_category_sales(
            valid_orders, items, products, ["customer_id", sale_month()]
        )
        .groupBy("customer_id", "category", "month")
        .agg(*sum_measures("cents"))
    )
    visit_window = Window.partitionBy("customer_id", "category").orderBy("month")
    month_gap_expr = month_index("month") - month_index(lag("month").over(visit_window))
    month_gap = col("months_away")
    summary = (
        visits.withColumn("months_away", month_gap_expr)
        .groupBy("month", "category")
        .agg(
            count_if(month_gap.isNull()).alias("new_customers"),
            count_if(month_gap == 1).alias("retained_customers"),
            count_if(month_gap > 1).alias("returning_customers"),
            amount(sum_or_zero(when(month_gap.isNull(), col("cents")))).alias(
                "new_revenue"
            ),
        )
    )
    return summary.select(
        month_label("month").alias("sale_month"), *summary.columns[1:]
    )


def count_active_customers(orders: DataFrame, window_days: int = 30) -> DataFrame:
    """Count exact distinct customers per store for each trading day and its trailing window.

    To avoid exploding each visit into every window, take a running sum of deltas: +1 on the
    visit date and -1 when the visit expires or is superseded by the customer's next visit.
    """
    visits = (
        orders.dropna(subset=["store_id", "order_date"])
        .select("store_id", "customer_id", "order_date")
        .distinct()
    )
    visit_window = Window.partitionBy("store_id", "customer_id").orderBy("order_date")
    expiry_date = least(
        date_add("order_date", window_days), lead("order_date").over(visit_window)
    )
    events = visits.withColumn("lapse", expiry_date).select(
        "store_id",
        col("customer_id").isNotNull().alias("named"),
        posexplode(array("order_date", "lapse")).alias("ends", "sale_date"),
    )
    is_start = col("ends") == 0
    daily_counts = events.groupBy("store_id", "sale_date").agg(
        bool_or(is_start).alias("traded"),
        count_if(col("named") & is_start).alias("day_customers"),
        count_if(col("named") & ~is_start).alias("lapsed"),
    )
    cumulative_window = Window.partitionBy("store_id").orderBy("sale_date")
    active_count = F.sum(col("day_customers") - col("lapsed")).over(cumulative_window)
    return (
        daily_counts.withColumn("active_customers", active_count)
        .filter("traded")
        .drop("traded", "lapsed")
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what share of each month's signups places an order in each following month."""
    return compute_cohort_retention(*read_tables(spark, data_dir, ORDERS, CUSTOMERS))


def category_new_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's monthly unique customers into new, retained and returning buyers."""
    return compute_buyer_lifecycle(
        *read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS)
    )


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's distinct customers over a rolling 30-day window."""
    return count_active_customers(read_table(spark, data_dir, ORDERS))
