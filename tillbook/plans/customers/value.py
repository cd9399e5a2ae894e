"""Customer RFM scoring and per-customer purchase outlier detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from tillbook.functions.money import amount, sum_or_zero
from tillbook.functions.periods import REPORT_DATE
from tillbook.operators.ranking import with_quantile_scores
from tillbook.operators.sales import (
    count_distinct_orders,
    order_sales,
    aggregate_order_totals,
)
from tillbook.operators.trailing import (
    HISTORY_LENGTH,
    history_moments,
    is_spike,
    with_chunked_trailing_moments,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import ITEMS, ORDERS, read_tables


def score_customers(
    orders: DataFrame,
    items: DataFrame,
    report_date: date = REPORT_DATE,
    num_quantiles: int = 5,
) -> DataFrame:
    """Score each buyer's recency, frequency and spend by the share of buyers ranked below them."""
    valid_orders = orders.dropna(subset="customer_id").filter(
        col("order_date") <= lit(report_date)
    )
    buyers = (
        order_sales(valid_orders, items)
        .groupBy("customer_id")
        .agg(
            datediff(lit(report_date), F.max("order_date")).alias("recency_days"),
            count_distinct_orders(),
            sum_or_zero("cents").alias("cents"),
        )
    )
    rfm_metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "spend_score": col("cents"),
    }
    return with_quantile_scores(
        materialize(buyers, "buyers"), rfm_metrics, num_quantiles
    ).select(
        "customer_id",
        "recency_days",
        "order_count",
        amount("cents").alias("revenue"),
        *rfm_metrics
    )


def detect_unusual_purchases(
    orders: DataFrame, items: DataFrame, history_length: int = HISTORY_LENGTH
) -> DataFrame:
    """Find purchases far above the customer's trailing mean. Scales to accounts of any size."""
    purchases = aggregate_order_totals(
        orders.dropna(subset=["customer_id", "order_date"]),
        items.dropna(subset=["quantity", "unit_price"]),
        ["customer_id", "order_date"],
    ).select("customer_id", "order_date", "order_id", "cents")
    purchases_with_history = with_chunked_trailing_moments(
        purchases, ["customer_id"], ["order_date", "order_id"], "cents", history_length
    )
    return purchases_with_history.filter(is_spike("cents")).select(
        "customer_id",
        "order_date",
        "order_id",
        amount("cents").alias("amount"),
        history_moments().count.cast("int").alias("history_count"),
        amount(history_moments().mean()).alias("trailing_mean"),
        amount(history_moments().stddev()).alias("trailing_stddev"),
    )


def customer_rfm(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Score every buyer from 1 to 5 for recency, frequency and spend."""
    return score_customers(*read_tables(spark, data_dir, ORDERS, ITEMS), report_date)


def customer_order_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the store outlier rule to each customer's orders to find unusually large ones."""
    return detect_unusual_purchases(*read_tables(spark, data_dir, ORDERS, ITEMS))
