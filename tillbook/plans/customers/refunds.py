"""Reconciliation of customer returns against purchase history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from tillbook.functions.money import amount, sum_or_zero
from tillbook.operators.joins import null_safe_semi_join
from tillbook.operators.sales import build_line_sales, filter_orders_with_lines
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import ITEMS, ORDERS, read_tables

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]


def match_refunds(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Match each known customer's daily returns of a product to their last purchase of it.

    A return is a line with a negative quantity. Its ``status`` is never_bought if there is no
    purchase on or before that day, more_than_bought if it exceeds the customer's remaining units,
    and otherwise covered. Remaining units are floored at zero, so an uncovered return does not
    affect later ones. Only histories that contain a return are sorted, at one row per day.
    """
    valid_orders = orders.dropna(subset=["customer_id", "order_date"])
    is_return = (col("quantity") < 0).alias("is_return")
    returns = (
        items.filter(is_return).select("order_id", "product_id").dropna().distinct()
    )
    returns = materialize(returns, "returns")
    return_orders = (
        filter_orders_with_lines(valid_orders, returns)
        .select("order_id", "customer_id")
        .distinct()
    )
    return_keys = materialize(
        returns.join(return_orders, "order_id")
        .select(_CUSTOMER_PRODUCT_KEYS)
        .distinct(),
        "held",
    )
    sales = build_line_sales(
        null_safe_semi_join(valid_orders, return_keys, ["customer_id"]),
        null_safe_semi_join(items, return_keys, ["product_id"]),
        ["customer_id", "order_date"],
        ["product_id", is_return],
    )
    return_flag = col("is_return")
    daily_totals = (
        sales.join(return_keys, _CUSTOMER_PRODUCT_KEYS, "left_semi")
        .groupBy(*_CUSTOMER_PRODUCT_KEYS, col("order_date").alias("return_date"))
        .agg(
            sum_or_zero(when(~return_flag, col("units"))).alias("bought_units"),
            sum_or_zero(when(return_flag, -col("units"))).alias("returned_units"),
            amount(F.sum(when(return_flag, -col("cents")))).alias("refund"),
        )
    )
    cumulative_window = Window.partitionBy(_CUSTOMER_PRODUCT_KEYS).orderBy(
        "return_date"
    )
    last_purchase_date = F.max(when(col("bought_units") > 0, col("return_date"))).over(
        cumulative_window
    )
    balance = F.sum(col("bought_units") - col("returned_units")).over(cumulative_window)
    # A return exceeds the remaining units exactly when the balance hits a new minimum below zero.
    prior_min_balance = F.min("balance").over(
        cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    status = (
        when(last_purchase_date.isNull(), "never_bought")
        .when(col("balance") < least(prior_min_balance, lit(0)), "more_than_bought")
        .otherwise("covered")
    )
    return (
        daily_totals.withColumn("balance", balance)
        .withColumns({"last_purchase_date": last_purchase_date, "status": status})
        .filter(col("returned_units") > 0)
        .drop("bought_units", "balance")
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's last purchase to find refunds not covered by purchases."""
    return match_refunds(*read_tables(spark, data_dir, ORDERS, ITEMS))
