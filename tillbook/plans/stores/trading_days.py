"""Daily store sales, zero-filled for trading days without sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from tillbook.plans.reports.core import STORE_DAY_KEYS, compute_daily_store_totals
from tillbook.sources.scratch import materialize


def materialize_store_days(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Materialize daily ``cents`` per store for reuse, excluding null stores and dates."""
    valid_orders = orders.dropna(subset=["store_id", "order_date"])
    return materialize(compute_daily_store_totals(valid_orders, items), "store-days")


def fill_trading_days(daily_sales: DataFrame) -> DataFrame:
    """Return each store's ``cents`` for every day the chain traded since the store's first sale.

    Days without sales are filled with 0, which exposes closures and outages.
    ``quiet_days`` is the number of calendar days since the store's last sale.
    """
    date_window = Window.orderBy("sale_date")
    calendar = daily_sales.select("sale_date").distinct()
    calendar = calendar.withColumns(
        {
            "day_no": row_number().over(date_window),
            "day_count": count("*").over(Window.orderBy()),
        }
    )
    next_sale_day_no = lead("day_no").over(date_window.partitionBy("store_id"))
    filled = (
        daily_sales.join(calendar, "sale_date")
        .withColumn("until", coalesce(next_sale_day_no - 1, "day_count"))
        .withColumn("day_no", explode(sequence("day_no", "until")))
        .withColumnRenamed("sale_date", "last_sale")
    )
    days_since_sale = datediff("sale_date", "last_sale")
    cents = coalesce(when(days_since_sale == 0, col("cents")), lit(0))
    return filled.join(calendar, "day_no").select(
        *STORE_DAY_KEYS, cents.alias("cents"), days_since_sale.alias("quiet_days")
    )
