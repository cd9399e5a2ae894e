"""Like-for-like sales growth, adjusted for store openings, closures and weekday shifts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    struct,
    unix_date,
    when,
)

from tillbook.functions.money import REVENUE_PARTS, amount, rounded_revenue
from tillbook.functions.periods import month_label
from tillbook.operators.sales import (
    prepare_arbitrary_price_lines,
    order_sales,
    sum_measures,
)
from tillbook.plans.feeds.merge import merged_history
from tillbook.session import run_concurrently, small_tasks
from tillbook.sources.parquet import publish
from tillbook.sources.scratch import resolve_output_folder
from tillbook.sources.tables import ITEMS, ORDERS

# Fifty-two weeks, so that a day is compared with the same weekday.
YEAR_DAYS = 364


def compute_like_for_like_growth(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each store's monthly revenue and year-over-year growth on comparable days.

    A day is comparable if the store also traded 52 weeks earlier. Growth is null unless the
    prior-year revenue for those days is positive.
    """
    sales = order_sales(
        orders.dropna(subset=["store_id", "order_date"]),
        prepare_arbitrary_price_lines(items),
    )
    daily_sales = sales.groupBy("store_id", "order_date").agg(
        *sum_measures(*REVENUE_PARTS)
    )
    store_window = Window.partitionBy("store_id").orderBy(unix_date("order_date"))
    prior_year_window = store_window.rangeBetween(-YEAR_DAYS, -YEAR_DAYS)
    current = struct(*REVENUE_PARTS)
    prior = col("prior")

    def revenue_cents(day: Column) -> Column:
        return coalesce(rounded_revenue(*(day[part] for part in REVENUE_PARTS)), lit(0))

    comparable_cents = revenue_cents(when(prior.isNotNull(), current))
    prior_cents = revenue_cents(prior)
    return (
        daily_sales.withColumn("prior", first(current).over(prior_year_window))
        .groupBy("store_id", month_label("order_date").alias("sale_month"))
        .agg(
            amount(revenue_cents(current)).alias("revenue"),
            count(prior).cast("int").alias("comparable_days"),
            amount(comparable_cents).alias("comparable_revenue"),
            amount(prior_cents).alias("prior_revenue"),
            when(prior_cents > 0, (comparable_cents - prior_cents) / prior_cents).alias(
                "growth"
            ),
        )
    )


def like_for_like_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the deliveries into the stored history and publish like-for-like growth per store."""
    output_dir = resolve_output_folder(spark, output_dir)
    merge = partial(merged_history, spark, data_dir, output_dir)
    with small_tasks(spark):
        orders, items = run_concurrently(
            spark, (partial(merge, spec) for spec in (ORDERS, ITEMS))
        )
    with small_tasks(spark, orders.count()):
        return publish(
            compute_like_for_like_growth(orders, items),
            f"{output_dir}/like_for_like_sales",
        )
