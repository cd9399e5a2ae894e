"""Month-over-month revenue bridge (price-volume analysis) by category."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, lead, lit, when

from tillbook.functions.money import (
    INTEGER_DECIMAL_TYPE,
    amount,
    divide_half_up,
    sum_or_zero,
)
from tillbook.functions.periods import month_label, month_index
from tillbook.operators.joins import union_by_name
from tillbook.operators.sales import (
    build_line_sales,
    sale_month,
    sum_measures,
    with_category,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import ITEMS, ORDERS, PRODUCTS, read_tables


def build_revenue_bridge(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Decompose each category's month-over-month revenue change.

    A product sold in both months has a ``volume_effect`` (its change in units at the previous
    average price) and a ``price_effect`` (the remainder). A product sold in only one of them counts
    as gained or lost revenue. Previous revenue plus both effects and gained revenue, minus lost
    revenue, equals the month's revenue exactly. A month with no category sales still gets a row if
    it follows one with sales, provided that any category sold that month or this one sells again.
    """
    dated_orders = orders.dropna(subset="order_date")
    sales = build_line_sales(
        dated_orders, items.dropna(subset=["quantity", "unit_price"]), [sale_month()]
    )
    monthly_totals = sales.groupBy("product_id", "month").agg(
        *sum_measures("units", "cents")
    )
    totals_with_previous = monthly_totals.withColumns(
        {
            f"old_{name}": _previous_month_value(name, "product_id")
            for name in ("units", "cents")
        }
    )
    units, old_units, cents, old_cents = map(
        col, ("units", "old_units", "cents", "old_cents")
    )
    # If returns offset or exceed sales, the average price is undefined and all change is volume.
    cents_at_old_price = when(
        (units > 0) & (old_units > 0),
        divide_half_up(old_cents.cast(INTEGER_DECIMAL_TYPE) * units, old_units),
    ).otherwise(cents)
    category_totals = (
        with_category(totals_with_previous, products)
        .groupBy("category", "month")
        .agg(
            *sum_measures("cents"),
            sum_or_zero("old_cents").alias("carried"),
            sum_or_zero(cents_at_old_price - old_cents).alias("volume"),
            sum_or_zero(cents - cents_at_old_price).alias("price"),
            sum_or_zero(when(old_cents.isNull(), cents)).alias("gained"),
        )
    )
    previous_cents = coalesce(_previous_month_value("cents", "category"), lit(0))
    return _with_empty_months(materialize(category_totals, "category-months")).select(
        "category",
        month_label("month").alias("sale_month"),
        amount(previous_cents).alias("previous_revenue"),
        amount("volume").alias("volume_effect"),
        amount("price").alias("price_effect"),
        amount("gained").alias("gained_revenue"),
        amount(previous_cents - col("carried")).alias("lost_revenue"),
        amount("cents").alias("revenue"),
    )


def category_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's monthly revenue change into volume, price, and products gained and lost."""
    return build_revenue_bridge(*read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS))


def _with_empty_months(category_totals: DataFrame) -> DataFrame:
    next_sale_month = lead("month").over(
        Window.partitionBy("category").orderBy("month")
    )
    active_months = category_totals.select(
        "month", lit(True).alias("traded")
    ).distinct()
    empty_months = (
        category_totals.withColumn("next_sale", next_sale_month)
        .select("category", add_months("month", 1).alias("month"), "next_sale")
        .join(active_months, "month", "left")
        .filter(coalesce(col("next_sale") > col("month"), "traded"))
    )
    return union_by_name(
        [category_totals, empty_months.select("category", "month")]
    ).fillna(0)


def _previous_month_value(value_col: str, partition_key: str) -> Column:
    month_window = Window.partitionBy(partition_key).orderBy(month_index("month"))
    return F.sum(value_col).over(month_window.rangeBetween(-1, -1))
