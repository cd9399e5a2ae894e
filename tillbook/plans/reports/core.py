"""Transformations for the three sales reports.

Each report joins the given orders and order lines, and also includes any ``paired`` sales lines.
These are enriched by ``with_listings`` and pre-joined once for all reports by
``materialize_shared_join``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, rint, stddev, when

from tillbook.functions.money import (
    LARGE_CENTS_THRESHOLD,
    amount,
    divide_half_up,
    rounded_revenue,
)
from tillbook.functions.periods import month_label
from tillbook.operators.ranking import filter_top_ranked
from tillbook.operators.sales import (
    prepare_arbitrary_price_lines,
    build_category_sales,
    count_distinct_customers,
    count_distinct_orders,
    select_line_measures,
    build_line_sales,
    order_sales,
    sale_date,
    sale_month,
    sum_measures,
    weight_by_copies,
)
from tillbook.operators.trailing import (
    HISTORY_LENGTH,
    OUTLIER_DEVIATIONS,
    history_moments,
    with_trailing_moments,
)

TOP_PRODUCT_COUNT = 10
STORE_DAY_KEYS = ["store_id", "sale_date"]


def top_products(
    orders: DataFrame,
    items: DataFrame,
    top: int = TOP_PRODUCT_COUNT,
    paired: DataFrame | None = None,
) -> DataFrame:
    """Return the top products by revenue for each day, including all ties at the cutoff."""
    sales = build_line_sales(
        orders, prepare_arbitrary_price_lines(items), [sale_date()]
    )
    grouped_sales = _union_joined_lines(
        sales, paired, sale_date(), "product_id"
    ).groupBy("sale_date", "product_id")
    return rank_product_days(
        grouped_sales.agg(*sum_measures("units"), rounded_revenue()), top
    )


def category_tickets(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    paired: DataFrame | None = None,
) -> DataFrame:
    """Compute unique customers, orders, revenue and revenue per order by month and category.

    An order counts once in each of its categories. Lines with unknown products are excluded.
    """
    order_keys = [sale_month(), "customer_id"]
    sales = build_category_sales(
        orders, prepare_arbitrary_price_lines(items), products, order_keys
    )
    category_totals = (
        _union_joined_lines(sales, paired, *order_keys, by_category=True)
        .groupBy("month", "category")
        .agg(count_distinct_customers(), count_distinct_orders(), rounded_revenue())
    )
    return category_totals.select(
        month_label("month").alias("sale_month"), "category", *ticket_columns()
    )


def store_outliers(
    orders: DataFrame,
    items: DataFrame,
    history_days: int = HISTORY_LENGTH,
    deviations: float = OUTLIER_DEVIATIONS,
    paired: DataFrame | None = None,
) -> DataFrame:
    """Compute daily sales per store and flag high outliers relative to its previous sale days."""
    sales = _union_joined_lines(
        order_sales(orders, prepare_arbitrary_price_lines(items)),
        paired,
        "store_id",
        "order_date",
    )
    daily_totals = sales.groupBy("store_id", sale_date()).agg(rounded_revenue())
    # Range partitioning by store serves both the window and the sort when the report is published.
    return flag_store_days(
        daily_totals.repartitionByRange("store_id"), history_days, deviations
    )


def compute_daily_store_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute revenue in integer ``cents`` per store and ``sale_date``."""
    return aggregate_store_days(
        order_sales(orders, items).select("store_id", sale_date(), "cents")
    )


def product_days(sales: DataFrame) -> DataFrame:
    """Sum ``units`` and integer ``cents`` per day and product."""
    return sales.groupBy("sale_date", "product_id").agg(*sum_measures("units", "cents"))


def aggregate_store_days(sales: DataFrame) -> DataFrame:
    """Sum integer ``cents`` per store and day."""
    return sales.groupBy(STORE_DAY_KEYS).agg(*sum_measures("cents"))


def rank_product_days(
    daily_totals: DataFrame, top: int = TOP_PRODUCT_COUNT
) -> DataFrame:
    """Build the top products report from the output of ``product_days``."""
    return filter_top_ranked(daily_totals, ["sale_date"], "cents", top).select(
        "sale_date",
        "product_id",
        "units",
        amount("cents").alias("revenue"),
        "sales_rank",
    )


def ticket_columns() -> list[Column]:
    """Return the category report's metrics, based on both distinct counts and integer ``cents``."""
    return [
        col("unique_customers"),
        col("order_count"),
        amount("cents").alias("revenue"),
        average_ticket(),
    ]


def average_ticket() -> Column:
    avg_cents = divide_half_up(col("cents"), col("order_count"), "double")
    return amount(avg_cents).alias("avg_ticket")


def flag_store_days(
    daily_totals: DataFrame,
    history_days: int = HISTORY_LENGTH,
    deviations: float = OUTLIER_DEVIATIONS,
) -> DataFrame:
    """Build the store outlier report from the output of ``aggregate_store_days``.

    The trailing window covers the store's previous days with sales; calendar gaps are not filled.
    The flag uses the rounded values shown in the report, so readers can verify it. A single prior
    day has zero standard deviation, so the second day is flagged whenever it exceeds the first.
    """
    trailing_window = (
        Window.partitionBy("store_id")
        .orderBy("sale_date")
        .rowsBetween(-history_days, -1)
    )

    def with_overflow_fallback(exact: Column, approximate: Column) -> Column:
        """Use the approximate statistic when the window contains a very large daily total.

        Squaring such a total overflows any decimal, and its statistics have no cent precision to lose.
        """
        has_large_total = (
            F.max(F.abs("cents")).over(trailing_window) >= LARGE_CENTS_THRESHOLD
        )
        return when(has_large_total, rint(approximate.over(trailing_window))).otherwise(
            exact
        )

    in_range_cents = when(F.abs("cents") < LARGE_CENTS_THRESHOLD, col("cents")).cast(
        "bigint"
    )
    daily_moments = with_trailing_moments(
        daily_totals.withColumn("ordinary", in_range_cents),
        ["store_id"],
        ["sale_date"],
        "ordinary",
        history_days,
    )
    rounded_stats = daily_moments.withColumns(
        {
            "mean": with_overflow_fallback(
                history_moments().rounded_mean(), avg("cents")
            ),
            "stddev": with_overflow_fallback(
                history_moments().rounded_stddev(), stddev("cents")
            ),
        }
    ).fillna(0, ["stddev"])
    is_outlier = col("cents") > col("mean") + deviations * col("stddev")
    return rounded_stats.select(
        *STORE_DAY_KEYS,
        amount("cents").alias("day_sales"),
        amount("mean").alias("trailing_mean"),
        amount("stddev").alias("trailing_stddev"),
        is_outlier.eqNullSafe(True).alias("is_outlier"),
    )


def _union_joined_lines(
    sales: DataFrame,
    paired: DataFrame | None,
    *keys: Column | str,
    by_category: bool = False
) -> DataFrame:
    """Union ``sales`` with the pre-joined lines in ``paired``.

    Each line counts once, or once per catalog listing of its product if ``by_category`` is set.
    """
    if paired is None:
        return sales
    lines = prepare_arbitrary_price_lines(paired)
    if by_category:
        matched_lines = lines.dropna(subset="listings").withColumnRenamed(
            "listings", "copies"
        )
        line_measures = weight_by_copies(
            select_line_measures(matched_lines, [*keys, "category", "copies"])
        )
    else:
        line_measures = select_line_measures(lines.filter(~col("repeated")), keys)
    return line_measures.unionByName(sales.select(line_measures.columns))
