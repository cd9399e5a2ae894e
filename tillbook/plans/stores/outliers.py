"""Outlier analyses of daily store sales that extend the core store report.

Every window here runs over one row per store and day, so its size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    get,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    unix_date,
    when,
)

from tillbook.functions.moments import Moments
from tillbook.functions.money import amount, safe_divide
from tillbook.operators.joins import null_safe_join
from tillbook.operators.ranking import filter_top_ranked
from tillbook.operators.sales import (
    count_distinct_orders,
    build_line_sales,
    sum_measures,
)
from tillbook.operators.trailing import (
    HISTORY_LENGTH,
    OUTLIER_DEVIATIONS,
    history_moments,
)
from tillbook.operators.versions import get_latest_versions
from tillbook.plans.reports.core import (
    STORE_DAY_KEYS,
    compute_daily_store_totals,
    store_outliers,
)
from tillbook.plans.stores.trading_days import materialize_store_days, fill_trading_days
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import ITEMS, ORDERS, read_tables


def detect_calendar_outliers(
    orders: DataFrame,
    items: DataFrame,
    history_days: int = HISTORY_LENGTH,
    num_stddevs: float = OUTLIER_DEVIATIONS,
) -> DataFrame:
    """Classify each store day as high, low or normal against a trailing calendar-day window."""
    trailing_window = (
        Window.partitionBy("store_id")
        .orderBy(unix_date("sale_date"))
        .rangeBetween(-history_days, -1)
    )
    cents = col("cents")
    row_moments = Moments.of(cents, lambda term: F.sum(term).over(trailing_window))
    # Missing days count as zero sales.
    calendar_moments = Moments(
        lit(history_days), row_moments.total, row_moments.squares
    )
    daily_sales = fill_trading_days(materialize_store_days(orders, items))
    daily_sales = daily_sales.filter(col("quiet_days") <= history_days)
    direction = (
        when(history_moments().is_above(cents, num_stddevs), "high")
        .when(history_moments().is_below(cents, num_stddevs), "low")
        .otherwise("normal")
    )
    return daily_sales.withColumn("history", calendar_moments.to_struct()).select(
        *STORE_DAY_KEYS,
        amount(cents).alias("day_sales"),
        amount(history_moments().mean()).alias("trailing_mean"),
        amount(history_moments().stddev()).alias("trailing_stddev"),
        direction.alias("direction"),
    )


def rank_outlier_day_products(
    orders: DataFrame, items: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top products by revenue for each outlier store day, including ties.

    Orders are filtered to the outlier days before they are joined to their lines.
    """
    outlier_days = (
        store_outliers(orders, items)
        .filter("is_outlier")
        .select(*STORE_DAY_KEYS, "day_sales")
    )
    dated_orders = orders.withColumnRenamed("order_date", "sale_date")
    outlier_day_orders = null_safe_join(
        dated_orders, materialize(outlier_days, "flagged-days"), STORE_DAY_KEYS
    )
    product_sales = (
        build_line_sales(outlier_day_orders, items, outlier_days.columns)
        .groupBy(*outlier_days.columns, "product_id")
        .agg(count_distinct_orders(), *sum_measures("cents"))
        .filter(col("cents").isNotNull())
    )
    return filter_top_ranked(product_sales, STORE_DAY_KEYS, "cents", top_n).select(
        *STORE_DAY_KEYS,
        "product_id",
        "day_sales",
        amount("cents").alias("revenue"),
        "order_count",
        "sales_rank",
        safe_divide(amount("cents"), "day_sales").alias("day_share"),
    )


def compute_sigma_clipped_baselines(
    orders: DataFrame, items: DataFrame, num_stddevs: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Compute each store's daily sales baseline by sigma-clipping high days until convergence.

    No iteration is needed. Each pass removes the highest days and lowers the threshold, so clipping
    converges at the highest day that is not an outlier among the days ranked at or below it.
    """
    daily_sales = compute_daily_store_totals(
        orders.dropna(subset=["store_id", "order_date"]),
        items.dropna(subset=["quantity", "unit_price"]),
    )
    cents = col("cents")
    sales_window = Window.partitionBy("store_id").orderBy("cents", "sale_date")
    cumulative_window = sales_window.rowsBetween(Window.unboundedPreceding, 0)
    store_window = sales_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_stats = daily_sales.withColumn(
        "history",
        Moments.of(cents, lambda term: F.sum(term).over(cumulative_window)).to_struct(),
    )
    rank = history_moments().count
    cutoff_rank = F.max(
        when(~history_moments().is_above(cents, num_stddevs), rank)
    ).over(store_window)
    is_inlier = rank <= col("last_kept")
    store_stats = (
        cumulative_stats.withColumn("last_kept", cutoff_rank)
        .groupBy("store_id")
        .agg(
            count("*").alias("day_count"),
            F.max(when(is_inlier, col("history"))).alias("history"),
            F.max(when(is_inlier, cents)).alias("max_kept"),
            collect_list(when(~is_inlier, struct("history", "cents"))).alias("clipped"),
        )
    )
    return store_stats.select(
        "store_id",
        "day_count",
        history_moments().count.alias("kept_days"),
        _count_clipping_passes(col("clipped"), num_stddevs).alias("round_count"),
        amount(history_moments().mean()).alias("baseline_mean"),
        amount(history_moments().stddev()).alias("baseline_stddev"),
        amount("max_kept").alias("max_kept"),
    )


def find_flags_changed_by_deduplication(
    orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the store days whose outlier flag changes when orders and lines are deduplicated.

    ``current_sales`` uses only the latest version of each row, and is null if no sales remain.
    Lines with a null id cannot be deduplicated, so all of them are kept.
    """
    null_key_items = items.filter(col(ITEMS.key).isNull())
    deduplicated_flags = store_outliers(
        get_latest_versions(orders, ORDERS),
        get_latest_versions(items, ITEMS).unionByName(null_key_items),
    ).select(
        *STORE_DAY_KEYS,
        col("day_sales").alias("current_sales"),
        col("is_outlier").alias("due"),
    )
    joined = null_safe_join(
        store_outliers(orders, items), deduplicated_flags, STORE_DAY_KEYS, "left"
    )
    finding = when(col("is_outlier"), "false_alarm").otherwise("hidden_peak")
    return joined.filter(col("is_outlier") != col("due").eqNullSafe(True)).select(
        *STORE_DAY_KEYS, "day_sales", "current_sales", finding.alias("finding")
    )


def store_calendar_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high and low outliers in daily store sales against the previous 30 calendar days."""
    return detect_calendar_outliers(*read_tables(spark, data_dir, ORDERS, ITEMS))


def outlier_day_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three products by revenue for each outlier store day."""
    return rank_outlier_day_products(*read_tables(spark, data_dir, ORDERS, ITEMS))


def store_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's baseline daily sales after sigma-clipping outlier days."""
    return compute_sigma_clipped_baselines(*read_tables(spark, data_dir, ORDERS, ITEMS))


def resend_outlier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find false positive and false negative store outlier flags caused by re-sent rows."""
    return find_flags_changed_by_deduplication(
        *read_tables(spark, data_dir, ORDERS, ITEMS)
    )


def _count_clipping_passes(clipped_days: Column, num_stddevs: float) -> Column:
    """Count the sigma-clipping passes needed to remove the clipped days.

    Days are scanned from highest to lowest; one within the current threshold starts a new pass.
    """
    days_desc = sort_array(clipped_days, asc=False)

    def track_pass_starts(pass_starts: Column, day: Column) -> Column:
        pass_moments = Moments.from_struct(
            try_element_at(pass_starts, lit(-1))["history"]
        )
        exceeds_threshold = pass_moments.is_above(day["cents"], num_stddevs)
        return when(exceeds_threshold, pass_starts).otherwise(
            array_append(pass_starts, day)
        )

    return size(
        aggregate(
            days_desc, F.slice(array(get(clipped_days, 0)), 1, 0), track_pass_starts
        )
    )
