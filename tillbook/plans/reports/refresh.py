"""Incremental refresh of stored reports, with support for late-arriving data.

A refresh finds the periods affected by new rows, recomputes them from the source tables and
overwrites them. Stored metrics are never incremented, so a refresh is idempotent.

Each report has an ``initialize_*`` function for the initial load and an ``update_*`` function for
incremental loads. A ``refresh_*`` job processes rows received at or after its cutoff, so a
scheduler should pass the time of the last run. If the report does not exist yet, the job first
initializes it from the rows received before the cutoff.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tillbook.functions.money import to_hundredths
from tillbook.functions.periods import month_label, utc_timestamp_literal
from tillbook.operators.joins import null_safe_join
from tillbook.operators.sales import (
    Keys,
    filter_orders_with_lines,
    sale_date,
    sale_month,
    with_category,
)
from tillbook.plans.reports import core
from tillbook.plans.reports.core import STORE_DAY_KEYS
from tillbook.plans.reports.publishing import (
    CATEGORY_TICKETS,
    STORE_OUTLIERS,
    TOP_PRODUCTS,
)
from tillbook.sources.parquet import is_published, write_partitions
from tillbook.sources.scratch import materialize, resolve_output_folder
from tillbook.sources.stored_table import (
    StoredTable,
    build_partition_filter,
    collect_partition_values,
)
from tillbook.sources.tables import ITEMS, ORDERS, PRODUCTS, read_tables

CUTOFF = datetime(2024, 12, 1)

# The category report preserves the values of these metrics from the initial load.
_INITIAL_METRIC_COLUMNS = {
    "old_customers": "unique_customers",
    "old_order_count": "order_count",
    "old_revenue": "revenue",
}
_OUTLIER_METRIC_COLUMNS = [
    "day_sales",
    "trailing_mean",
    "trailing_stddev",
    "is_outlier",
]


def category_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the category report table, partitioned by month."""
    path = CATEGORY_TICKETS.path(output_dir)
    return StoredTable(spark, path, ["sale_month", "category"], "sale_month")


def outlier_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the store outlier report table, partitioned by month."""
    path = STORE_OUTLIERS.path(output_dir)
    return StoredTable(
        spark, path, STORE_DAY_KEYS, "sale_month", month_label("sale_date")
    )


def extract_daily_totals(report: DataFrame) -> DataFrame:
    """Recover the daily totals in ``cents`` from an existing store outlier report."""
    return report.select(*STORE_DAY_KEYS, to_hundredths("day_sales").alias("cents"))


def find_changed_days(report: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Recompute the store outlier report from ``daily_totals`` and return new or changed rows."""
    recomputed = core.flag_store_days(daily_totals)
    return null_safe_join(recomputed, report, recomputed.columns, "left_anti")


def find_affected_keys(
    orders: DataFrame, items: DataFrame, since: datetime, keys: Keys
) -> DataFrame:
    """Return the distinct keys of sales whose order or line was received at or after ``since``."""
    orders_with_new_lines = filter_orders_with_lines(
        orders, items.filter(_is_new(since))
    )
    new_orders = filter_orders_with_lines(orders.filter(_is_new(since)), items)
    return orders_with_new_lines.unionByName(new_orders).select(*keys).distinct()


def initialize_top_products(orders: DataFrame, items: DataFrame, path: str) -> None:
    """Write the initial top products report, partitioned by day."""
    report = core.top_products(orders, items).withColumn("refreshed", lit(False))
    write_partitions(report, path, "sale_date", keep_others=False, tiny=True)


def update_top_products(
    orders: DataFrame, items: DataFrame, path: str, since: datetime
) -> DataFrame:
    """Overwrite affected day partitions, marking them ``refreshed``, and return the full report."""
    affected_dates = collect_partition_values(
        find_affected_keys(orders, items, since, [sale_date()]), "sale_date"
    )
    affected_orders = orders.filter(
        build_partition_filter(col("order_date"), affected_dates)
    )
    report = core.top_products(affected_orders, items).withColumn(
        "refreshed", lit(True)
    )
    write_partitions(report, path, "sale_date", keep_others=True, tiny=True)
    return (
        orders.sparkSession.read.schema(report.schema)
        .parquet(path)
        .select(report.columns)
    )


def initialize_category_tickets(
    orders: DataFrame, items: DataFrame, products: DataFrame, table: StoredTable
) -> None:
    """Write the initial category report, with a snapshot of its metrics in ``old_*`` columns."""
    initial_metrics = {
        snapshot_col: col(metric_col)
        for snapshot_col, metric_col in _INITIAL_METRIC_COLUMNS.items()
    }
    table.replace(
        core.category_tickets(orders, items, products).withColumns(initial_metrics)
    )


def update_category_tickets(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    table: StoredTable,
    since: datetime,
) -> DataFrame:
    """Recompute and overwrite the months affected by new rows, and return the full report."""
    affected_months = find_affected_keys(
        orders, with_category(items, products), since, [sale_month()]
    )
    affected_orders = orders.filter(
        build_partition_filter(
            sale_month(), collect_partition_values(affected_months, "month")
        )
    )
    initial_metrics = table.read().select(*table.keys, *_INITIAL_METRIC_COLUMNS)
    recomputed = core.category_tickets(affected_orders, items, products)
    table.replace_partitions(
        null_safe_join(recomputed, initial_metrics, table.keys, "left")
    )
    return table.read()


def initialize_outlier_days(
    orders: DataFrame, items: DataFrame, table: StoredTable
) -> None:
    """Write the initial store outlier report, with a snapshot of its metrics in ``first_edition``."""
    report = core.store_outliers(orders, items)
    table.replace(report.withColumn("first_edition", struct(*_OUTLIER_METRIC_COLUMNS)))


def update_outlier_days(
    orders: DataFrame, items: DataFrame, table: StoredTable, since: datetime
) -> DataFrame:
    """Upsert new or changed store days and return the report compared with its initial version.

    Only affected days are re-aggregated. Later days whose trailing window changes have their
    statistics recomputed from the daily totals already in the report.
    """
    affected_keys = find_affected_keys(orders, items, since, ["store_id", "order_date"])
    affected_orders = null_safe_join(
        orders,
        materialize(affected_keys, "touched"),
        affected_keys.columns,
        "left_semi",
    )
    recomputed_totals = materialize(
        core.compute_daily_store_totals(affected_orders, items), "store-days"
    )
    existing_report = table.read()
    unaffected_totals = null_safe_join(
        extract_daily_totals(existing_report),
        recomputed_totals,
        STORE_DAY_KEYS,
        "left_anti",
    )
    changed_days = find_changed_days(
        existing_report, unaffected_totals.unionByName(recomputed_totals)
    )
    initial_metrics = existing_report.select(*STORE_DAY_KEYS, "first_edition")
    table.upsert(null_safe_join(changed_days, initial_metrics, STORE_DAY_KEYS, "left"))
    return _compare_with_initial_version(table.read())


def refresh_top_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Refresh the daily top products report, overwriting only the days affected by new rows."""
    orders, items = read_tables(spark, data_dir, ORDERS, ITEMS)
    path = TOP_PRODUCTS.path(f"{resolve_output_folder(spark, output_dir)}/refreshed")
    if not is_published(spark, path):
        initialize_top_products(*_filter_as_of(cutoff, orders, items), path)
    return update_top_products(orders, items, path, cutoff)


def refresh_category_ticket(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Refresh the category report, overwriting only the months affected by new rows."""
    orders, items, products = read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS)
    table = category_table(
        spark, f"{resolve_output_folder(spark, output_dir)}/refreshed"
    )
    if not table.exists():
        initialize_category_tickets(
            *_filter_as_of(cutoff, orders, items), products, table
        )
    return update_category_tickets(orders, items, products, table, cutoff)


def refresh_store_outliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Refresh the store outlier report, upserting days whose sales or trailing statistics changed."""
    orders, items = read_tables(spark, data_dir, ORDERS, ITEMS)
    table = outlier_table(
        spark, f"{resolve_output_folder(spark, output_dir)}/refreshed"
    )
    if not table.exists():
        initialize_outlier_days(*_filter_as_of(cutoff, orders, items), table)
    return update_outlier_days(orders, items, table, cutoff)


def _is_new(since: datetime) -> Column:
    return col("received_at") >= utc_timestamp_literal(since.isoformat())


def _filter_as_of(cutoff: datetime, *tables: DataFrame) -> list[DataFrame]:
    return [table.filter(~_is_new(cutoff)) for table in tables]


def _compare_with_initial_version(report: DataFrame) -> DataFrame:
    initial_metrics = col("first_edition")
    change_type = (
        when(initial_metrics.isNull(), "new")
        .when(initial_metrics == struct(*_OUTLIER_METRIC_COLUMNS), "same")
        .otherwise("changed")
    )
    return report.select(
        *STORE_DAY_KEYS,
        *_OUTLIER_METRIC_COLUMNS,
        change_type.alias("row_change"),
        initial_metrics["is_outlier"].alias("was_outlier"),
    )
