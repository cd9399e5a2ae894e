"""Publish reports as sorted Parquet datasets and preview them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, desc, lit, row_number

from tillbook.operators.joins import union_by_name
from tillbook.plans.reports import core
from tillbook.session import run_concurrently
from tillbook.sources.parquet import publish
from tillbook.sources.scratch import resolve_output_folder
from tillbook.sources.tables import ITEMS, ORDERS, PRODUCTS, read_tables

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class ReportSpec:
    """Output settings for a report: directory name, sort order, period column and amount column."""

    name: str
    sort_keys: tuple[str, ...]
    period: str
    amount: str
    descending: tuple[str, ...] = ()

    def order(self) -> list[Column]:
        return [
            desc(key) if key in self.descending else asc(key) for key in self.sort_keys
        ]

    def path(self, output_dir: str) -> str:
        return f"{output_dir}/{self.name}"

    def publish(self, rows: DataFrame, output_dir: str | None) -> DataFrame:
        """Overwrite the report's directory with the sorted rows and return the published data."""
        base_dir = resolve_output_folder(rows.sparkSession, output_dir)
        return publish(rows.orderBy(self.order()), self.path(base_dir))

    def preview(self, rows: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
        """Return the first rows in sort order. Each task keeps a local top N, avoiding a shuffle."""
        return rows.orderBy(self.order()).limit(limit)


TOP_PRODUCTS = ReportSpec(
    "top_products_daily",
    ("sale_date", "sales_rank", "product_id"),
    "sale_date",
    "revenue",
)
CATEGORY_TICKETS = ReportSpec(
    "month_category_ticket",
    ("sale_month", "category"),
    "sale_month",
    "revenue",
    ("sale_month",),
)
STORE_OUTLIERS = ReportSpec(
    "store_sales_outliers", ("store_id", "sale_date"), "sale_date", "day_sales"
)
REPORTS = (TOP_PRODUCTS, CATEGORY_TICKETS, STORE_OUTLIERS)


def build_reports(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> dict[ReportSpec, DataFrame]:
    """Build all three reports. Each runs its own join, pre-aggregating as far as its keys allow."""
    builders = _get_report_builders(orders, items, products)
    return dict(zip(builders, run_concurrently(orders.sparkSession, builders.values())))


def publish_reports(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    output_dir: str,
    paired: DataFrame | None = None,
) -> dict[ReportSpec, DataFrame]:
    """Overwrite all three report directories and return the published reports."""
    builders = _get_report_builders(orders, items, products, paired)

    def write_report(report: ReportSpec) -> DataFrame:
        return report.publish(builders[report](), output_dir)

    write_tasks = (partial(write_report, report) for report in builders)
    return dict(zip(builders, run_concurrently(orders.sparkSession, write_tasks)))


def union_reports(reports: Mapping[ReportSpec, DataFrame]) -> DataFrame:
    """Union the reports, adding a ``report`` name column and filling missing columns with nulls."""
    return union_by_name(
        df.select(lit(report.name).alias("report"), "*")
        for report, df in reports.items()
    )


def top_products_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ten products with the highest revenue on each day."""
    df = core.top_products(*read_tables(spark, data_dir, ORDERS, ITEMS))
    return TOP_PRODUCTS.publish(df, output_dir)


def month_category_ticket(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish unique customers, orders, revenue and average ticket per month and category."""
    df = core.category_tickets(*read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS))
    return CATEGORY_TICKETS.publish(df, output_dir)


def store_sales_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each store's daily sales, flagging high outliers against its previous 30 sale days."""
    df = core.store_outliers(*read_tables(spark, data_dir, ORDERS, ITEMS))
    return STORE_OUTLIERS.publish(df, output_dir)


def report_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each sorted report without publishing anything."""
    previews = {}
    reports = build_reports(*read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS))
    for report, df in reports.items():
        row_no = row_number().over(Window.orderBy(report.order()))
        previews[report] = report.preview(df).select(row_no.alias("row_no"), "*")
    return union_reports(previews)


def _get_report_builders(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    paired: DataFrame | None = None,
) -> dict[ReportSpec, Callable[[], DataFrame]]:
    """Return a deferred builder for each report.

    Building a report's plan can trigger Spark actions, which need not block the other reports.
    """
    return {
        TOP_PRODUCTS: partial(core.top_products, orders, items, paired=paired),
        CATEGORY_TICKETS: partial(
            core.category_tickets, orders, items, products, paired=paired
        ),
        STORE_OUTLIERS: partial(core.store_outliers, orders, items, paired=paired),
    }
