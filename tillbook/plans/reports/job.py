"""Batch job that reads three CSV inputs and writes three Parquet reports."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.sales import materialize_shared_join, sales_lines, with_listings
from tillbook.plans.feeds.ingest import read_csv_feed
from tillbook.plans.reports import core
from tillbook.plans.reports.publishing import publish_reports, union_reports
from tillbook.session import run_concurrently, small_tasks
from tillbook.sources.scratch import materialize, resolve_output_folder
from tillbook.sources.tables import ITEMS, ORDERS, PRODUCTS, TableSpec

# CSV parsing costs more than any report, so these columns are materialized as Parquet and shared.
_REPORTED_COLUMNS = {
    ORDERS: ["order_id", "customer_id", "store_id", "order_date"],
    ITEMS: ["order_id", "product_id", "quantity", "unit_price"],
    PRODUCTS: ["product_id", "category"],
}


def retail_analytics_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    check_headers: bool = False,
    explain: bool = False,
) -> DataFrame:
    """Compute the three reports from the CSV inputs, publish them and print their first rows.

    Inputs are not cleaned or deduplicated. Every run overwrites all three output directories,
    so an interrupted run can be recovered by rerunning it. With ``explain``, the query plans
    of the top products report are printed first. Returns the union of the three published
    reports.
    """
    reports, _ = run_job(
        spark,
        data_dir,
        resolve_output_folder(spark, output_dir),
        check_headers,
        explain,
    )
    return reports


def run_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    check_headers: bool = False,
    explain: bool = False,
    line_columns: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Run the job and return the result of ``retail_analytics_job`` and all input sales lines.

    The lines are enriched by ``with_listings`` and have the reported columns and ``line_columns``.
    """

    def load_input(table_spec: TableSpec) -> DataFrame:
        df = read_csv_feed(spark, data_dir, table_spec, check_headers)
        if table_spec is ITEMS:
            return df.select(*_REPORTED_COLUMNS[table_spec], *line_columns)
        return materialize(df.select(_REPORTED_COLUMNS[table_spec]), table_spec.feed)

    load_tasks = (
        partial(load_input, table_spec) for table_spec in (ORDERS, ITEMS, PRODUCTS)
    )
    orders, items, products = run_concurrently(spark, load_tasks)
    with small_tasks(spark, orders.count()):
        joined_lines, orders, unjoined_items = materialize_shared_join(
            orders, with_listings(items, products)
        )
    items = unjoined_items.filter("NOT repeated").select(items.columns)
    if explain:
        core.top_products(orders, items, paired=joined_lines).explain("extended")
    with small_tasks(spark, joined_lines.count()):
        published_reports = publish_reports(
            orders, items, products, output_dir, joined_lines
        )
    for report, df in published_reports.items():
        print(report.name)
        report.preview(df).show(truncate=False)
    return union_reports(published_reports), joined_lines.unionByName(
        sales_lines(orders, unjoined_items)
    )
