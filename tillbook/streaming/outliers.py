"""Incrementally update the store outlier report from streams of orders and order lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.sales import (
    select_line_measures,
    aggregate_order_headers,
    sale_date,
    sum_measures,
)
from tillbook.plans.reports.core import (
    STORE_DAY_KEYS,
    flag_store_days,
    aggregate_store_days,
)
from tillbook.plans.reports.refresh import (
    outlier_table,
    extract_daily_totals,
    find_changed_days,
)
from tillbook.session import run_concurrently
from tillbook.sources.scratch import resolve_output_folder
from tillbook.sources.stored_table import StoredTable
from tillbook.sources.tables import ITEMS, ORDERS
from tillbook.streaming.matching import (
    arrival_log,
    read_match_candidates,
    join_within_window,
    union_streams,
    split_batch,
)
from tillbook.streaming.runner import (
    MAX_BATCH_BYTES,
    UNTIL_CAUGHT_UP,
    Trigger,
    start_updating,
    table_stream,
)


def match_sales_within_window(headers: DataFrame, line_revenue: DataFrame) -> DataFrame:
    """Return the store, date and ``cents`` of each in-window match, weighted by header count."""
    matched = join_within_window(headers, line_revenue, "inner")
    return matched.select(
        *STORE_DAY_KEYS, (col("cents") * col("copies")).alias("cents")
    )


def start_store_outliers(
    orders: DataFrame,
    items: DataFrame,
    table: StoredTable,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Start a query that adds newly matched sales to the report and updates affected later days."""
    header_schema = "store_id bigint, sale_date date, copies bigint"
    header_log = arrival_log(
        table.spark, f"{table.path}.orders", header_schema, _aggregate_headers
    )
    revenue_log = arrival_log(
        table.spark, f"{table.path}.lines", "cents bigint", _aggregate_line_revenue
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        order_rows, lines = split_batch(batch)
        rows_by_log = {
            header_log: aggregate_order_headers(
                order_rows, ["received_at", "store_id", sale_date()]
            ),
            revenue_log: _aggregate_line_revenue(
                select_line_measures(lines, ["received_at"])
            ),
        }
        append_tasks = (
            partial(log.append, rows, batch_id) for log, rows in rows_by_log.items()
        )
        new_headers, new_revenue = run_concurrently(table.spark, append_tasks)
        candidate_headers = new_headers.unionByName(
            read_match_candidates(header_log, new_revenue, batch_id)
        )
        logged_revenue = read_match_candidates(revenue_log, new_headers, batch_id)
        sales = match_sales_within_window(candidate_headers, new_revenue).unionByName(
            match_sales_within_window(new_headers, logged_revenue)
        )
        if table.exists():
            report = table.read()
            changes = find_changed_days(
                report,
                aggregate_store_days(extract_daily_totals(report).unionByName(sales)),
            )
        else:
            changes = flag_store_days(aggregate_store_days(sales))
        table.upsert(changes, batch_id=batch_id)

    return start_updating(union_streams(orders, items), table, process_batch, trigger)


def stream_store_sales_outliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Join streaming orders with order lines and incrementally update the store outlier flags.

    An order row and a line count as a sale if they were received within seven days of each other.
    """
    table = outlier_table(spark, f"{resolve_output_folder(spark, output_dir)}/live")
    streams = (
        table_stream(spark, data_dir, source, batch_bytes) for source in (ORDERS, ITEMS)
    )
    start_store_outliers(*streams, table).awaitTermination()
    return table.read()


def _aggregate_headers(headers: DataFrame) -> DataFrame:
    return headers.groupBy("order_id", "received_at", *STORE_DAY_KEYS).agg(
        *sum_measures("copies")
    )


def _aggregate_line_revenue(lines: DataFrame) -> DataFrame:
    return (
        lines.dropna(subset="order_id")
        .groupBy("order_id", "received_at")
        .agg(*sum_measures("cents"))
    )
