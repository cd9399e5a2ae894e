"""Incrementally update the product and category reports from streaming order lines.

Late lines are always included. Each micro-batch first looks up its orders, reading only the
relevant ID ranges, so a small batch avoids a full scan or shuffle of the orders table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, posexplode, when
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.periods import month_label, month_index
from tillbook.operators.joins import null_safe_join
from tillbook.operators.sales import (
    build_category_sales,
    build_line_sales,
    filter_orders_with_lines,
    sale_date,
    sale_month,
    sum_measures,
)
from tillbook.plans.reports.core import product_days, rank_product_days, ticket_columns
from tillbook.plans.reports.publishing import TOP_PRODUCTS
from tillbook.plans.reports.refresh import category_table
from tillbook.session import small_tasks
from tillbook.sources.parquet import publish
from tillbook.sources.scratch import resolve_output_folder
from tillbook.sources.stored_table import (
    StoredTable,
    build_partition_filter,
    collect_partition_values,
)
from tillbook.sources.tables import ITEMS, ORDERS, PRODUCTS, read_table, read_tables
from tillbook.streaming.batch_log import BatchLog, build_id_range_filter
from tillbook.streaming.runner import (
    UNTIL_CAUGHT_UP,
    Trigger,
    start_updating,
    table_stream,
)

# Composite key identifying a member (customer or order) of a month and category group.
_MEMBER_KEYS = ["month", "category", "is_order", "member_id"]


def top_products_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the top products table, partitioned by month. An upsert replaces whole days."""
    path = TOP_PRODUCTS.path(output_dir)
    return StoredTable(
        spark, path, ["sale_date"], "sale_month", month_label("sale_date")
    )


def start_top_products(
    orders: DataFrame,
    items: DataFrame,
    table: StoredTable,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Start a query that recomputes product rankings for the dates affected by each batch.

    A return can cause any product to displace a top-ranked one, so all product totals are logged.
    """
    log = BatchLog(
        table.spark,
        f"{table.path}.log",
        "sale_date date, product_id bigint, units bigint, cents bigint",
        month_index("sale_date"),
        "sale_date",
        product_days,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sales = build_line_sales(
            _materialize_batch_orders(batch, orders, table), batch, [sale_date()]
        )
        batch_totals = log.append(product_days(sales), batch_id)
        is_affected_date = build_partition_filter(
            col("sale_date"), collect_partition_values(batch_totals, "sale_date")
        )
        daily_totals = product_days(
            log.read_around(batch_totals, batch_id).filter(is_affected_date)
        )
        table.upsert(rank_product_days(daily_totals), batch_id=batch_id)

    return start_updating(items, table, process_batch, trigger)


def start_category_tickets(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    table: StoredTable,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Start a query that updates monthly revenue and distinct customers and orders per category."""
    log = BatchLog(
        table.spark,
        f"{table.path}.log",
        "month date, category string, is_order int, member_id bigint, cents bigint, seen boolean",
        month_index("month"),
        "member_id",
        lambda members: members.filter(col("seen").isNull()),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        headers = _materialize_batch_orders(batch, orders, table)
        member_ids = headers.select(
            explode(array("customer_id", "order_id")).alias("member_id")
        )
        logged_members = log.read_around(
            headers.select(sale_month()), batch_id - 1, member_ids
        )
        first_occurrences = logged_members.filter(col("seen").isNull())
        seen_members = first_occurrences.select(*_MEMBER_KEYS, lit(True).alias("seen"))
        members = null_safe_join(
            _build_group_members(headers, batch, products),
            seen_members,
            _MEMBER_KEYS,
            "left",
        )
        is_new = col("seen").isNull()
        with small_tasks(batch.sparkSession, batch.count()):
            appended_members = log.append(members, batch_id)
        deltas = appended_members.select(
            month_label("month").alias("sale_month"),
            "category",
            (is_new & (col("is_order") == 0)).cast("int").alias("unique_customers"),
            (is_new & (col("is_order") == 1)).cast("int").alias("order_count"),
            "cents",
        )
        table.upsert(_aggregate_tickets(deltas), _aggregate_tickets, batch_id)

    # A streaming query captures the session config at startup and uses it to split input files.
    with small_tasks(items.sparkSession):
        return start_updating(items, table, process_batch, trigger)


def stream_top_products_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily top ten products from streaming order lines."""
    table = top_products_table(
        spark, f"{resolve_output_folder(spark, output_dir)}/live"
    )
    orders = read_table(spark, data_dir, ORDERS)
    start_top_products(
        orders, table_stream(spark, data_dir, ITEMS), table
    ).awaitTermination()
    return table.read()


def stream_month_category_ticket(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly customers, orders and average ticket per category from a stream."""
    table = category_table(spark, f"{resolve_output_folder(spark, output_dir)}/live")
    orders, products = read_tables(spark, data_dir, ORDERS, PRODUCTS)
    items = table_stream(spark, data_dir, ITEMS)
    start_category_tickets(orders, items, products, table).awaitTermination()
    return table.read().drop("cents")


def _materialize_batch_orders(
    batch: DataFrame, orders: DataFrame, table: StoredTable
) -> DataFrame:
    """Materialize the batch's matching orders next to the table. The next batch overwrites them."""
    candidate_orders = orders.filter(
        build_id_range_filter(batch.dropna(subset="order_id"), "order_id")
    )
    matched_orders = filter_orders_with_lines(
        candidate_orders.select("order_id", "customer_id", "order_date"), batch
    )
    return publish(matched_orders, f"{table.path}.orders")


def _build_group_members(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return distinct customers and orders per month and category. Only order rows have revenue."""
    members = build_category_sales(
        orders, items, products, [sale_month(), "customer_id"]
    ).select(
        "*", posexplode(array("customer_id", "order_id")).alias("is_order", "member_id")
    )
    cents = F.sum(when(col("is_order") == 1, col("cents")))
    return (
        members.dropna(subset="member_id")
        .groupBy(_MEMBER_KEYS)
        .agg(cents.alias("cents"))
    )


def _aggregate_tickets(rows: DataFrame) -> DataFrame:
    keys = ["sale_month", "category"]
    totals = rows.groupBy(keys).agg(
        *sum_measures("unique_customers", "order_count", "cents")
    )
    return totals.select(*keys, *ticket_columns(), "cents")
