"""Completeness checks for missing orders, late-arriving data and unmatched products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    lead,
    lit,
    shiftright,
    to_date,
    when,
)

from tillbook.functions.money import amount, safe_divide, sum_or_zero
from tillbook.functions.periods import month_label, month_start
from tillbook.operators.joins import union_by_name
from tillbook.operators.ordering import assign_range_blocks
from tillbook.operators.sales import (
    count_distinct_orders,
    build_preaggregated_sales,
    select_line_measures,
    sum_measures,
    with_order_copies,
)
from tillbook.sources.tables import ITEMS, ORDERS, PRODUCTS, read_tables

# Adjacent order ids are compared within window partitions spanning 2**16 ids.
_RANGE_BITS = 16


def reconcile_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum lines and revenue by load month and join outcome, before and after duplicate-order fan-out."""
    load_month = month_start(to_date("received_at")).alias("month")
    catalog = products.select("product_id", lit(True).alias("listed"))
    enriched_lines = select_line_measures(items, ["product_id", load_month]).join(
        catalog, "product_id", "left"
    )
    lines = with_order_copies(enriched_lines, orders, "left")
    outcome = (
        when(col("copies").isNull(), "no_order")
        .when(col("listed").isNull(), "unknown_product")
        .otherwise("reported")
    )
    totals = lines.groupBy("month", outcome.alias("outcome")).agg(
        count("*").alias("line_count"),
        amount(sum_or_zero("cents")).alias("line_revenue"),
        sum_or_zero("copies").alias("joined_count"),
        amount(sum_or_zero(col("cents") * col("copies"))).alias("joined_revenue"),
    )
    return totals.select(month_label("month").alias("load_month"), *totals.columns[1:])


def find_order_id_gaps(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find id gaps between the first and last order, with totals for their orphaned lines.

    To avoid enumerating missing ids or using a range join, each observed id is tagged with the
    preceding id in ``orders``. A gap's orphaned ids share that key with the order that closes it.
    """
    order_ids = _with_previous_order(
        _filter_run_boundaries(_summarize_order_ids(orders, items))
    )
    is_orphan = ~col("arrived")
    gaps = (
        order_ids.filter(col("previous_order").isNotNull() & ~col("in_sequence"))
        .groupBy((col("previous_order") + 1).alias("first_missing"))
        .agg(
            F.max(when(col("arrived"), col("order_id") - 1)).alias("last_missing"),
            sum_or_zero(when(is_orphan, col("line_count"))).alias("stranded_lines"),
            count_if(is_orphan).alias("stranded_orders"),
            amount(sum_or_zero(when(is_orphan, col("cents")))).alias(
                "stranded_revenue"
            ),
        )
    )
    return gaps.filter(col("last_missing") >= col("first_missing")).select(
        "first_missing",
        "last_missing",
        (col("last_missing") - col("first_missing") + 1).alias("missing_count"),
        *gaps.columns[2:],
    )


def compute_arrival_delays(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate sales by days from the order date until both the order and the line were received."""
    arrival_date = to_date("received_at")
    sales = build_preaggregated_sales(
        orders.filter(col("order_date").isNotNull()),
        items,
        order_keys=["order_date", arrival_date.alias("order_arrival")],
        line_keys=[arrival_date.alias("line_arrival")],
    )
    delay_days = datediff(greatest("order_arrival", "line_arrival"), "order_date")
    sales_by_delay = sales.groupBy(delay_days.alias("delay_days")).agg(
        count_distinct_orders(), *sum_measures("line_count", "cents")
    )
    # The date range bounds the number of distinct delays, so a single-partition window is safe.
    cumulative_window = Window.orderBy("delay_days")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    line_sum = F.sum("line_count")
    return sales_by_delay.select(
        "delay_days",
        "line_count",
        "order_count",
        amount("cents").alias("revenue"),
        safe_divide(
            line_sum.over(cumulative_window), line_sum.over(unbounded_window)
        ).alias("arrived_share"),
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue across the raw lines, the store report and the category report."""
    return reconcile_revenue(*read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS))


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the order id sequence and the revenue of the orphaned lines in each."""
    return find_order_id_gaps(*read_tables(spark, data_dir, ORDERS, ITEMS))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales data completeness by number of days since the order date."""
    return compute_arrival_delays(*read_tables(spark, data_dir, ORDERS, ITEMS))


def _summarize_order_ids(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return line totals per order id in either table, flagged ``arrived`` if it has a header."""
    combined = union_by_name(
        [
            orders.select("order_id", lit(True).alias("header")),
            select_line_measures(items),
        ]
    )
    return (
        combined.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            (count("header") > 0).alias("arrived"), *sum_measures("line_count", "cents")
        )
    )


def _filter_run_boundaries(order_ids: DataFrame) -> DataFrame:
    """Drop received orders whose adjacent ids were both received, which removes nearly all rows.

    A remaining order that directly follows another is flagged ``in_sequence`` and closes no gap.
    """
    id_window = Window.partitionBy(shiftright("order_id", _RANGE_BITS)).orderBy(
        "order_id"
    )
    arrived_id = when(col("arrived"), col("order_id"))
    adjacency_flags = {
        "in_sequence": (arrived_id - lag(arrived_id).over(id_window)).eqNullSafe(1),
        "followed": (lead(arrived_id).over(id_window) - arrived_id).eqNullSafe(1),
    }
    is_interior = col("in_sequence") & col("followed")
    return order_ids.withColumns(adjacency_flags).filter(~is_interior).drop("followed")


def _with_previous_order(order_ids: DataFrame) -> DataFrame:
    arrived_id = when(col("arrived"), col("order_id"))
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = assign_range_blocks(order_ids, ["order_id"])
    prior_block_max = (
        blocks.groupBy("block")
        .agg(F.max(arrived_id).alias("last_order"))
        .select(
            "block",
            F.max("last_order")
            .over(preceding_window.orderBy("block"))
            .alias("carried"),
        )
    )
    previous_in_block = F.max(arrived_id).over(
        preceding_window.partitionBy("block").orderBy("order_id")
    )
    previous_order_id = coalesce(previous_in_block, "carried")
    return blocks.join(prior_block_max, "block").withColumn(
        "previous_order", previous_order_id
    )
