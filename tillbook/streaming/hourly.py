"""Hourly sales by arrival time, with re-sent order lines deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.money import amount, line_cents
from tillbook.functions.periods import hour_start, month_label
from tillbook.operators.joins import null_safe_semi_join
from tillbook.operators.sales import sum_measures
from tillbook.sources.scratch import resolve_output_folder
from tillbook.sources.stored_table import StoredTable, id_bucket
from tillbook.sources.tables import ITEMS
from tillbook.streaming.batch_log import BatchLog
from tillbook.streaming.runner import (
    UNTIL_CAUGHT_UP,
    Trigger,
    start_updating,
    table_stream,
)


def hourly_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the hourly sales table, partitioned by month."""
    month = month_label(to_date("hour_start"))
    return StoredTable(
        spark, f"{output_dir}/hourly_sales", ["hour_start"], "load_month", month
    )


def start_hourly_sales(
    items: DataFrame, table: StoredTable, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Start a query that deduplicates order lines and aggregates them by earliest arrival hour.

    Duplicates can arrive months apart, which rules out a watermark, so distinct lines are kept in
    a log bucketed by ID range. If a duplicate with an earlier ``received_at`` is processed out of
    order, the line is reassigned to that duplicate's hour.
    """
    schema = f"{ITEMS.schema}, counted_at timestamp_ntz"
    log = BatchLog(
        table.spark, f"{table.path}.log", schema, id_bucket(ITEMS.key), ITEMS.key
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        logged_lines = log.read_around(batch, batch_id - 1, ids=batch)
        matching_lines = null_safe_semi_join(logged_lines, batch, [ITEMS.key])
        deduplicated_lines = (
            matching_lines.select(
                *ITEMS.columns, col("received_at").alias("counted_at")
            )
            .unionByName(batch, allowMissingColumns=True)
            .groupBy(ITEMS.columns)
            .agg(
                F.min("received_at").alias("received_at"),
                F.min("counted_at").alias("counted_at"),
            )
        )
        is_new_or_earlier = col("counted_at").isNull() | (
            col("received_at") < col("counted_at")
        )
        changes = log.append(deduplicated_lines.filter(is_new_or_earlier), batch_id)
        table.upsert(
            _aggregate_hourly_totals(_compute_hourly_deltas(changes)),
            _aggregate_hourly_totals,
            batch_id,
        )

    return start_updating(items, table, process_batch, trigger)


def stream_hourly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly sales from streaming order lines, deduplicating re-sent lines."""
    table = hourly_table(spark, f"{resolve_output_folder(spark, output_dir)}/live")
    start_hourly_sales(table_stream(spark, data_dir, ITEMS), table).awaitTermination()
    hourly_totals = table.read().filter(col("line_count") > 0)
    return hourly_totals.select("hour_start", "line_count", "units", "revenue")


def _compute_hourly_deltas(changes: DataFrame) -> DataFrame:
    """Return deltas that add each line to its current hour and retract it from any previous one."""
    timestamp_by_sign = create_map(
        lit(1), col("received_at"), lit(-1), col("counted_at")
    )
    signed_lines = changes.select(
        "*", explode(timestamp_by_sign).alias("sign", "at")
    ).dropna(subset="at")
    sign = col("sign").cast("bigint")
    cents = line_cents()
    return signed_lines.select(
        hour_start("at").alias("hour_start"),
        sign.alias("line_count"),
        (sign * col("quantity")).alias("quantity"),
        (sign * cents).alias("cents"),
        when(col("quantity").isNotNull(), sign).alias("lines_with_units"),
        when(cents.isNotNull(), sign).alias("lines_with_revenue"),
    )


def _aggregate_hourly_totals(rows: DataFrame) -> DataFrame:
    """Sum the measures by hour and derive units and revenue, each null if no line has a value."""
    hourly_totals = rows.groupBy("hour_start").agg(
        *sum_measures(
            "line_count", "quantity", "cents", "lines_with_units", "lines_with_revenue"
        )
    )
    return hourly_totals.withColumns(
        {
            "units": when(col("lines_with_units") > 0, col("quantity")),
            "revenue": when(col("lines_with_revenue") > 0, amount("cents")),
        }
    )
