"""Alerts for orphan order lines, which the reports would drop because their order is missing.

A line that arrives without its order raises an alert immediately. If the order turns out to have
been received within the match window, a retraction is appended to cancel the alert. An alert
older than ``MATCH_WINDOW`` is final, unless an orders file is still in flight.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.money import amount, line_cents
from tillbook.functions.periods import epoch_seconds
from tillbook.operators.joins import union_by_name
from tillbook.operators.sales import sum_measures
from tillbook.sources.scratch import resolve_output_folder
from tillbook.sources.tables import ITEMS, ORDERS
from tillbook.streaming.batch_log import BatchLog
from tillbook.streaming.matching import (
    MATCH_WINDOW,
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
    start_batches,
    table_stream,
)

_ALERT_COLUMNS = ["order_item_id", "order_id", "received_at", "line_revenue"]


def order_arrivals(orders: DataFrame) -> DataFrame:
    """Return each order's first and last ``received_at`` per tumbling window of ``MATCH_WINDOW``.

    A line that matches an arrival between the two also matches one of them, so these rows are
    sufficient no matter how often an order is re-sent.
    """
    window_index = floor(
        epoch_seconds("received_at") / int(MATCH_WINDOW.total_seconds())
    )
    bounds = array_distinct(array(F.min("received_at"), F.max("received_at"))).alias(
        "ends"
    )
    order_windows = (
        orders.filter(col("order_id").isNotNull())
        .groupBy("order_id", window_index)
        .agg(bounds)
    )
    return order_windows.select("order_id", explode("ends").alias("received_at"))


def alert_log(spark: SparkSession, output_dir: str) -> BatchLog:
    """Return the alert log. ``lines`` counts identical lines; negative counts are retractions."""

    def apply_retractions(entries: DataFrame) -> DataFrame:
        return (
            entries.groupBy(_ALERT_COLUMNS)
            .agg(*sum_measures("lines"))
            .filter(col("lines") != 0)
        )

    payload_schema = "order_item_id bigint, line_revenue double, lines bigint"
    return arrival_log(
        spark, f"{output_dir}/unmatched_lines", payload_schema, apply_retractions
    )


def get_open_alerts(alerts: BatchLog) -> DataFrame:
    """Return one row per currently unmatched order line, with the ``reason``."""
    reason = when(col("order_id").isNull(), "no_order_id").otherwise("order_not_seen")
    lines = alerts.read().withColumn("copy", explode(sequence(lit(1), "lines")))
    return lines.select(*_ALERT_COLUMNS, reason.alias("reason"))


def start_alerts(
    orders: DataFrame,
    items: DataFrame,
    alerts: BatchLog,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Start a query that alerts on unmatched lines and retracts alerts matched by new orders."""
    arrivals = arrival_log(alerts.spark, f"{alerts.path}.orders", "", order_arrivals)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        headers, lines = split_batch(batch)
        revenue = amount(line_cents())
        line_count = lit(1).cast("bigint").alias("lines")
        lines = lines.withColumn("line_revenue", revenue).select(
            *_ALERT_COLUMNS, line_count
        )
        keyed_lines = lines.filter(col("order_id").isNotNull())
        new_arrivals = arrivals.append(order_arrivals(headers), batch_id)
        candidate_arrivals = new_arrivals.unionByName(
            read_match_candidates(arrivals, keyed_lines, batch_id)
        )
        resolved_alerts = join_within_window(
            new_arrivals,
            read_match_candidates(alerts, new_arrivals, batch_id),
            "left_semi",
        )
        entries = [
            lines.filter(col("order_id").isNull()),
            join_within_window(candidate_arrivals, keyed_lines, "left_anti"),
            resolved_alerts.withColumn("lines", -col("lines")),
        ]
        alerts.append(union_by_name(entries), batch_id)

    return start_batches(
        union_streams(orders, items), alerts.path, process_batch, trigger
    )


def stream_unmatched_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Raise an alert for each streaming order line whose order does not arrive in time.

    The order may be received up to seven days before or after the line; a later arrival does not
    retract the alert. Lines still waiting for their order count as unmatched.
    """
    alerts = alert_log(spark, f"{resolve_output_folder(spark, output_dir)}/live")
    streams = (
        table_stream(spark, data_dir, spec, batch_bytes) for spec in (ORDERS, ITEMS)
    )
    start_alerts(*streams, alerts).awaitTermination()
    return get_open_alerts(alerts)
