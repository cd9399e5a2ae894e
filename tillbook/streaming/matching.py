"""Join a stream of orders with a stream of order lines, where either side may arrive first.

Each micro-batch is joined with logged rows that have nearby arrival times, using the same code
path regardless of batch size or lateness. Unlike a stateful stream-stream join, this drops no rows
behind a watermark, and adaptive query execution handles skew from hot order keys in each batch.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    sequence,
    to_date,
    unix_date,
)

from tillbook.operators.joins import union_by_name
from tillbook.sources.stored_table import CombineFn
from tillbook.sources.tables import ITEMS, ORDERS
from tillbook.streaming.batch_log import BatchLog

MATCH_WINDOW = timedelta(hours=168)

# Width of the time buckets used to partition the arrival log and as part of the join key.
_TIME_BUCKET_WIDTH = 4 * MATCH_WINDOW


def union_streams(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Union both streams, tagged by source, so that a single checkpoint covers them."""
    streams = {ORDERS: orders, ITEMS: items}
    return union_by_name(
        df.withColumn("side", lit(source.name)) for source, df in streams.items()
    )


def split_batch(batch: DataFrame) -> list[DataFrame]:
    """Split a micro-batch from ``union_streams`` into orders and order lines."""
    sources = (ORDERS, ITEMS)
    return [
        batch.filter(col("side") == source.name).select(source.stored_columns)
        for source in sources
    ]


def arrival_log(
    spark: SparkSession, path: str, extra_schema: str, combine: CombineFn
) -> BatchLog:
    """Return a time-bucketed log with ``order_id``, ``received_at`` and any extra columns."""
    schema = ", ".join(
        filter(None, ["order_id bigint, received_at timestamp_ntz", extra_schema])
    )
    return BatchLog(
        spark, path, schema, _time_bucket(col("received_at")), "order_id", combine
    )


def read_match_candidates(log: BatchLog, batch: DataFrame, batch_id: int) -> DataFrame:
    """Read rows from earlier batches that may be within ``MATCH_WINDOW`` of a row in this batch."""
    received_at = col("received_at")
    window_bounds = explode(
        array(received_at - MATCH_WINDOW, received_at + MATCH_WINDOW)
    )
    return log.read_around(
        batch.select(window_bounds.alias("received_at")), batch_id - 1, ids=batch
    )


def join_within_window(orders: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    """Join lines to orders on ``order_id`` where arrival times are within ``MATCH_WINDOW``.

    The output's ``order_id`` and ``received_at`` come from the line. The time bucket is part of the
    join key, so an order that is re-sent all year is compared only with lines in nearby buckets.
    """
    received_at = col("received_at")
    time_buckets = sequence(
        _time_bucket(received_at - MATCH_WINDOW),
        _time_bucket(received_at + MATCH_WINDOW),
    )
    headers = orders.withColumn("stretch", explode(time_buckets)).withColumnsRenamed(
        {"order_id": "header_id", "received_at": "header_received_at"}
    )
    join_conditions = [
        col("order_id") == col("header_id"),
        _time_bucket(received_at) == col("stretch"),
        F.abs(received_at - col("header_received_at")) <= lit(MATCH_WINDOW),
    ]
    return lines.join(headers, join_conditions, how)


def _time_bucket(timestamp: Column) -> Column:
    return floor(unix_date(to_date(timestamp)) / _TIME_BUCKET_WIDTH.days)
