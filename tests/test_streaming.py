"""Streaming results are the same regardless of batch boundaries and restarts."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support.build import (
    append_to_tables,
    make_df,
    order_line,
    generate_df,
    order,
    make_sales_dfs,
)
from tests.support.compare import assert_matches_sql, data_files, fetch, collect_rows
from tillbook.catalog import QUERIES
from tillbook.streaming.alerts import order_arrivals, stream_unmatched_lines
from tillbook.streaming.batch_log import BatchLog, build_id_range_filter
from tillbook.streaming.matching import join_within_window

MATCHED_STREAMS = ["stream_store_sales_outliers", "stream_unmatched_lines"]


@pytest.fixture
def arrive(awkward_dir, tmp_path):
    """Provide a helper that appends filtered orders and lines and returns the data directory."""

    def append_rows(orders_filter: str, lines_filter: str | None = None) -> str:
        return append_to_tables(
            tmp_path / "in",
            store_orders=fetch(awkward_dir, f"FROM store_orders WHERE {orders_filter}"),
            order_items=fetch(
                awkward_dir, f"FROM order_items WHERE {lines_filter or orders_filter}"
            ),
        )

    return append_rows


@pytest.mark.parametrize("name", MATCHED_STREAMS)
def test_processes_backlog_with_late_files_in_bounded_batches(
    spark, arrive, tmp_path, name
):
    arrive("month(received_at) > 6")
    arrive("month(received_at) <= 6 AND day(received_at) > 3", "month(received_at) < 4")
    data_dir = arrive(
        "month(received_at) <= 6 AND day(received_at) <= 3", "quarter(received_at) = 2"
    )
    result = QUERIES[name](spark, data_dir, str(tmp_path / "out"), batch_bytes=1)
    assert_matches_sql(result, data_dir, name)
    assert len(list(tmp_path.glob("out/live/*.checkpoint/commits/[0-9]"))) == 3


def test_joins_lines_to_orders_when_either_stream_lags(spark, arrive, tmp_path):
    batch_filters = [
        ("received_at < '2024-03-20'", "received_at < '2024-04-20'"),
        (
            "received_at >= '2024-03-20'",
            "received_at BETWEEN '2024-04-20' AND '2024-12-01'",
        ),
        ("false", "received_at > '2024-12-01'"),
    ]
    for orders_filter, lines_filter in batch_filters:
        data_dir = arrive(orders_filter, lines_filter)
        alerts_df = stream_unmatched_lines(spark, data_dir, str(tmp_path / "out"))
        assert_matches_sql(alerts_df, data_dir, "stream_unmatched_lines")


def test_batch_log_compaction_bounds_file_count_and_rows_rewritten(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("uses").alias("uses"))

    log = BatchLog(
        spark, str(tmp_path), "key bigint, uses bigint", lit(0), "key", sum_by_key
    )
    batch_df = generate_df(spark, 100, key="id", uses="1L")
    for batch_id in range(20):
        files_before = data_files(tmp_path)
        log.append(batch_df, batch_id)
        assert (
            sum(
                pq.read_metadata(file).num_rows
                for file in data_files(tmp_path) - files_before
            )
            <= 200
        )
        assert len(log.read().inputFiles()) <= 4
    log.append(batch_df, 19)
    assert collect_rows(log.read()) == [(key, 20) for key in range(100)]


def test_id_range_filter_covers_batch_ids_and_prunes_gaps(spark):
    sparse_ids = [None, 7, 2**38 + 9, *(n << 30 for n in range(-50, 50)), 2**62]
    ids_df = make_df(spark, "key bigint", zip(sparse_ids))
    assert ids_df.filter(build_id_range_filter(ids_df, "key")).count() == len(
        sparse_ids
    )
    batch_with_late_id_df = make_df(
        spark, "key bigint", zip([5_000, 90_000_000, 90_002_000])
    )
    history_df = generate_df(spark, 100_000, key="id * 1000")
    assert (
        history_df.filter(build_id_range_filter(batch_with_late_id_df, "key")).count()
        == 4
    )


def test_hourly_resent_order_matches_using_few_arrival_rows(spark):
    def at_hour(offset: int) -> datetime:
        return datetime(2024, 3, 1) + timedelta(hours=offset)

    resends = [order(1, at=at_hour(n)) for n in [*range(200, 700), *range(1100, 1200)]]
    orders_df, items_df = make_sales_dfs(
        spark, resends, [order_line(1, at=at_hour(n), line_id=n) for n in range(1400)]
    )
    arrivals_df = order_arrivals(orders_df)
    assert arrivals_df.count() <= 12
    unmatched_ids = [*range(32), *range(868, 932), *range(1368, 1400)]
    assert collect_rows(
        join_within_window(arrivals_df, items_df, "left_anti"), "order_item_id"
    ) == list(zip(unmatched_ids))


def test_only_an_order_within_seven_days_cancels_an_alert(spark, tmp_path):
    def append_and_collect_alerts(orders, lines):
        data_dir = append_to_tables(
            tmp_path / "in", store_orders=orders, order_items=lines
        )
        return collect_rows(
            stream_unmatched_lines(spark, data_dir, str(tmp_path / "out")), "order_id"
        )

    start = datetime(2024, 3, 28)
    week = timedelta(days=7)
    lines = [order_line(order_id, at=start) for order_id in (1, 2, 3, 3, None)]
    assert append_and_collect_alerts([order(1, at=start - week)], lines) == [
        (None,),
        (2,),
        (3,),
        (3,),
    ]
    orders = [
        order(2, at=start + week),
        order(3, at=start + week + timedelta(microseconds=1)),
    ]
    for _ in range(2):
        assert append_and_collect_alerts(orders, []) == [(None,), (3,), (3,)]
