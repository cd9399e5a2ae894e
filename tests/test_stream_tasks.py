"""Tests that a stream scales its task count with backlog size to keep rows per task bounded."""

from tests.support.build import append_to_tables, order_line, order
from tests.support.compare import collect_rows
from tests.support.usage import finished_stages
from tillbook import session
from tillbook.streaming.reports import stream_month_category_ticket


def test_streaming_distinct_counts_keep_task_size_bounded(
    spark, tmp_path, monkeypatch, many_partitions
):
    monkeypatch.setattr(session, "SMALL_TASK_ROWS", 200, raising=False)
    order_count = 8000
    data_dir = append_to_tables(
        tmp_path,
        store_orders=[order(n, customer=n) for n in range(order_count)],
        order_items=[order_line(n) for n in range(order_count)],
        products=[(1, "radio", "Audio", 10.0)],
    )
    with finished_stages(spark) as stages:
        report = collect_rows(stream_month_category_ticket(spark, data_dir))
    assert report == [
        ("2024-01", "Audio", order_count, order_count, 10.0 * order_count, 10.0)
    ]
    distinct_count_stages = [
        stage for stage in stages if stage.rows_shuffled >= 2 * order_count
    ]
    assert (
        max(stage.rows_shuffled / stage.tasks for stage in distinct_count_stages) <= 400
    )
