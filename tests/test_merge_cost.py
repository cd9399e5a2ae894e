"""Tests that a merge shuffles stored rows once and rewrites only the affected partitions."""

from pathlib import Path

import pytest

from tests.support.build import make_df, order
from tests.support.compare import data_files, collect_rows
from tests.support.usage import finished_stages
from tillbook.plans.feeds.merge import merge_orders, initialize_table
from tillbook.session import temporary_settings
from tillbook.sources import stored_table
from tillbook.sources.stored_table import StoredTable, bucketed_table
from tillbook.sources.tables import ORDERS

STORED_ROW_COUNT = 5000
LARGE_ID = 10**9


def make_orders_batch(spark, *orders: tuple):
    return make_df(spark, ORDERS.schema, orders).select(ORDERS.columns)


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    table = bucketed_table(spark, str(tmp_path / "orders"), "order_id")
    initialize_table(
        table,
        make_df(spark, ORDERS.schema, map(order, [*range(STORED_ROW_COUNT), LARGE_ID])),
        ORDERS,
    )
    return table


def test_merge_shuffles_stored_rows_once_and_skips_unchanged_partitions(spark, table):
    files_before = data_files(table.path)
    with (
        temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        finished_stages(spark) as stages,
    ):
        merge_orders(
            table, make_orders_batch(spark, order(1, store=None), order(LARGE_ID))
        )
    assert sum(stage.rows_shuffled for stage in stages) < 1.1 * STORED_ROW_COUNT
    assert len(files_before & data_files(table.path)) == 1


def test_merge_recovers_from_interrupted_overwrite(spark, table, monkeypatch):
    def interrupt_overwrite(*args, **kwargs):
        for file in Path(table.path, "id_bucket=0").glob("*.parquet"):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stored_table, "write_partitions", interrupt_overwrite)
        merge_orders(table, make_orders_batch(spark, order(1, store=None), order(-1)))
    merged = collect_rows(
        bucketed_table(spark, table.path, "order_id").read(), "order_id", "merge_action"
    )
    expected_actions = {-1: "inserted", 1: "updated"}
    assert merged == [
        (n, expected_actions.get(n, "unchanged"))
        for n in (-1, *range(STORED_ROW_COUNT), LARGE_ID)
    ]
