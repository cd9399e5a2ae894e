"""Tests that merges and incremental refreshes are idempotent and change only affected data."""

from datetime import datetime

from tests.support.build import (
    day,
    append_to_tables,
    make_df,
    make_landing_rows,
    order_line,
    order,
    make_sales_dfs,
)
from tests.support.compare import data_files, collect_rows
from tillbook.plans.feeds import merge
from tillbook.plans.quality.lines import current_order_lines, order_line_validation
from tillbook.plans.reports import refresh
from tillbook.sources.stored_table import bucketed_table
from tillbook.sources.tables import LANDING_SCHEMA, ORDERS, PRODUCTS

SINCE = datetime(2024, 6, 1)
EARLY_ORDERS = [order(1, day(1)), order(2, day(40)), order(3, day(70))]
EARLY_LINES = [
    order_line(1),
    order_line(2),
    order_line(3, price=12.0),
    order_line(4, price=1.0),
]
# Late-arriving data: a line for an existing order, an order for an existing line, and an order without lines.
ALL_ORDERS = [
    *EARLY_ORDERS,
    order(4, None, store=2, at=SINCE),
    order(5, day(1), at=SINCE),
]
ALL_LINES = [*EARLY_LINES, order_line(2, 2, 30.0, at=SINCE)]


def untouched_partitions(files_before: set, path: str) -> set[str]:
    return {file.parent.name.split("=")[1] for file in files_before & data_files(path)}


def test_top_products_refresh_overwrites_only_affected_partitions(spark, tmp_path):
    path = str(tmp_path / "report")
    refresh.initialize_top_products(
        *make_sales_dfs(spark, EARLY_ORDERS, EARLY_LINES), path
    )
    files_before = data_files(path)
    for _ in range(2):
        report_df = refresh.update_top_products(
            *make_sales_dfs(spark, ALL_ORDERS, ALL_LINES), path, SINCE
        )
        assert collect_rows(
            report_df, "sale_date", "product_id", "sales_rank", "refreshed"
        ) == [
            (None, 1, 1, True),
            (day(1), 1, 1, False),
            (day(40), 1, 2, True),
            (day(40), 2, 1, True),
            (day(70), 1, 1, False),
        ]
    assert untouched_partitions(files_before, path) == {str(day(1)), str(day(70))}


def test_category_refresh_preserves_initial_metrics(spark, tmp_path):
    products_df = make_df(
        spark, PRODUCTS.schema, [(1, "", None, 1.0), (2, "", None, 1.0)]
    )
    table = refresh.category_table(spark, str(tmp_path))
    refresh.initialize_category_tickets(
        *make_sales_dfs(spark, EARLY_ORDERS, EARLY_LINES), products_df, table
    )
    files_before = data_files(table.path)
    for _ in range(2):
        sales_dfs = make_sales_dfs(spark, ALL_ORDERS, ALL_LINES)
        assert collect_rows(
            refresh.update_category_tickets(*sales_dfs, products_df, table, SINCE)
        ) == [
            (None, None, 1, 1, 1.0, 1.0, None, None, None),
            ("2024-01", None, 1, 1, 10.0, 10.0, 1, 1, 10.0),
            ("2024-02", None, 1, 1, 40.0, 40.0, 1, 1, 10.0),
            ("2024-03", None, 1, 1, 12.0, 12.0, 1, 1, 12.0),
        ]
    assert untouched_partitions(files_before, table.path) == {"2024-01", "2024-03"}


def test_late_arriving_line_clears_outlier_flag_on_later_day(spark, tmp_path):
    table = refresh.outlier_table(spark, str(tmp_path))
    refresh.initialize_outlier_days(
        *make_sales_dfs(spark, EARLY_ORDERS, EARLY_LINES), table
    )
    files_before = data_files(table.path)
    for _ in range(2):
        report_df = refresh.update_outlier_days(
            *make_sales_dfs(spark, ALL_ORDERS, ALL_LINES), table, SINCE
        )
        assert collect_rows(
            report_df, "sale_date", "is_outlier", "row_change", "was_outlier"
        ) == [
            (None, False, "new", None),
            (day(1), False, "same", False),
            (day(40), True, "changed", False),
            (day(70), False, "changed", True),
        ]
    assert untouched_partitions(files_before, table.path) == {"2024-01"}


def test_rejects_rows_with_wrong_header_or_missing_key(spark):
    header = ",".join(PRODUCTS.columns)
    landing_rows = [
        *make_landing_rows(
            "late.csv", [header, "1,first,,1", "1,second,,", ",keyless,,1"], 1, SINCE
        ),
        *make_landing_rows("early.csv", [header, "1,early,Audio,1"], 10),
        *make_landing_rows(
            "swapped.csv",
            ["product_id,category,product_name,list_price", "2,a,b,1"],
            20,
        ),
    ]
    valid_df, rejected_df = merge.validate_deliveries(
        make_df(spark, LANDING_SCHEMA, landing_rows), PRODUCTS
    )
    assert collect_rows(merge.deduplicate_by_arrival(valid_df, PRODUCTS)) == [
        (1, "second", None, None)
    ]
    assert collect_rows(rejected_df, "line_id", "reason") == [
        (4, "no_product_id"),
        (21, "wrong_header"),
    ]


def test_repeated_order_merge_rewrites_no_files(spark, tmp_path):
    table = bucketed_table(spark, str(tmp_path / "orders"), "order_id")
    existing_orders = [order(1), order(2, customer=None), order(3)]
    merge.initialize_table(
        table, make_df(spark, ORDERS.schema, existing_orders), ORDERS
    )
    updates_df = make_df(
        spark, ORDERS.schema, [order(n, customer=None) for n in (1, 2, 4)]
    )
    merge.merge_orders(table, updates_df.select(ORDERS.columns))
    files_before = data_files(table.path)
    merge.merge_orders(table, updates_df.select(ORDERS.columns))
    assert data_files(table.path) == files_before
    assert collect_rows(table.read(), "order_id", "customer_id", "merge_action") == [
        (1, None, "updated"),
        (2, None, "unchanged"),
        (3, 1, "unchanged"),
        (4, None, "inserted"),
    ]


def test_retired_product_is_soft_deleted_and_can_be_reactivated(spark, tmp_path):
    table = bucketed_table(spark, str(tmp_path / "catalog"), "product_id")
    initial_df = make_df(
        spark, PRODUCTS.schema, [(1, "radio", "Audio", 9.0), (2, "rake", None, 5.0)]
    )
    updated_df = make_df(spark, PRODUCTS.schema, [(1, "radio", None, 9.0)])
    merge.initialize_table(table, initial_df, PRODUCTS)
    for _ in range(2):
        merge.merge_catalog(table, updated_df)
        assert collect_rows(table.read()) == [
            (1, "radio", None, 9.0, "changed"),
            (2, "rake", None, 5.0, "retired"),
        ]
    merge.merge_catalog(table, initial_df)
    assert collect_rows(table.read(), "product_id", "merge_action") == [
        (1, "changed"),
        (2, "added"),
    ]


def test_writes_valid_lines_and_lines_without_id_as_side_outputs(spark, tmp_path):
    valid = order_line(1)
    excess_quantity = order_line(2, quantity=9, line_id=2)
    missing_id = order_line(3, line_id=None)
    data_dir = append_to_tables(
        tmp_path, order_items=[valid, valid, excess_quantity, missing_id]
    )
    assert collect_rows(
        order_line_validation(spark, data_dir, f"{data_dir}/out"), "order_id"
    ) == [(2,), (3,)]
    assert collect_rows(spark.read.parquet(f"{data_dir}/out/valid_order_lines")) == [
        valid,
        valid,
    ]
    assert collect_rows(
        current_order_lines(spark, data_dir, f"{data_dir}/out"), "order_id"
    ) == [(1,), (2,)]
    assert collect_rows(
        spark.read.parquet(f"{data_dir}/out/order_lines_without_id")
    ) == [missing_id]
