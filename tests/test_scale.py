"""Scalability tests covering physical plans and data skew."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tests.support.build import day, make_df, generate_df
from tests.support.compare import collect_rows
from tillbook.operators.joins import null_safe_semi_join
from tillbook.operators.sales import (
    build_line_sales,
    order_sales,
    sale_date,
    with_category,
)
from tillbook.plans.quality.keys import resolve_master_accounts
from tillbook.plans.reports import core
from tillbook.plans.reports.publishing import (
    STORE_OUTLIERS,
    TOP_PRODUCTS,
    build_reports,
)
from tillbook.plans.sales.places import sales_rollup
from tillbook.session import temporary_settings
from tillbook.sources.tables import ITEMS, ORDERS, PRODUCTS, read_tables
from tillbook.streaming.matching import join_within_window

ROW_COUNT = 300_000
SKEWED_KEY_EXPR = "if(id % 3 = 0, 0, id)"


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Lower Spark's size thresholds so that small tables are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.leafNodeDefaultParallelism": "8",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def plans(spark, sample_dir, as_if_large, capsys) -> dict:
    """Return each report's formatted physical plan, including the sort used for publishing."""
    plan_by_report = {}
    tables = read_tables(spark, sample_dir, ORDERS, ITEMS, PRODUCTS)
    for report, df in build_reports(*tables).items():
        df.orderBy(report.order()).explain("formatted")
        plan_by_report[report] = capsys.readouterr().out
    return plan_by_report


def generate_orders(spark, order_id_expr: str):
    constant_columns = {"store_id": "1L", "order_date": "date'2024-01-01'"}
    return generate_df(
        spark,
        ROW_COUNT,
        order_id=order_id_expr,
        customer_id="xxhash64(id)",
        **constant_columns,
    )


def generate_lines(spark, order_id_expr: str, product_id_expr: str = "xxhash64(id)"):
    constant_columns = {"quantity": "1", "unit_price": "0.01D"}
    return generate_df(
        spark,
        ROW_COUNT,
        order_id=order_id_expr,
        product_id=product_id_expr,
        **constant_columns,
    )


def largest_task_share(df, payload_column: str) -> float:
    task_rows = df.selectExpr("spark_partition_id() AS task", payload_column).toArrow()
    partition_sizes = (
        task_rows.group_by("task")
        .aggregate([([], "count_all")])["count_all"]
        .to_pylist()
    )
    assert sum(partition_sizes) == ROW_COUNT
    return max(partition_sizes) / ROW_COUNT


def test_report_plans_avoid_python_udfs_unscalable_joins_and_single_partitions(plans):
    for plan in plans.values():
        assert not re.search(
            "Python|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
        )


def test_report_scans_prune_columns_and_push_down_filters(plans):
    for plan in plans.values():
        read_schemas = "".join(re.findall("ReadSchema: .*", plan))
        assert "unit_price" in read_schemas
        assert not re.search(
            "received_at|discount|payment_method|product_name", read_schemas
        )
        assert "PushedFilters: [IsNotNull(order_id)]" in plan


def test_top_products_are_pruned_before_the_shuffle(plans):
    assert re.search(r"rank\(.*\), 10, Partial", plans[TOP_PRODUCTS])


def test_store_report_shares_one_shuffle_for_window_and_sort(plans):
    assert plans[STORE_OUTLIERS].count("rangepartitioning") == 1
    assert not re.search(
        r"hashpartitioning\(store_id#\w+, \d+\)", plans[STORE_OUTLIERS]
    )


def test_rollup_avoids_expand_for_distinct_counts(spark, awkward_dir, capsys):
    sales_rollup(spark, awkward_dir).explain("formatted")
    assert "gid#" not in capsys.readouterr().out


@pytest.mark.usefixtures("as_if_large")
class TestHotKeys:
    @pytest.mark.parametrize("dated", [True, False])
    def test_lines_with_skewed_order_id_are_split_across_tasks(self, spark, dated):
        keys = [sale_date(), "customer_id"] if dated else []
        sales = build_line_sales(
            generate_orders(spark, "id"), generate_lines(spark, SKEWED_KEY_EXPR), keys
        )
        assert largest_task_share(sales, "product_id") < 0.1

    def test_lines_with_skewed_product_id_are_split_across_tasks(self, spark):
        products = generate_df(spark, ROW_COUNT, product_id="id", category="'Audio'")
        lines = with_category(
            generate_lines(spark, "xxhash64(id)", SKEWED_KEY_EXPR), products
        )
        assert largest_task_share(lines, "order_id") < 0.1

    def test_headers_with_skewed_order_id_are_split_across_tasks(self, spark):
        sales = order_sales(
            generate_orders(spark, SKEWED_KEY_EXPR), generate_lines(spark, "id")
        )
        assert largest_task_share(sales, "customer_id") < 0.1

    def test_semi_join_splits_key_skewed_on_both_sides(self, spark):
        orders = generate_orders(spark, SKEWED_KEY_EXPR)
        lines = generate_lines(spark, SKEWED_KEY_EXPR)
        assert (
            largest_task_share(
                null_safe_semi_join(orders, lines, ["order_id"]), "customer_id"
            )
            < 0.1
        )

    @pytest.mark.parametrize(("how", "sent_on"), [("inner", 2), ("left_anti", 20)])
    def test_windowed_join_splits_lines_with_skewed_order_id(self, spark, how, sent_on):
        def with_received_at(df, day_of_month: int):
            timestamp_expr = (
                f"make_timestamp_ntz(2024, 1, {day_of_month}, int(order_id % 24), 0, 0)"
            )
            return df.withColumn("received_at", expr(timestamp_expr))

        orders = with_received_at(generate_orders(spark, "id"), sent_on)
        lines = with_received_at(generate_lines(spark, SKEWED_KEY_EXPR), 1)
        assert (
            largest_task_share(join_within_window(orders, lines, how), "product_id")
            < 0.1
        )

    def test_accounts_with_skewed_email_are_split_across_tasks(self, spark):
        email_expr = f"concat({SKEWED_KEY_EXPR}, '@example.com')"
        accounts = resolve_master_accounts(
            generate_df(spark, ROW_COUNT, customer_id="xxhash64(id)", email=email_expr)
        )
        assert largest_task_share(accounts, "customer_id") < 0.1

    def test_counts_ten_billion_joined_rows_without_materializing_them(self, spark):
        """One order has 100,000 lines and 100,000 headers, each header with a distinct customer."""
        order_id_expr = "if(id % 3 = 0, 0L, null)"
        orders = generate_orders(spark, order_id_expr)
        lines = generate_lines(spark, order_id_expr, "id % 2")
        products = make_df(
            spark, PRODUCTS.schema, [(n, "", "Audio", 1.0) for n in (0, 1)]
        )
        assert collect_rows(core.top_products(orders, lines)) == [
            (day(1), product, 5 * 10**9, 5e7, 1) for product in (0, 1)
        ]
        assert collect_rows(core.category_tickets(orders, lines, products)) == [
            ("2024-01", "Audio", 100_000, 1, 1e8, 1e8)
        ]
        assert collect_rows(core.store_outliers(orders, lines), "day_sales") == [(1e8,)]

    def test_lines_of_multi_date_order_are_aggregated_before_join(self, spark):
        """The order's 100,000 headers span 366 dates, 125 stores and 100,000 customers."""
        orders = generate_orders(spark, SKEWED_KEY_EXPR).withColumns(
            {
                "order_date": expr("order_date + int(pmod(customer_id, 366))"),
                "store_id": expr("pmod(customer_id, 125)"),
            }
        )
        lines = generate_lines(spark, SKEWED_KEY_EXPR, "id % 2")
        sales = build_line_sales(orders, lines, ["store_id", sale_date()])
        counts = sales.groupBy(col("order_id") == 0).agg(
            count("*"), F.sum("line_count")
        )
        (_, *unskewed_counts), (_, skewed_row_count, skewed_line_count) = collect_rows(
            counts
        )
        assert unskewed_counts == [200_000, 200_000]
        assert skewed_row_count <= 2 * 366 * 125 and skewed_line_count == 10**10
