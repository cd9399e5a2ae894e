"""Tests for the business rules of the three reports, on inputs small enough to verify by hand."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.build import (
    day,
    make_df,
    order_line,
    order,
    make_sales_dfs,
    make_store_series,
)
from tests.support.compare import assert_matches_sql, sort_rows, collect_rows
from tillbook.plans.reports import core
from tillbook.plans.reports.audit import audit_outputs, audit_reports
from tillbook.sources.tables import PRODUCTS


def test_ranking_leaves_gaps_after_ties_and_puts_nulls_last(spark):
    lines = [order_line(1, n, price) for n, price in enumerate([5.0, 5.0, 3.0, None])]
    report = core.top_products(*make_sales_dfs(spark, [order(1)], lines))
    assert collect_rows(report, "product_id", "revenue", "sales_rank") == [
        (0, 5.0, 1),
        (1, 5.0, 1),
        (2, 3.0, 3),
        (3, None, 4),
    ]


def test_keeps_all_products_tied_at_rank_cutoff(spark):
    prices = [*range(100, 109), 50, 50, 50, 49]
    lines = [order_line(1, n, price) for n, price in enumerate(prices)]
    report = core.top_products(*make_sales_dfs(spark, [order(1)], lines))
    assert [rank for (rank,) in collect_rows(report, "sales_rank")] == [
        *range(1, 10),
        10,
        10,
        10,
    ]


def test_sums_are_exact_and_discount_is_not_reapplied(spark):
    lines = [
        order_line(1, 1, 0.1, discount=0.3),
        order_line(1, 1, 0.2),
        order_line(1, 2, 0.3),
    ]
    report = core.top_products(*make_sales_dfs(spark, [order(1)], lines))
    assert collect_rows(report, "revenue", "sales_rank") == [(0.3, 1), (0.3, 1)]


def test_join_fans_out_duplicates_and_drops_unmatched_rows(spark):
    orders = [order(1), order(1), order(1, on=None), order(2), order(None)]
    lines = [
        order_line(1, quantity=2),
        order_line(1, quantity=2),
        order_line(3),
        order_line(None),
    ]
    report = core.top_products(*make_sales_dfs(spark, orders, lines))
    assert collect_rows(report) == [(None, 1, 4, 40.0, 1), (day(1), 1, 8, 80.0, 1)]


def test_counts_each_order_once_per_category(spark):
    products = make_df(
        spark, PRODUCTS.schema, [(1, "", "Audio", 1.0), (2, "", "Garden", 1.0)]
    )
    orders = [order(1, customer=7), order(2, customer=None)]
    lines = [
        order_line(1, 1),
        order_line(1, 1),
        order_line(1, 2, 4.0),
        order_line(2, 1, 0.01),
        order_line(2, 99),
    ]
    assert collect_rows(
        core.category_tickets(*make_sales_dfs(spark, orders, lines), products)
    ) == [
        ("2024-01", "Audio", 1, 2, 20.01, 10.01),
        ("2024-01", "Garden", 1, 1, 4.0, 4.0),
    ]


class TestStoreOutliers:
    SERIES = {
        "warm_up": {1: 10.0, 2: 11.0, 3: None, 4: 100.0},
        "level_then_low": {1: 10.0, 2: 10.0, 3: -500.0},
        "gap": {1: 10.0, 90: 20.0},
        "long": {1: 3010.0} | dict.fromkeys(range(2, 33), 10.0),
    }

    @pytest.fixture(scope="class")
    @classmethod
    def figures(cls, spark):
        tables = make_store_series(spark, dict(enumerate(cls.SERIES.values())))
        report = collect_rows(core.store_outliers(*tables))
        return {
            name: [row[3:] for row in report if row[0] == store]
            for store, name in enumerate(cls.SERIES)
        }

    def test_handles_warm_up_period_and_null_sales(self, figures):
        assert figures["warm_up"] == [
            (None, 0.0, False),
            (10.0, 0.0, True),
            (10.5, 0.71, False),
            (10.5, 0.71, True),
        ]

    def test_sales_at_or_below_mean_are_not_flagged(self, figures):
        assert [is_outlier for *_, is_outlier in figures["level_then_low"]] == [
            False,
            False,
            False,
        ]

    def test_trailing_window_counts_sale_days_not_calendar_days(self, figures):
        assert figures["gap"][1] == (10.0, 0.0, True)

    def test_trailing_window_covers_thirty_days(self, figures):
        assert [mean for mean, *_ in figures["long"][-2:]] == [110.0, 10.0]


def test_reports_handle_extreme_prices_and_keep_other_values_exact(spark):
    orders = [order(n, day(n)) for n in range(1, 36)]
    lines = [
        order_line(1, price=1e30),
        order_line(2, price=5e7, quantity=2**31 - 1),
        order_line(99, price=1e200),
    ]
    tables = make_sales_dfs(
        spark, orders, lines + [order_line(n, price=1.004999999) for n in range(3, 36)]
    )
    expected = [pytest.approx(1e30), pytest.approx(5e7 * (2**31 - 1)), *[1.0] * 33]
    assert [row[3] for row in collect_rows(core.top_products(*tables))] == expected
    daily_sales = collect_rows(core.store_outliers(*tables))
    assert [row[2] for row in daily_sales] == expected
    assert daily_sales[2][3:] == (
        pytest.approx(5e29),
        pytest.approx(1e30 / 2**0.5),
        False,
    )
    assert daily_sales[-1][3:] == (1.0, 0.0, False)
    tickets = core.category_tickets(
        *tables, make_df(spark, PRODUCTS.schema, [(1, "", "", 1.0)])
    )
    february, january = collect_rows(tickets, "revenue", "avg_ticket")
    assert february == (4.02, 1.01) and january == pytest.approx((1e30, 1e30 / 31))


@pytest.mark.usefixtures("many_partitions")
def test_published_files_are_globally_sorted(spark, awkward_dir, tmp_path):
    def read_report(name: str, *columns: str) -> list[tuple]:
        files = sorted(Path(tmp_path, name).glob("*.parquet"))
        assert len(files) > 1
        tables = (pq.read_table(file, columns=list(columns)) for file in files)
        return [tuple(row.values()) for table in tables for row in table.to_pylist()]

    audit_outputs(spark, awkward_dir, str(tmp_path))
    top_products = read_report(
        "top_products_daily", "sale_date", "sales_rank", "product_id"
    )
    assert top_products == sort_rows(top_products)
    store_days = read_report("store_sales_outliers", "store_id", "sale_date")
    assert store_days == sort_rows(store_days)
    tickets = read_report("month_category_ticket", "sale_month", "category")
    assert tickets == sorted(
        sort_rows(tickets), key=lambda row: row[0] or "", reverse=True
    )


def test_audit_summarizes_valid_reports_and_rejects_invalid_ones(
    spark, awkward_dir, tmp_path
):
    audit = audit_outputs(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        audit.drop("file_count", "byte_count"), awkward_dir, "report_totals"
    )
    for name, file_count, byte_count in collect_rows(
        audit, "report", "file_count", "byte_count"
    ):
        file_sizes = [
            file.stat().st_size for file in (tmp_path / name).glob("*.parquet")
        ]
        assert (file_count, byte_count) == (len(file_sizes), sum(file_sizes))

    # Deliberately corrupt one Parquet file.
    next((tmp_path / "store_sales_outliers").glob("*.parquet")).write_bytes(
        b"not Parquet"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|CANNOT_READ_FILE"):
        audit_reports(spark, str(tmp_path)).collect()
    (tmp_path / "top_products_daily" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="top_products_daily"):
        audit_reports(spark, str(tmp_path))
