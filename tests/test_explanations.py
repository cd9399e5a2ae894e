"""Tests for the diagnostic queries, using cases small enough to verify by hand."""

from datetime import date, datetime

import pytest

from tests.support.build import (
    LOADED_AT,
    day,
    make_df,
    order_line,
    order,
    make_sales_dfs,
    make_store_series,
)
from tests.support.compare import collect_rows
from tillbook.plans.customers.refunds import match_refunds
from tillbook.plans.feeds.prices import build_price_history
from tillbook.plans.products.availability import detect_sales_gaps
from tillbook.plans.sales.bridge import build_revenue_bridge
from tillbook.plans.stores.like_for_like import compute_like_for_like_growth
from tillbook.plans.stores.outliers import find_flags_changed_by_deduplication
from tillbook.sources.tables import PRODUCTS


def test_revenue_bridge_splits_change_into_volume_price_gain_and_loss(spark):
    january_lines = [order_line(1, 1, 10.0, quantity=4), order_line(1, 2, 7.0)]
    february_lines = [order_line(2, 1, 9.0, quantity=6), order_line(2, 3, 5.0)]
    sales_dfs = make_sales_dfs(
        spark, [order(1, day(1)), order(2, day(32))], january_lines + february_lines
    )
    products_df = make_df(
        spark, PRODUCTS.schema, [(n, "", None, 10.0) for n in (1, 2, 3)]
    )
    assert collect_rows(build_revenue_bridge(*sales_dfs, products_df)) == [
        (None, "2024-01", 0.0, 0.0, 0.0, 47.0, 0.0, 47.0),
        (None, "2024-02", 47.0, 20.0, -6.0, 5.0, 7.0, 59.0),
    ]


def test_revenue_bridge_reports_lost_revenue_when_category_stops_selling(spark):
    orders = [order(n, day(day_number)) for n, day_number in enumerate([1, 32, 92])]
    lines = [
        order_line(0, 1, 100.0),
        order_line(0, 2, 5.0),
        order_line(1, 2, 5.0),
        order_line(2, 2, 8.0),
    ]
    products_df = make_df(
        spark, PRODUCTS.schema, [(1, "", "Audio", 1.0), (2, "", "Garden", 1.0)]
    )
    bridge_df = build_revenue_bridge(*make_sales_dfs(spark, orders, lines), products_df)
    assert collect_rows(
        bridge_df, "category", "sale_month", "gained_revenue", "lost_revenue", "revenue"
    ) == [
        ("Audio", "2024-01", 100.0, 0.0, 100.0),
        ("Audio", "2024-02", 0.0, 100.0, 0.0),
        ("Garden", "2024-01", 5.0, 0.0, 5.0),
        ("Garden", "2024-02", 0.0, 0.0, 5.0),
        ("Garden", "2024-03", 0.0, 5.0, 0.0),
        ("Garden", "2024-04", 8.0, 0.0, 8.0),
    ]


def test_refund_is_covered_only_by_unreturned_prior_purchases(spark):
    transactions = [
        (1, 1, -1),
        (1, 2, 3),
        (1, 5, -2),
        (1, 6, -1),
        (1, 7, -4),
        (1, 8, 1),
        (1, 9, -1),
    ]
    transactions += [(2, 5, -1), (None, 5, -1)]
    orders = [
        order(n, day(day_number), customer=customer)
        for n, (customer, day_number, _) in enumerate(transactions)
    ]
    lines = [
        order_line(n, quantity=quantity)
        for n, (*_, quantity) in enumerate(transactions)
    ]
    assert collect_rows(
        match_refunds(*make_sales_dfs(spark, orders, lines)).drop("product_id")
    ) == [
        (1, day(1), 1, 10.0, None, "never_bought"),
        (1, day(5), 2, 20.0, day(2), "covered"),
        (1, day(6), 1, 10.0, day(2), "covered"),
        (1, day(7), 4, 40.0, day(2), "more_than_bought"),
        (1, day(9), 1, 10.0, day(8), "covered"),
        (2, day(5), 1, 10.0, None, "never_bought"),
    ]


def test_price_period_ends_on_price_change_or_product_retirement(spark):
    products_df = make_df(spark, PRODUCTS.schema, [(1, "", "", 9.0), (3, "", "", 4.0)])
    price_updates = [
        (1, 9.0, 3),
        (1, 7.0, 10),
        (1, 8.0, 10),
        (1, None, 17),
        (2, None, 3),
    ]
    updates_df = make_df(
        spark,
        "product_id bigint, list_price double, received_at timestamp_ntz, line_id bigint",
        [
            (*row, datetime(2025, 1, day_of_month), n)
            for n, (*row, day_of_month) in enumerate(price_updates)
        ],
    )
    assert collect_rows(
        build_price_history(products_df, updates_df),
        "product_id",
        "valid_from",
        "valid_to",
    ) == [
        (1, None, date(2025, 1, 10)),
        (1, date(2025, 1, 10), date(2025, 1, 17)),
        (1, date(2025, 1, 17), None),
        (2, date(2025, 1, 3), None),
        (3, None, date(2025, 1, 3)),
    ]


def test_sales_gap_detection_ignores_chain_wide_closures(spark):
    open_days = [n for n in range(1, 81) if not 50 <= n < 70]
    lines = [order_line(n, 1) for n in open_days] + [
        order_line(n, 2) for n in open_days if not 10 <= n < 40
    ]
    gaps_df = detect_sales_gaps(
        *make_sales_dfs(spark, [order(n, day(n)) for n in open_days], lines)
    )
    expected_lost_sales = pytest.approx(15), pytest.approx(150)
    assert collect_rows(gaps_df) == [
        (2, day(10), day(39), 30, *expected_lost_sales, False, "stockout")
    ]


def test_long_ongoing_and_thin_history_gaps_are_labelled_not_dropped(spark):
    all_days = range(1, 367)
    sale_days = {
        1: all_days,
        2: [*range(1, 100), *range(220, 367)],
        3: range(1, 326),
        4: range(1, 6),
    }
    lines = [
        order_line(n, product) for product, days in sale_days.items() for n in days
    ]
    gaps_df = detect_sales_gaps(
        *make_sales_dfs(spark, [order(n, day(n)) for n in all_days], lines)
    )
    assert collect_rows(
        gaps_df, "product_id", "first_date", "day_count", "ongoing", "kind"
    ) == [
        (2, day(100), 120, False, "long_absence"),
        (3, day(326), 41, True, "stockout"),
        (4, day(6), 361, True, "thin_history"),
    ]


def test_like_for_like_growth_compares_only_days_traded_in_prior_year(spark):
    series = {
        1: {1: 10.0, 2: 30.0, 3: None, 365: 12.505, 367: 7.0, 368: 99.0},
        2: {365: 5.0},
    }
    assert collect_rows(
        compute_like_for_like_growth(*make_store_series(spark, series))
    ) == [
        (1, "2024-01", 40.0, 0, 0.0, 0.0, None),
        (1, "2024-12", 12.51, 1, 12.51, 10.0, pytest.approx(0.251)),
        (1, "2025-01", 106.0, 1, 7.0, 0.0, None),
        (2, "2024-12", 5.0, 0, 0.0, 0.0, None),
    ]


def test_duplicate_orders_cause_false_positive_and_mask_next_outlier(spark):
    orders = [order(n, day(n)) for n in (1, 2, 3, 4)]
    duplicates = [order(3, day(3), at=LOADED_AT.replace(day=9))] * 4
    lines = [
        order_line(n, price=20.0 if n == 4 else 10.0, line_id=n) for n in (1, 2, 3, 4)
    ]
    assert collect_rows(
        find_flags_changed_by_deduplication(
            *make_sales_dfs(spark, orders + duplicates, lines)
        )
    ) == [
        (1, day(3), 50.0, 10.0, "false_alarm"),
        (1, day(4), 20.0, 20.0, "hidden_peak"),
    ]
