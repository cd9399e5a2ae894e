"""Tests that estimates meet their error bounds on inputs large enough to saturate the sketches."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from tests.support.build import day, make_df, generate_df, order
from tests.support.compare import fetch, sort_rows, collect_rows
from tillbook.plans.sketches import customers, distributions
from tillbook.sources.tables import ORDERS, PRODUCTS


def test_customer_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    expected = fetch(
        awkward_dir,
        """SELECT
               ['month_category', 'month', 'category', 'total'][grouping(sale_month, category) + 1],
               sale_month, category, count(*), count(DISTINCT customer_id)
           FROM category_lines GROUP BY CUBE (sale_month, category)""",
    )
    assert collect_rows(
        customers.approx_category_customers(spark, awkward_dir)
    ) == sort_rows(expected)


def test_customer_counts_are_within_five_percent_at_high_cardinality(spark):
    orders = generate_df(
        spark,
        120_000,
        order_id="id",
        customer_id="id % 90000",
        order_date="if(id < 60000, date'2024-01-01', date'2024-02-01')",
    )
    items = generate_df(
        spark, 120_000, order_id="id", product_id="1L", quantity="1", unit_price="1D"
    )
    products = make_df(spark, PRODUCTS.schema, [(1, "", "Audio", 1.0)])
    sketches = customers.sketch_category_customers(orders, items, products)
    estimates = customers.estimate_customers(sketches)
    for grain, estimate in collect_rows(estimates, "grain", "unique_customers"):
        assert estimate == pytest.approx(
            60_000 if "month" in grain else 90_000, rel=0.05
        )


def test_estimates_customer_overlap_for_large_small_and_disjoint_stores(spark):
    customers_by_store = {
        1: range(150_000),
        2: range(50_000, 250_000),
        3: range(5),
        4: range(-9, 0),
    }
    orders = make_df(
        spark, "store_id bigint, customer_id bigint", [(5, None), (None, 1)]
    )
    for store, ids in customers_by_store.items():
        orders = orders.union(spark.range(ids.start, ids.stop).select(lit(store), "id"))
    overlaps = collect_rows(customers.estimate_store_overlaps(orders))
    assert [row[:2] for row in overlaps] == list(combinations(customers_by_store, 2))
    for a, b, union_size, intersection_size in overlaps:
        customers_a = set(customers_by_store[a])
        customers_b = set(customers_by_store[b])
        assert union_size == pytest.approx(len(customers_a | customers_b), rel=0.05)
        assert intersection_size == pytest.approx(
            len(customers_a & customers_b), abs=0.02 * len(customers_a | customers_b)
        )


def test_ticket_percentile_rank_error_is_within_half_a_percent(spark, awkward_dir):
    groups = fetch(
        awkward_dir,
        """SELECT sale_month, category, list(ticket ORDER BY ticket) FROM (
               SELECT sale_month, category, sum(amount)::DOUBLE AS ticket FROM category_lines
               WHERE amount IS NOT NULL GROUP BY sale_month, category, order_id)
           GROUP BY ALL""",
    )
    tickets = {(month, category): values for month, category, values in groups}
    result = collect_rows(distributions.approx_ticket_percentiles(spark, awkward_dir))
    assert [row[:3] for row in result] == sort_rows(
        (*key, len(v)) for key, v in tickets.items()
    )
    for month, category, n, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                bisect_left(tickets[month, category], estimate)
                <= (quantile + 0.005) * n + 1
            )
            assert (
                bisect_right(tickets[month, category], estimate)
                >= (quantile - 0.005) * n - 1
            )


def test_frequent_products_exclude_long_tail(spark):
    product_id_expr = """CASE WHEN id % 1000 < 5 THEN -1 WHEN id % 10000 BETWEEN 10 AND 48 THEN -2
                      WHEN id % 1000 >= 700 THEN -3 WHEN id < 200000 THEN id END"""
    items = generate_df(spark, 200_000, order_id="1L", product_id=product_id_expr)
    orders = make_df(spark, ORDERS.schema, [order(1, on=None), order(2, day(1))])
    assert collect_rows(distributions.estimate_frequent_products(orders, items)) == [
        (None, -3, pytest.approx(60_000, abs=200), 200_000),
        (None, -1, pytest.approx(1_000, abs=200), 200_000),
    ]


def test_frequent_products_count_duplicate_orders_without_join_explosion(spark):
    """Order 1 has 100,000 duplicate headers and 100,000 lines; order 2 has one of each."""
    order_id_expr = "if(id = 0, 2L, 1L)"
    orders = generate_df(
        spark, 100_001, order_id=order_id_expr, order_date="date'2024-01-01'"
    )
    items = generate_df(
        spark, 100_001, order_id=order_id_expr, product_id="if(id % 2 = 0, 0L, id)"
    )
    assert collect_rows(distributions.estimate_frequent_products(orders, items)) == [
        ("2024-01", 0, 5 * 10**9 + 1, 10**10 + 1)
    ]


def test_frequent_products_are_empty_when_none_meets_threshold(spark):
    items = generate_df(spark, 50_000, order_id="if(id = 0, 2L, 1L)", product_id="id")
    orders = make_df(spark, ORDERS.schema, [order(1), order(2), order(2)])
    assert collect_rows(distributions.estimate_frequent_products(orders, items)) == []
