"""Compare distributed operators with brute-force results on data spanning many partitions."""

import random
from collections import Counter
from itertools import combinations

import numpy
import pytest
from pyspark.sql.functions import col, desc, floor

from tests.support.build import make_df
from tests.support.compare import sort_rows, collect_rows
from tillbook.operators.baskets import Baskets
from tillbook.operators.components import connected_components
from tillbook.operators.ordering import (
    assign_range_blocks,
    with_running_totals,
    with_global_row_number,
)
from tillbook.operators.ranking import (
    rank_distinct_values,
    percentile_from_distribution,
    compute_value_distribution,
    with_quantile_scores,
)
from tillbook.operators.trailing import with_chunked_trailing_moments

pytestmark = pytest.mark.usefixtures("many_partitions")

MEMBERS_SCHEMA = "order_id bigint, product_id bigint"


def make_skewed_values(count: int, seed: int) -> list[int]:
    """Generate values that span many range blocks, with a third sharing the same value."""
    rng = random.Random(seed)
    return [7 if n % 3 == 0 else rng.randint(-400_000, 400_000) for n in range(count)]


def test_global_row_numbers_are_consecutive_and_follow_sort_order(spark):
    values = make_skewed_values(500, 1)
    numbered = with_global_row_number(
        make_df(spark, "x bigint", zip(values)), [desc("x")], "position"
    )
    assert collect_rows(numbered, "position", "x") == list(
        enumerate(sorted(values, reverse=True), 1)
    )


def test_duplicate_rows_are_distributed_across_blocks(spark):
    duplicates = spark.range(8_000, numPartitions=8).select((col("id") % 1).alias("x"))
    block_sizes = collect_rows(
        assign_range_blocks(duplicates, ["x"]).groupBy("block").count(), "count"
    )
    assert max(block_sizes) <= (2_000,)


def test_running_totals_accumulate_across_blocks(spark):
    blocks = assign_range_blocks(spark.range(1, 301), ["id"])
    totals = with_running_totals(blocks, [], ["id"], {"id": col("id")})
    expected = [(n, n * (n + 1) // 2, 45_150) for n in range(1, 301)]
    assert collect_rows(totals, "id", "running_id", "total_id") == expected


def test_ranks_values_descending_within_each_group(spark):
    groups = {
        1: [*make_skewed_values(200, 2), None, None],
        None: make_skewed_values(50, 3),
    }
    df = make_df(
        spark, "g int, x bigint", [(g, x) for g, xs in groups.items() for x in xs]
    )
    expected = {
        (g, x, 1 + sum(y is not None and (x is None or y > x) for y in xs))
        for g, xs in groups.items()
        for x in xs
    }
    assert collect_rows(rank_distinct_values(df, ["g"], "x", "rank")) == sort_rows(
        expected
    )


def test_percentiles_use_linear_interpolation(spark):
    groups = [make_skewed_values(size, size) for size in (1, 2, 5, 101, 250)]
    df = make_df(
        spark, "g int, x bigint", [(g, x) for g, xs in enumerate(groups) for x in xs]
    )
    percents = [0, 25, 50, 95, 100]
    percentile_exprs = (
        percentile_from_distribution("x", percent) for percent in percents
    )
    result = (
        compute_value_distribution(df, ["g"], "x").groupBy("g").agg(*percentile_exprs)
    )
    for g, *percentiles in collect_rows(result):
        assert percentiles == pytest.approx(numpy.percentile(groups[g], percents))


def test_quantile_scores_reflect_fraction_of_lower_values(spark):
    values = make_skewed_values(103, 4)
    scored = with_quantile_scores(
        make_df(spark, "x bigint", zip(values)), {"s": col("x")}, 5
    )
    assert collect_rows(scored) == sorted(
        (x, 1 + 5 * sum(y < x for y in values) // 103) for x in values
    )


def test_trailing_window_spans_chunk_boundaries(spark):
    series = {
        1: [*make_skewed_values(90, 5), None, 4],
        2: [3],
        None: make_skewed_values(20, 6),
    }
    points = [(key, t, x) for key, xs in series.items() for t, x in enumerate(xs)]
    result = with_chunked_trailing_moments(
        make_df(spark, "key int, t int, x bigint", points),
        ["key"],
        ["t"],
        "x",
        5,
        stretch_rows=7,
    )
    expected = []
    for key, t, _ in points:
        window = [x for x in series[key][max(0, t - 5) : t] if x is not None]
        expected.append(
            (key, t, (len(window), sum(window), sum(x * x for x in window)))
        )
    assert collect_rows(result, "key", "t", "history") == sort_rows(expected)


def test_connected_components_of_long_chain_star_and_cycles(spark):
    chain = [(n, n + 1) for n in range(100, 160)]
    star = [(n, 999) for n in range(200, 250)]
    edges = make_df(
        spark, "a bigint, b bigint", [*chain, *star, (5, 5), (-1, 1), (1, -1)]
    )
    assert collect_rows(connected_components(edges)) == sorted(
        [(n, 100, 61) for n in range(100, 161)]
        + [(n, 200, 51) for n in [*range(200, 250), 999]]
        + [(5, 5, 1), (-1, -1, 2), (1, -1, 2)]
    )


@pytest.mark.parametrize("min_orders", [2, 5])
def test_frequent_pairs_are_exact_when_most_baskets_are_bulk(spark, min_orders):
    rng = random.Random(min_orders)
    orders = [
        rng.choices(range(40), k=rng.choice([1, 3, 4, 5, 9, 30])) for _ in range(40)
    ]
    members = [
        (n, product) for n, products in enumerate(orders) for product in products
    ]
    baskets = Baskets(
        make_df(spark, MEMBERS_SCHEMA, [*members, (None, 1), (99, None)]), min_orders, 4
    )
    itemsets = [sorted(set(products)) for products in orders]
    order_pairs = [
        (n, *pair)
        for n, products in enumerate(itemsets)
        for pair in combinations(products, 2)
    ]
    pair_counts = Counter(row[1:] for row in order_pairs)
    expected_pairs = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_orders
    )

    assert baskets.count() == 40
    assert collect_rows(baskets.frequent_pairs()) == expected_pairs
    pairs = make_df(
        spark, "product_a bigint, product_b bigint, pair_orders bigint", expected_pairs
    )
    matching_orders = collect_rows(
        baskets.holders(pairs), "order_id", "product_a", "product_b"
    )
    assert matching_orders == [
        row for row in order_pairs if pair_counts[row[1:]] >= min_orders
    ]


def test_full_catalog_orders_are_counted_without_enumerating_all_pairs(spark):
    full_catalog_orders = spark.range(200_000).select(
        col("id") % 2, floor(col("id") / 2)
    )
    members = make_df(spark, MEMBERS_SCHEMA, [(7, 10), (7, 90_000)]).union(
        full_catalog_orders
    )
    assert collect_rows(Baskets(members, 3).frequent_pairs()) == [(10, 90_000, 3)]
