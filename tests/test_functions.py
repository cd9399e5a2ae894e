"""Tests for exact arithmetic, using Python's ``fractions`` as the reference."""

import math
import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tests.support.build import make_df
from tests.support.compare import collect_rows
from tillbook.functions.moments import Moments
from tillbook.functions.money import (
    amount,
    divide_half_up,
    to_hundredths,
    revenue_parts,
    rounded_revenue,
)


def round_half_up(value: Fraction) -> int:
    return int(math.copysign(1, value)) * math.floor(abs(value) + Fraction(1, 2))


def test_cents_round_trip_through_double(spark):
    cents_df = spark.range(-100_000, 100_000).union(spark.range(10**14, 10**14 + 1000))
    prices_df = cents_df.withColumn("price", amount("id"))
    assert prices_df.filter(to_hundredths("price") != col("id")).isEmpty()


def test_revenue_is_summed_exactly_and_rounded_once(spark):
    rng = random.Random(4)
    prices = "1.1 1.005 -1.005 0.0025 0.00125 1.004999999 1.0049999999999 123456789.015".split()
    sales = [
        [(rng.randint(-4, 4), rng.choice(prices[:5])) for _ in range(4)]
        for _ in range(300)
    ] + [[(quantity, price)] for price in prices for quantity in (1, -1, 3, 1001)]
    sales += [[(1, "1e30"), (2, "0.07"), (-1, "1e30")], [(2**31 - 1, "0.000000001")]]
    lines = [
        (n, quantity, float(price))
        for n, sale in enumerate(sales)
        for quantity, price in sale
    ]
    grouped = make_df(spark, "n int, quantity int, unit_price double", lines).groupBy(
        "n"
    )
    expected = [
        round_half_up(sum(100 * quantity * Fraction(price) for quantity, price in sale))
        for sale in sales
    ]
    assert collect_rows(grouped.agg(rounded_revenue(*revenue_parts()))) == list(
        enumerate(expected)
    )


def test_division_rounds_halves_away_from_zero(spark):
    cases = [(cents, count) for cents in range(-9, 10) for count in range(1, 7)]
    cases += [(10**12 // 2 - 1, 10**12), (10**12 // 2, 10**12), (2**62 + 1, 2)]
    quotients_df = make_df(spark, "cents bigint, count bigint", cases).withColumn(
        "quotient", divide_half_up(col("cents"), col("count"))
    )
    assert collect_rows(quotients_df) == sorted(
        (a, b, round_half_up(Fraction(a, b))) for a, b in cases
    )


def test_moments_match_exact_arithmetic(spark):
    rng = random.Random(1)
    samples = [
        [rng.randint(-4, 4) for _ in range(rng.randint(2, 5))] for _ in range(300)
    ]
    # The first two standard deviations are exact rounding ties; the third sample's threshold is exactly 5.
    samples += [[0, 0, 0, 1], [0, 0, 0, 10**12 + 1], [-1, 1, 3]]
    values_df = make_df(
        spark, "n int, x bigint", [(n, x) for n, xs in enumerate(samples) for x in xs]
    )
    moments = Moments.of(col("x"))
    stats_df = values_df.groupBy("n").agg(
        moments.rounded_mean(),
        moments.rounded_stddev(),
        moments.is_above(lit(5), 2),
        moments.is_below(lit(-3), 1.5),
        moments.stddev(),
    )
    for n, *stats in collect_rows(stats_df):
        sample = [Fraction(x) for x in samples[n]]
        mean = statistics.mean(sample)
        variance = statistics.variance(sample)
        assert stats == [
            round_half_up(mean),
            (math.isqrt(math.floor(4 * variance)) + 1) // 2,
            5 > mean and (5 - mean) ** 2 > 4 * variance,
            -3 < mean and (mean + 3) ** 2 > Fraction(9, 4) * variance,
            pytest.approx(math.sqrt(variance)),
        ]
