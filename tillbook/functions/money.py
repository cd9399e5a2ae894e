"""Exact money arithmetic.

Amounts are summed as integers and converted to currency units only in the final result. Fractional
floating-point sums are order-dependent, which would make ranks and outlier flags nondeterministic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    rint,
    try_divide,
    try_mod,
    when,
)

INTEGER_DECIMAL_TYPE = "decimal(38,0)"
REVENUE_PARTS = ("whole_cents", "nanocents")

# A double represents every integer exactly up to 2**53, about nine times this threshold.
LARGE_CENTS_THRESHOLD = 1e15
_NANOCENTS_PER_CENT = 10**9
_PRECISE_PRICE_TYPE = "decimal(36,20)"


def to_hundredths(column: str) -> Column:
    """Scale a double with at most two decimals to a bigint: prices to cents, rates to percent."""
    return rint(col(column) * 100).cast("bigint")


def line_cents() -> Column:
    """Return an ingested line's revenue in cents. The unit price is already net of the discount."""
    return col("quantity") * to_hundredths("unit_price")


def revenue_parts() -> list[Column]:
    """Split a line's revenue into ``REVENUE_PARTS``, for prices of any precision or magnitude.

    Both parts are doubles, which avoid overflow and sum integers exactly in any order.
    ``nanocents`` holds the sub-cent remainder and is integral for prices with up to 11 decimals. It
    also holds very large amounts, which would cause precision loss if summed with ordinary lines.
    """
    price = col("unit_price")
    quantity = col("quantity")
    price_cents = rint(price * 100)
    is_large = F.abs(quantity * price_cents) >= LARGE_CENTS_THRESHOLD
    remainder = price.cast(_PRECISE_PRICE_TYPE) - (price_cents / 100).cast(
        _PRECISE_PRICE_TYPE
    )
    has_remainder = (price_cents / 100 != price) & (
        F.abs(price_cents) < LARGE_CENTS_THRESHOLD
    )
    remainder_nanocents = (
        remainder.cast("decimal(20,20)") * expr(f"{100 * _NANOCENTS_PER_CENT}BD")
    ).cast("double")
    return [
        (quantity * when(is_large, 0.0).otherwise(price_cents)).alias("whole_cents"),
        (
            quantity
            * when(is_large, price_cents * _NANOCENTS_PER_CENT).when(
                has_remainder, remainder_nanocents
            )
        ).alias("nanocents"),
    ]


def rounded_revenue(
    whole_cents: Column | str = "whole_cents", nanocents: Column | str = "nanocents"
) -> Column:
    """Sum ``revenue_parts`` into whole ``cents``, rounding once with ties away from zero."""
    total_nanocents = sum_or_zero(nanocents)
    carry = rint(total_nanocents / _NANOCENTS_PER_CENT)
    cents = F.sum(whole_cents) + carry
    twice_remainder = (
        2 * (total_nanocents - carry * _NANOCENTS_PER_CENT) / _NANOCENTS_PER_CENT
    )
    rounds_away_from_zero = (F.abs(twice_remainder) == 1) & (
        cents * twice_remainder >= 0
    )
    return (cents + when(rounds_away_from_zero, twice_remainder).otherwise(0)).alias(
        "cents"
    )


def amount(cents: Column | str) -> Column:
    """Convert cents to the nearest double in currency units."""
    return try_divide(cents, lit(100)).cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding. Return null if either operand is null or the denominator is zero."""
    return try_divide(numerator, denominator).cast("double")


def sum_or_zero(values: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(values), lit(0))


def divide_half_up(
    cents: Column, count: Column, data_type: str = INTEGER_DECIMAL_TYPE
) -> Column:
    """Divide whole cents by a count, rounding half away from zero. Return null if the count is 0.

    Rounding is based on the remainder, since double rounding of the quotient can be a cent off.
    """
    remainder = try_mod(cents, count)
    quotient = try_divide((cents - remainder).cast(data_type), count)
    carry = (
        when(2 * remainder >= count, 1).when(2 * remainder <= -count, -1).otherwise(0)
    )
    return quotient.cast(data_type) + carry
