"""Mean, sample standard deviation and outlier tests computed from exact integer sums."""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, sqrt, struct, try_divide

from tillbook.functions.money import INTEGER_DECIMAL_TYPE, divide_half_up


@dataclass(frozen=True, eq=False)
class Moments:
    """The count, sum and sum of squares of a sample, as columns."""

    count: Column
    total: Column
    squares: Column

    @classmethod
    def of(cls, value: Column, add_up: Callable[[Column], Column] = F.sum) -> "Moments":
        """Compute the moments of non-null values, using ``add_up`` as the group or window sum."""
        decimal_value = value.cast(INTEGER_DECIMAL_TYPE)
        terms = (value.isNotNull().cast("int"), value, decimal_value * decimal_value)
        return cls(*(coalesce(add_up(term), lit(0)) for term in terms))

    @classmethod
    def from_struct(cls, struct_col: Column) -> "Moments":
        return cls(struct_col["count"], struct_col["total"], struct_col["squares"])

    def to_struct(self) -> Column:
        return struct(
            self.count.alias("count"),
            self.total.alias("total"),
            self.squares.alias("squares"),
        )

    def mean(self) -> Column:
        """Return the unrounded mean, or null for an empty sample."""
        return try_divide(self.total.cast("double"), self.count)

    def stddev(self) -> Column:
        """Return the unrounded sample standard deviation, or 0 for fewer than two values."""
        variance = try_divide(
            self._scatter().cast("double"), self.count * (self.count - 1)
        )
        return coalesce(sqrt(variance), lit(0.0))

    def rounded_mean(self) -> Column:
        return divide_half_up(self.total, self.count)

    def rounded_stddev(self) -> Column:
        """Round the standard deviation half up to an integer, comparing squares to stay exact."""
        stddev_floor = floor(self.stddev()).cast(INTEGER_DECIMAL_TYPE)
        twice_midpoint = 2 * stddev_floor + 1
        rounds_up = 4 * self._scatter() >= twice_midpoint * twice_midpoint * (
            self.count * (self.count - 1)
        )
        return stddev_floor + (rounds_up & (self.count > 1)).cast("int")

    def is_above(self, value: Column, num_stddevs: float) -> Column:
        """Test ``value > mean + num_stddevs * stddev`` using exact arithmetic."""
        return self._exceeds(
            value.cast(INTEGER_DECIMAL_TYPE) * self.count - self.total, num_stddevs
        )

    def is_below(self, value: Column, num_stddevs: float) -> Column:
        """Test ``value < mean - num_stddevs * stddev`` using exact arithmetic."""
        return self._exceeds(
            self.total - value.cast(INTEGER_DECIMAL_TYPE) * self.count, num_stddevs
        )

    def _exceeds(self, scaled_diff: Column, num_stddevs: float) -> Column:
        """Test ``scaled_diff / count > num_stddevs * stddev`` without square roots or division."""
        threshold_sq = Fraction(str(num_stddevs)) ** 2
        observed = (
            scaled_diff * scaled_diff * ((self.count - 1) * threshold_sq.denominator)
        )
        return (scaled_diff > 0) & (
            observed > self._scatter() * (self.count * threshold_sq.numerator)
        )

    def _scatter(self) -> Column:
        """Return the sample variance times ``count * (count - 1)``, which is an integer."""
        total = self.total.cast(INTEGER_DECIMAL_TYPE)
        return self.count * self.squares - total * total
