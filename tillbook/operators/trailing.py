"""Trailing window statistics over the rows that precede each row of a series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lag, sequence

from tillbook.functions.moments import Moments
from tillbook.operators.ordering import with_global_row_number

HISTORY_LENGTH = 30
OUTLIER_DEVIATIONS = 2


def history_moments() -> Moments:
    """Return the moments added by ``with_trailing_moments`` or ``with_chunked_trailing_moments``."""
    return Moments.from_struct(col("history"))


def is_spike(value_col: str, num_stddevs: float = OUTLIER_DEVIATIONS) -> Column:
    """Flag values ``num_stddevs`` standard deviations above a trailing mean of two or more values."""
    return (history_moments().count >= 2) & history_moments().is_above(
        col(value_col), num_stddevs
    )


def with_trailing_moments(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    window_size: int,
) -> DataFrame:
    """Add ``history``: the moments of ``value_col`` over up to ``window_size`` preceding rows.

    Nulls count toward the window size but are excluded from the statistics. Each series is sorted
    in a single task, so use this only for bounded series, such as those with one row per day.
    """
    series_window = Window.partitionBy(*keys).orderBy(*order_by)
    cumulative_window = series_window.rowsBetween(Window.unboundedPreceding, 0)

    def lagged_moments(offset: int) -> Moments:
        return Moments.of(col(f"_back_{offset}"), add_up=lambda x: x)

    def rolling_sum(entering: Column, leaving: Column) -> Column:
        return F.sum(entering - leaving).over(cumulative_window)

    # Spark recomputes a sliding frame for every row. A cumulative sum of the values entering
    # the frame minus those leaving it costs the same for any window size.
    added = lagged_moments(1)
    removed = lagged_moments(window_size + 1)
    moments = Moments(
        rolling_sum(added.count, removed.count),
        rolling_sum(added.total, removed.total),
        rolling_sum(added.squares, removed.squares),
    )
    lagged = {
        f"_back_{offset}": lag(value_col, offset).over(series_window)
        for offset in (1, window_size + 1)
    }
    return df.withColumns(lagged).select(
        *df.columns, moments.to_struct().alias("history")
    )


def with_chunked_trailing_moments(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    window_size: int,
    stretch_rows: int = 10_000,
) -> DataFrame:
    """Apply ``with_trailing_moments`` in chunks to support series of any size.

    Series are split into chunks of at most ``stretch_rows``. The last rows of each chunk are
    copied into the next, so every row has its full trailing window.
    """
    stretch_rows = max(stretch_rows, window_size)
    position = col("_position")
    primary_chunk = floor(position / stretch_rows)
    chunk_ids = sequence(primary_chunk, floor((position + window_size) / stretch_rows))
    chunked = with_global_row_number(df, [*keys, *order_by], "_position").withColumn(
        "_stretch", explode(chunk_ids)
    )
    moments_df = with_trailing_moments(
        chunked, [*keys, "_stretch"], ["_position"], value_col, window_size
    )
    return moments_df.filter(col("_stretch") == primary_chunk).drop(
        "_position", "_stretch"
    )
