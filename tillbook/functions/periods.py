"""Calendar keys that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    trunc,
    year,
)

# Default as-of date for reports: the last day of the ingested year.
REPORT_DATE = date(2024, 12, 31)


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month, a cheaper shuffle and grouping key than its label."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one each month, including across year boundaries."""
    return year(date_col) * 12 + month(date_col)


def hour_start(timestamp_col: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    parts = [extract(timestamp_col) for extract in (year, month, dayofmonth, hour)]
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def utc_timestamp_literal(text: str | None) -> Column:
    """Build a literal comparable to ``received_at``; a Python datetime would be read as local time."""
    return lit(text).cast("timestamp_ntz")


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to exact seconds since the Unix epoch."""
    elapsed = col(timestamp_col) - utc_timestamp_literal("1970-01-01")
    return elapsed.cast("decimal(18,6)")
