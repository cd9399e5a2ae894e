"""Single-pass aggregation at several named grains, using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, grouping_id, when


def aggregate_by_grains(
    df: DataFrame, grains: Mapping[str, Sequence[str]], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate ``measures`` at each grain, returning one row per group present in the data.

    Keys outside a row's grain are null; the ``grain`` column distinguishes them from real nulls.
    """
    keys = list(dict.fromkeys(key for columns in grains.values() for key in columns))

    def get_grouping_id(columns: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in columns
        )

    labels = (
        when(grouping_id() == get_grouping_id(columns), name)
        for name, columns in grains.items()
    )
    grouped = df.groupingSets([list(columns) for columns in grains.values()], *keys)
    return grouped.agg(coalesce(*labels).alias("grain"), *measures)
