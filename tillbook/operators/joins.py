"""Null-safe join, broadcast and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left``.

    Also use this to join an aggregate back to rows with a hot key. Adaptive query execution
    splits a skewed partition only if both sides come directly from a shuffle. A plain join
    reuses the aggregate's partitioning, which prevents the split; a null-safe join doesn't.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose keys appear in ``right``, using null-safe equality.

    Spark cannot split a hot key on the right of a semi join, so that side is deduplicated first.
    """
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_semi")


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Count a materialized table of fixed-width rows and broadcast it if within ``max_rows``.

    A larger table is returned unchanged, for a shuffle join.
    """
    return broadcast(df) if df.count() <= max_rows else df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
