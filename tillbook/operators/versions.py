"""Choosing one version of rows that were sent more than once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillbook.sources.tables import TableSpec


def get_latest_versions(
    rows: DataFrame,
    layout: TableSpec,
    precedence: Sequence[str] = ("received_at",),
    extras: Sequence[Column] = (),
) -> DataFrame:
    """The winning row for each non-null key, beside any ``extras`` aggregated over its rows.

    The greatest ``precedence`` wins, then the greatest fields in layout order, null being
    lowest. Values of different rows are never mixed. Being an aggregate rather than a
    window, it thins out a much repeated key in every task before the shuffle.
    """
    fields = layout.columns[1:]
    winner = F.max(struct(*precedence, *fields)).alias("winner")
    latest = (
        rows.filter(col(layout.key).isNotNull())
        .groupBy(layout.key)
        .agg(winner, *extras)
    )
    values = [col("winner")[name].alias(name) for name in (*fields, *precedence)]
    return latest.select(layout.key, *values, *latest.columns[2:])
