"""Column profiling: null counts, distinct counts, skew and value ranges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillbook.functions.money import sum_or_zero
from tillbook.operators.joins import union_by_name
from tillbook.session import small_tasks
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import ALL_TABLES, TableSpec, read_table

# Each unpivoted value is stored in the struct field (slot) for its type. Integers have their own
# slot because casting to double would lose precision and merge distinct large ids.
_SLOT_OF_TYPE = {
    "bigint": "whole",
    "int": "whole",
    "double": "fraction",
    "date": "day",
    "string": "text",
}
_TYPE_OF_SLOT = {
    "whole": "bigint",
    "fraction": "double",
    "day": "date",
    "text": "string",
}


def profile_tables(tables: dict[TableSpec, DataFrame]) -> DataFrame:
    """Return one row of exact counts and min/max values per column, from one scan of each table.

    Rows are unpivoted into cells, which are partially aggregated before the shuffle. Each task
    keeps one entry per distinct cell, so the aggregation uses small tasks to limit memory use.
    """
    qualified_columns = [
        (spec.name, column) for spec in tables for column in spec.columns
    ]
    column_indexes = {name: index for index, name in enumerate(qualified_columns)}
    cells = union_by_name(
        df.select(inline(_build_cell_array(spec, column_indexes)))
        for spec, df in tables.items()
    )
    value_counts = cells.groupBy("number", *_TYPE_OF_SLOT).agg(count("*").alias("rows"))
    # Add a placeholder per column so that columns of empty tables still appear in the output.
    placeholders = cells.sparkSession.range(
        len(qualified_columns), numPartitions=1
    ).toDF("number")

    numeric_value = coalesce(col("whole").cast("double"), "fraction")
    has_value = (
        numeric_value.isNotNull() | col("day").isNotNull() | col("text").isNotNull()
    )
    profile = (
        union_by_name([value_counts, placeholders])
        .groupBy("number")
        .agg(
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero(when(~has_value, col("rows"))).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            F.max(when(has_value, col("rows")).otherwise(0)).alias("top_count"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min("day").alias("min_date"),
            F.max("day").alias("max_date"),
        )
    )
    with small_tasks(
        cells.sparkSession, union_by_name(df.select() for df in tables.values()).count()
    ):
        profile = materialize(profile, "profile")
    table_names, column_names = (lit(list(names)) for names in zip(*qualified_columns))
    return profile.select(
        table_names[col("number")].alias("table_name"),
        column_names[col("number")].alias("column_name"),
        *profile.columns[1:],
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the five tables for nulls, distinct values, skew and range."""
    return profile_tables(
        {spec: read_table(spark, data_dir, spec) for spec in ALL_TABLES}
    )


def _build_cell_array(
    spec: TableSpec, column_indexes: dict[tuple[str, str], int]
) -> Column:
    def build_cell(column: str, data_type: str) -> Column:
        slots = (
            (col(column) if slot == _SLOT_OF_TYPE[data_type] else lit(None))
            .cast(slot_type)
            .alias(slot)
            for slot, slot_type in _TYPE_OF_SLOT.items()
        )
        return struct(lit(column_indexes[spec.name, column]).alias("number"), *slots)

    return array(
        *(build_cell(column, data_type) for column, data_type in spec.fields.items())
    )
