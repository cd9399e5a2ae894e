"""Detect delivered files and lines that permissive CSV parsing would load incorrectly."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillbook.operators.joins import union_by_name
from tillbook.session import run_concurrently
from tillbook.sources.csv_format import typed_columns
from tillbook.sources.csv_lines import check_headers, field_count, split_fields
from tillbook.sources.parquet import publish
from tillbook.sources.scratch import materialize, resolve_output_folder
from tillbook.sources.tables import (
    DELIVERED_TABLES,
    TableSpec,
    read_landed_lines,
    table_path,
)

_LINEAGE_COLUMNS = ["line_id", "file_name", "line_no", "line_text"]


def parse_and_validate_lines(
    lines: DataFrame, layout: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Split data lines into accepted typed rows and rejected lines with lineage and a reason.

    A line is rejected if it has the wrong number of fields, or a non-empty field that cannot be
    parsed. Accepted rows have the columns of the typed table. Parsing is expensive, so it is
    done once for both outputs.
    """
    expected_field_count = len(layout.columns)
    values = struct(
        *(value.alias(column) for column, value in typed_columns(layout).items())
    )
    unparseable_columns = (
        when((col(column) != "") & col("values")[column].isNull(), column)
        for column in layout.columns
    )
    reason = (
        when(col("field_count") < expected_field_count, "too_few_fields")
        .when(col("field_count") > expected_field_count, "too_many_fields")
        .when(col("bad_column").isNotNull(), "bad_value")
    )
    error = struct(
        *_LINEAGE_COLUMNS, "field_count", "bad_column", reason.alias("reason")
    )
    validated = materialize(
        split_fields(lines, layout)
        .withColumns({"values": values, "field_count": field_count()})
        .withColumn("bad_column", coalesce(*unparseable_columns))
        .select(
            "values.*", "received_at", when(reason.isNotNull(), error).alias("fault")
        ),
        "screened-lines",
    )
    accepted = validated.filter(col("fault").isNull()).select(layout.stored_columns)
    rejected = validated.filter(col("fault").isNotNull()).select(
        _source_table(layout), "fault.*"
    )
    return accepted, rejected


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files whose header does not match the declared schema."""
    return union_by_name(
        check_headers(read_landed_lines(spark, data_dir, layout), layout).select(
            _source_table(layout), "*"
        )
        for layout in DELIVERED_TABLES
    )


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid CSV lines into typed tables and quarantine the rest with a rejection reason."""
    output_dir = resolve_output_folder(spark, output_dir)

    def ingest_table(layout: TableSpec) -> DataFrame:
        accepted, rejected = parse_and_validate_lines(
            read_landed_lines(spark, data_dir, layout), layout
        )
        publish(accepted, table_path(f"{output_dir}/accepted", layout.name))
        return rejected

    rejected_dfs = run_concurrently(
        spark, (partial(ingest_table, layout) for layout in DELIVERED_TABLES)
    )
    return publish(union_by_name(rejected_dfs), f"{output_dir}/csv_quarantine")


def _source_table(layout: TableSpec) -> Column:
    return lit(layout.landing_table).alias("source_table")
