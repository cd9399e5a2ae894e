"""CSV export of the typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, length, lit

from tillbook.functions.money import sum_or_zero
from tillbook.operators.joins import union_by_name
from tillbook.sources.csv_files import read_csv, write_csv_tables
from tillbook.sources.scratch import resolve_output_folder
from tillbook.sources.tables import ALL_TABLES, TableSpec, read_table


def compute_control_totals(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute one row of control totals to detect lost, split, merged or trimmed fields."""
    null_count = sum(col(column).isNull().cast("int") for column in spec.columns)
    lengths = (coalesce(length(column), lit(0)) for column in spec.columns_of("string"))
    char_count = sum(lengths, lit(0))
    distinct_rows = df.groupBy(spec.columns).agg(count("*").alias("copies"))
    return distinct_rows.agg(
        lit(spec.name).alias("table_name"),
        lit(",".join(spec.columns)).alias("header_line"),
        sum_or_zero("copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        sum_or_zero(null_count * col("copies")).alias("null_fields"),
        sum_or_zero(char_count * col("copies")).alias("text_chars"),
    )


def export_tables_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five tables as CSV inputs for the batch job and return read-back control totals."""
    output_dir = resolve_output_folder(spark, output_dir)
    tables = {spec: read_table(spark, data_dir, spec) for spec in ALL_TABLES}
    write_csv_tables(spark, tables, output_dir)
    return union_by_name(
        compute_control_totals(
            read_csv(spark, output_dir, spec, check_header=True), spec
        )
        for spec in ALL_TABLES
    )
