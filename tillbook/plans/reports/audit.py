"""Audit the published report outputs of a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rint

from tillbook.functions.money import amount, sum_or_zero
from tillbook.operators.joins import union_by_name
from tillbook.plans.reports.publishing import REPORTS, ReportSpec, publish_reports
from tillbook.sources.parquet import is_published
from tillbook.sources.scratch import resolve_output_folder
from tillbook.sources.tables import ITEMS, ORDERS, PRODUCTS, read_tables


def audit_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the row count, period range, total amount, file count and size of each report.

    Fails if a report is missing, incomplete or unreadable.
    """
    return union_by_name(
        _summarize_report(spark, report, report.path(output_dir)) for report in REPORTS
    )


def audit_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the three reports, then verify that they exist and are readable and complete."""
    output_dir = resolve_output_folder(spark, output_dir)
    publish_reports(*read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS), output_dir)
    return audit_reports(spark, output_dir)


def _summarize_report(spark: SparkSession, report: ReportSpec, path: str) -> DataFrame:
    if not is_published(spark, path):
        raise FileNotFoundError(f"no complete {report.name} report at {path}")
    report_rows = spark.read.parquet(path).select(
        lit(True).alias("is_row"),
        col(report.period).cast("string").alias("period"),
        rint(col(report.amount) * 100).alias("cents"),
    )
    file_sizes = spark.read.format("binaryFile").load(path).select("length")
    return union_by_name([report_rows, file_sizes]).agg(
        lit(report.name).alias("report"),
        count("is_row").alias("row_count"),
        (count("is_row") - count("period")).alias("undated_rows"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        amount(F.sum("cents")).alias("total_amount"),
        count("length").alias("file_count"),
        sum_or_zero("length").alias("byte_count"),
    )
