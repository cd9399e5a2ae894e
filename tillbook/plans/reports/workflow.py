"""End-to-end workflow: generate synthetic inputs, run the batch job and audit its reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.operators.joins import union_by_name
from tillbook.operators.sales import sale_date
from tillbook.plans.feeds.generate import Chain, infer_generator_config, write_dataset
from tillbook.plans.reports.audit import audit_reports
from tillbook.plans.reports.job import run_job
from tillbook.sources.scratch import resolve_output_folder

_LINE_ONLY_COLUMNS = [
    "order_item_id",
    "order_id",
    "customer_id",
    "quantity",
    "unit_price",
]


def run_workflow(spark: SparkSession, output_dir: str, chain: Chain) -> DataFrame:
    """Generate a dataset, run the batch job on its files and print an audit of the reports.

    Overwrites ``raw`` (inputs) and ``analytics`` (reports) under ``output_dir``. A missing or
    unreadable report raises an error. Returns all stored order lines and report rows, with each
    row's source in the ``dataset`` column.
    """
    raw_dir = f"{output_dir}/raw"
    analytics_dir = f"{output_dir}/analytics"
    write_dataset(spark, raw_dir, chain)
    reports, input_lines = run_job(
        spark, raw_dir, analytics_dir, line_columns=["order_item_id"]
    )
    reports = reports.withColumnRenamed("report", "dataset")
    audit_reports(spark, analytics_dir).show(truncate=False)
    lines = input_lines.select(
        lit("order_items").alias("dataset"),
        *_LINE_ONLY_COLUMNS,
        sale_date(),
        "product_id",
        "category",
        "store_id",
    )
    return union_by_name([lines, reports]).select(
        "dataset", *_LINE_ONLY_COLUMNS, *reports.columns[1:]
    )


def generate_run_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = Chain.seed,
) -> DataFrame:
    """Generate synthetic CSV inputs sized like the real data, run the batch job and audit it."""
    return run_workflow(
        spark,
        resolve_output_folder(spark, output_dir),
        infer_generator_config(spark, data_dir, seed),
    )
