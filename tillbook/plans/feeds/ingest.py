"""Ingestion of CSV feeds into typed rows.

Parsing is permissive so that one bad field cannot fail a nightly load: fields are mapped by
position; missing, empty or unparseable values become null; extra fields are dropped; and the
row is kept. ``screening`` reports the errors that permissive parsing would hide.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.session import apply_join_defaults
from tillbook.sources.csv_files import (
    csv_path,
    has_csv,
    has_line_breaks,
    land_lines,
    raw_lines,
    read_csv,
)
from tillbook.sources.csv_lines import check_headers, parse_lines
from tillbook.sources.scratch import create_scratch_folder
from tillbook.sources.tables import (
    ITEMS,
    ORDERS,
    PRODUCTS,
    TableSpec,
    read_landed_lines,
)


def read_csv_feed(
    spark: SparkSession, data_dir: str, spec: TableSpec, check_header: bool = False
) -> DataFrame:
    """Read a table's CSV feed with its declared schema, skipping each file's header.

    Reads ``FEED.csv`` if it exists in ``data_dir``, and otherwise falls back to the raw lines
    landed in ``FEED_csv.parquet``. With ``check_header``, a mismatched header raises an error.
    """
    path = csv_path(data_dir, spec)
    if not has_csv(spark, data_dir, spec):
        lines = read_landed_lines(spark, data_dir, spec)
    elif has_line_breaks(spark, path):
        return read_csv(spark, data_dir, spec, check_header)
    else:
        text_df = apply_join_defaults(spark).read.text(path, recursiveFileLookup=True)
        lines = land_lines(
            raw_lines(text_df, spec), create_scratch_folder(spark, "landing")
        )
    if check_header:
        invalid_header = (
            check_headers(lines, spec).filter(col("status") != "ok").first()
        )
        if invalid_header:
            raise ValueError(
                f"{invalid_header.file_name} lacks the header {','.join(spec.columns)}"
            )
    return parse_lines(lines, spec).select(spec.columns)


def ingest_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product CSV files into typed rows, keeping malformed rows with nulls."""
    return read_csv_feed(spark, data_dir, PRODUCTS)


def ingest_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order CSV files into typed rows, keeping malformed rows with nulls."""
    return read_csv_feed(spark, data_dir, ORDERS)


def ingest_order_items_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order line CSV files into typed rows, keeping malformed rows with nulls."""
    return read_csv_feed(spark, data_dir, ITEMS)
