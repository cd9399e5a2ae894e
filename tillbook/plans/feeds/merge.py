"""Merge CSV deliveries into the stored orders, order lines and catalog.

Merges are idempotent: only rows that differ from the target are written, so merging the same
files again writes nothing. ``merge_action`` records the last action applied to each stored row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillbook.operators.versions import get_latest_versions
from tillbook.session import small_tasks
from tillbook.sources.csv_lines import check_headers, parse_lines
from tillbook.sources.parquet import publish
from tillbook.sources.scratch import materialize, resolve_output_folder
from tillbook.sources.stored_table import StoredTable, bucketed_table
from tillbook.sources.tables import (
    ORDERS,
    PRODUCTS,
    TableSpec,
    read_landed_lines,
    read_table,
)

# Columns that sort delivered lines by arrival order.
ARRIVAL_COLUMNS = ["received_at", "line_id"]


def validate_deliveries(
    lines: DataFrame, layout: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Split delivered lines into valid typed rows, with ``ARRIVAL_COLUMNS``, and rejected lines.

    A line is rejected if it has no key, or if its file has an invalid header, which would map
    fields to the wrong columns.
    """
    headers = check_headers(lines.filter(col("line_no") == 1), layout)
    header_statuses = materialize(headers.select("file_name", "status"), "headers")
    reason = when(~col("status").eqNullSafe("ok"), "wrong_header").when(
        col(layout.key).isNull(), f"no_{layout.key}"
    )
    error = when(reason.isNotNull(), struct(*lines.columns, reason.alias("reason")))
    parsed = parse_lines(lines.join(header_statuses, "file_name", "left"), layout)
    validated = materialize(
        parsed.select(*layout.columns, *ARRIVAL_COLUMNS, error.alias("fault")),
        "delivery",
    )
    is_valid = col("fault").isNull()
    return validated.filter(is_valid).drop("fault"), validated.filter(~is_valid).select(
        "fault.*"
    )


def deduplicate_by_arrival(df: DataFrame, layout: TableSpec) -> DataFrame:
    """Deduplicate validated rows, keeping the last version received for each key."""
    return get_latest_versions(df, layout, precedence=ARRIVAL_COLUMNS).select(
        layout.columns
    )


def initialize_table(table: StoredTable, df: DataFrame, layout: TableSpec) -> None:
    """Write the initial rows of the target table that deliveries will be merged into."""
    table.replace(df.select(*layout.columns, lit("unchanged").alias("merge_action")))


def merge_orders(
    table: StoredTable, updates: DataFrame, layout: TableSpec = ORDERS
) -> None:
    """Upsert new or changed orders or order lines, detecting changes with null-safe comparison."""

    def build_upsert_row(target: Column, source: Column) -> Column:
        action = when(target.isNull(), "inserted").when(
            target.dropFields("merge_action") != source, "updated"
        )
        return when(action.isNotNull(), source.withField("merge_action", action))

    table.upsert_differing(updates.select(layout.columns), build_upsert_row)


def merge_catalog(table: StoredTable, snapshot: DataFrame) -> None:
    """Merge a full snapshot into the catalog, soft-deleting missing products as retired."""
    target = table.read().select(
        "product_id", _value_struct(PRODUCTS).alias("stored"), "merge_action"
    )
    joined = target.join(
        _pack_values(snapshot, PRODUCTS, "delivered"), "product_id", "full"
    )
    is_active = coalesce(col("merge_action") != "retired", lit(False))
    action = (
        when(col("delivered").isNull(), when(is_active, "retired"))
        .when(~is_active, "added")
        .when(col("delivered") != col("stored"), "changed")
    )
    changes = joined.select(
        "product_id",
        coalesce("delivered", "stored").alias("merged"),
        action.alias("merge_action"),
    ).filter(col("merge_action").isNotNull())
    table.upsert(changes.select("product_id", "merged.*", "merge_action"))


def merge_order_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered order files into the table of current orders.

    The first run initializes that table with the latest version of every loaded order.
    """
    with small_tasks(spark):
        return merged_history(
            spark, data_dir, resolve_output_folder(spark, output_dir), ORDERS
        )


def merged_history(
    spark: SparkSession, data_dir: str, output_dir: str, layout: TableSpec
) -> DataFrame:
    """Merge all deliveries into the table of current orders or order lines and return it."""
    table = bucketed_table(spark, f"{output_dir}/merged_{layout.feed}", layout.key)
    if not table.exists():
        initialize_table(
            table,
            get_latest_versions(read_table(spark, data_dir, layout), layout),
            layout,
        )
    merge_orders(table, _ingest_delivery(spark, data_dir, output_dir, layout), layout)
    return table.read()


def merge_catalog_edition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a new snapshot into the stored catalog, marking added, changed and retired rows.

    The first run initializes the stored catalog from the loaded products, whose category and
    price are returned in the ``old_*`` columns.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    products = read_table(spark, data_dir, PRODUCTS)
    table = bucketed_table(spark, f"{output_dir}/merged_catalog", PRODUCTS.key)
    if not table.exists():
        initialize_table(table, products, PRODUCTS)
    merge_catalog(table, _ingest_delivery(spark, data_dir, output_dir, PRODUCTS))
    old_values = products.select(
        "product_id",
        col("category").alias("old_category"),
        col("list_price").alias("old_list_price"),
    )
    joined = table.read().join(old_values, "product_id", "left")
    return joined.select(
        *PRODUCTS.columns, "old_category", "old_list_price", "merge_action"
    )


def _ingest_delivery(
    spark: SparkSession, data_dir: str, output_dir: str, layout: TableSpec
) -> DataFrame:
    valid, rejected = validate_deliveries(
        read_landed_lines(spark, data_dir, layout), layout
    )
    publish(rejected, f"{output_dir}/{layout.feed}_set_aside")
    return deduplicate_by_arrival(valid, layout)


def _value_struct(layout: TableSpec) -> Column:
    """Pack the non-key columns into a struct, which makes comparisons null-safe."""
    return struct(*layout.columns[1:])


def _pack_values(df: DataFrame, layout: TableSpec, struct_name: str) -> DataFrame:
    return df.select(layout.key, _value_struct(layout).alias(struct_name))
