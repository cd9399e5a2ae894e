"""Validation, renumbering and deduplication of order lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat_ws, count, lit, when

from tillbook.functions.money import amount, divide_half_up, to_hundredths
from tillbook.operators.joins import null_safe_join
from tillbook.operators.ordering import with_global_row_number
from tillbook.operators.versions import get_latest_versions
from tillbook.sources.parquet import publish_all
from tillbook.sources.scratch import resolve_output_folder
from tillbook.sources.tables import ITEMS, PRODUCTS, read_table, read_tables

# Maps each rule name to (column, min, max). Bounds are inclusive, and the minimum price is the
# lowest list price at the maximum discount.
VALID_RANGES = {
    "bad_quantity": ("quantity", 1, 5),
    "bad_price": ("unit_price", 6.5, 500),
    "bad_discount": ("discount", 0, 0.35),
}


def find_mispriced_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Find lines that are over half a cent off the discounted list price or cannot be checked."""
    # Cents times percent gives hundredths of a cent, which keeps the net price an exact integer.
    net_price = to_hundredths("list_price") * (100 - to_hundredths("discount"))
    price_diff = to_hundredths("unit_price") * 100 - net_price
    status = (
        when(col("listed").isNull(), "unknown_product")
        .when(price_diff.isNull(), "incomplete")
        .when(price_diff > 50, "overcharged")
        .when(price_diff < -50, "undercharged")
    )
    catalog = products.select("product_id", "list_price", lit(True).alias("listed"))
    checked_lines = items.join(catalog, "product_id", "left").select(
        *ITEMS.columns,
        "list_price",
        amount(divide_half_up(net_price, lit(100))).alias("expected_price"),
        status.alias("status"),
    )
    return checked_lines.filter(col("status").isNotNull())


def validate_lines(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into valid and invalid rows, listing all rule violations in ``reasons``."""
    id_checks = [
        col(column).isNotNull()
        for column in ("order_item_id", "order_id", "product_id")
    ]
    rules = {"missing_id": id_checks[0] & id_checks[1] & id_checks[2]} | {
        rule: col(column).between(low, high)
        for rule, (column, low, high) in VALID_RANGES.items()
    }
    checked_lines = items.withColumn("reasons", _format_rule_violations(rules))
    is_valid = col("reasons") == ""
    return checked_lines.filter(is_valid).drop("reasons"), checked_lines.filter(
        ~is_valid
    )


def number_lines(items: DataFrame) -> DataFrame:
    """Assign 1-based global and per-order row numbers, sorted by order id and the other columns."""
    sort_keys = [
        "order_id",
        *(column for column in ITEMS.columns if column != "order_id"),
    ]
    sort_order = [asc_nulls_last(column) for column in sort_keys]
    numbered = with_global_row_number(
        items.select(ITEMS.columns), sort_order, "line_seq"
    )
    order_offsets = numbered.groupBy("order_id").agg(
        F.min("line_seq").alias("first_seq")
    )
    line_in_order = when(
        col("order_id").isNotNull(), col("line_seq") - col("first_seq") + 1
    )
    return null_safe_join(numbered, order_offsets, ["order_id"]).select(
        "line_seq", line_in_order.alias("line_in_order"), *ITEMS.columns
    )


def get_latest_lines(items: DataFrame) -> DataFrame:
    """Return the latest version of each line, with its delivery and distinct version counts."""
    versions = items.groupBy(ITEMS.columns).agg(
        F.max("received_at").alias("received_at"), count("*").alias("copies")
    )
    count_exprs = [
        F.sum("copies").alias("delivery_count"),
        count("*").alias("version_count"),
    ]
    return get_latest_versions(versions, ITEMS, extras=count_exprs)


def net_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order lines whose price does not match the catalog or cannot be checked."""
    return find_mispriced_lines(*read_tables(spark, data_dir, ITEMS, PRODUCTS))


def order_line_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid order lines and quarantine invalid ones with their rule violations."""
    output_dir = resolve_output_folder(spark, output_dir)
    valid_lines, invalid_lines = validate_lines(read_table(spark, data_dir, ITEMS))
    outputs = {
        f"{output_dir}/order_line_quarantine": invalid_lines,
        f"{output_dir}/valid_order_lines": valid_lines,
    }
    return publish_all(spark, outputs)[0].drop("received_at")


def renumber_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order line a gapless global sequence number and a position within its order."""
    return number_lines(read_table(spark, data_dir, ITEMS))


def current_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each order line and quarantine rows with a null id."""
    output_dir = resolve_output_folder(spark, output_dir)
    items = read_table(spark, data_dir, ITEMS)
    outputs = {
        f"{output_dir}/current_order_lines": get_latest_lines(items),
        f"{output_dir}/order_lines_without_id": items.filter(col(ITEMS.key).isNull()),
    }
    return publish_all(spark, outputs)[0]


def _format_rule_violations(rules: dict[str, Column]) -> Column:
    violations = (
        when(~condition.eqNullSafe(True), rule) for rule, condition in rules.items()
    )
    return concat_ws(",", *violations)
