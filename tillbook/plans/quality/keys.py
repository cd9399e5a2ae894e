"""Referential integrity checks and customer account deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tillbook.functions.money import sum_or_zero
from tillbook.functions.text import normalize_text
from tillbook.operators.joins import null_safe_join, union_by_name
from tillbook.sources.parquet import publish
from tillbook.sources.scratch import resolve_output_folder
from tillbook.sources.tables import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    read_table,
    read_tables,
)


def check_foreign_keys(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Count source rows with zero, one or multiple matches for each star schema relationship."""
    return union_by_name(
        [
            check_foreign_key(
                items, orders, "order_id", "item_order", reverse_name="order_item"
            ),
            check_foreign_key(items, products, "product_id", "item_product"),
            check_foreign_key(orders, customers, "customer_id", "order_customer"),
            check_foreign_key(orders, stores, "store_id", "order_store"),
        ]
    )


def check_foreign_key(
    source: DataFrame,
    target: DataFrame,
    key: str,
    name: str,
    reverse_name: str | None = None,
) -> DataFrame:
    """Return a row of match counts for a foreign key, plus its reverse if ``reverse_name`` is set.

    Both sides are counted per key in a single aggregation, avoiding a join and any row fan-out.
    """
    tagged_keys = union_by_name(
        df.select(key, lit(True).alias(side))
        for side, df in (("source", source), ("target", target))
    )
    key_counts = tagged_keys.groupBy(key).agg(
        *(count(side).alias(side) for side in ("source", "target"))
    )
    count_structs = [_foreign_key_counts(name, key, col("source"), col("target"))]
    if reverse_name:
        count_structs.append(
            _foreign_key_counts(reverse_name, key, col("target"), col("source"))
        )
    return key_counts.agg(array(*count_structs).alias("links")).select(inline("links"))


def resolve_master_accounts(customers: DataFrame) -> DataFrame:
    """Map each account to the lowest id with the same email, ignoring case and surrounding spaces."""
    email_key = when(col("email").contains("@"), normalize_text("email"))
    accounts = customers.select("customer_id", email_key.alias("email_key"))
    accounts_with_email = accounts.filter(col("email_key").isNotNull())
    email_groups = accounts_with_email.groupBy("email_key").agg(
        F.min("customer_id").alias("master_id"), count("*").alias("group_size")
    )
    accounts_without_email = accounts.filter(col("email_key").isNull()).withColumns(
        {"master_id": col("customer_id"), "group_size": lit(1)}
    )
    return null_safe_join(accounts_with_email, email_groups, ["email_key"]).unionByName(
        accounts_without_email
    )


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and dangling keys that would drop or fan out rows in report joins."""
    return check_foreign_keys(
        *read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS, STORES, CUSTOMERS)
    )


def duplicate_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a mapping from customer accounts that share an email address to one master account."""
    mapping = resolve_master_accounts(read_table(spark, data_dir, CUSTOMERS))
    return publish(
        mapping, f"{resolve_output_folder(spark, output_dir)}/master_accounts"
    )


def _foreign_key_counts(
    name: str, key: str, source_count: Column, target_count: Column
) -> Column:
    has_key = col(key).isNotNull()
    is_dangling = has_key & (target_count == 0)

    def count_source_rows(condition: Column) -> Column:
        return sum_or_zero(when(condition, source_count))

    return struct(
        lit(name).alias("link"),
        sum_or_zero(source_count).alias("source_rows"),
        count_source_rows(~has_key).alias("null_rows"),
        count_source_rows(is_dangling).alias("dangling_rows"),
        count_if(is_dangling).alias("dangling_keys"),
        count_source_rows(has_key & (target_count == 1)).alias("single_rows"),
        count_source_rows(has_key & (target_count > 1)).alias("multiple_rows"),
    )
