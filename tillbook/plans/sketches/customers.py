"""Approximate distinct customer counts using theta sketches.

A theta sketch retains the smallest hashes of a set, so it has a bounded size, is exact for small
sets, is unaffected by row order or duplicates, and supports both union and intersection.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from tillbook.functions.periods import month_label
from tillbook.operators.grains import aggregate_by_grains
from tillbook.operators.sales import build_category_sales, sale_month, sum_measures
from tillbook.sources.parquet import publish
from tillbook.sources.scratch import resolve_output_folder
from tillbook.sources.tables import ITEMS, ORDERS, PRODUCTS, read_table, read_tables

# A sketch of 2**n hashes has a standard error of 2**(-n/2): 0.8% for counts, and 0.4% for
# overlaps, which are differences and need higher precision.
COUNT_SKETCH_BITS = 14
OVERLAP_SKETCH_BITS = 16

SKETCH_GRAINS = {
    "month_category": ["sale_month", "category"],
    "month": ["sale_month"],
    "category": ["category"],
    "total": [],
}


def sketch_category_customers(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the sales line count and a ``customers`` theta sketch per month and category."""
    sketch = theta_sketch_agg("customer_id", COUNT_SKETCH_BITS).alias("customers")
    category_sketches = (
        build_category_sales(orders, items, products, [sale_month(), "customer_id"])
        .groupBy("month", "category")
        .agg(*sum_measures("line_count"), sketch)
    )
    return category_sketches.select(
        month_label("month").alias("sale_month"), *category_sketches.columns[1:]
    )


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Estimate unique customers at each of ``SKETCH_GRAINS`` from any subset of stored sketches."""
    customer_estimate = _estimate_distinct_count(
        theta_union_agg("customers", COUNT_SKETCH_BITS)
    )
    measures = [
        *sum_measures("line_count"),
        customer_estimate.alias("unique_customers"),
    ]
    return aggregate_by_grains(sketches, SKETCH_GRAINS, measures).select(
        "grain", "sale_month", "category", "line_count", "unique_customers"
    )


def estimate_store_overlaps(orders: DataFrame, num_buckets: int = 4) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of stores.

    Orders are aggregated to one sketch per store, which avoids a self-join on customer. The
    cross join of stores is split into ``num_buckets ** 2`` blocks that are computed in
    parallel, without broadcasting any sketches.
    """
    sketches = (
        orders.dropna(subset=["store_id", "customer_id"])
        .groupBy("store_id")
        .agg(theta_sketch_agg("customer_id", OVERLAP_SKETCH_BITS).alias("customers"))
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return sketches.select(
            col("store_id").alias(f"store_{suffix}"),
            col("customers").alias(f"customers_{suffix}"),
            pmod(F.hash("store_id"), lit(num_buckets)).alias(f"tile_{suffix}"),
            explode(lit(list(range(num_buckets)))).alias(f"tile_{other_suffix}"),
        )

    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("shuffle_hash"), ["tile_a", "tile_b"]
    )
    estimates = pairs.filter(col("store_a") < col("store_b")).select(
        "store_a",
        "store_b",
        _estimate_distinct_count(
            theta_union("customers_a", "customers_b", OVERLAP_SKETCH_BITS)
        ).alias("either"),
        _estimate_distinct_count(
            theta_intersection("customers_a", "customers_b")
        ).alias("both"),
    )
    return estimates.select(
        "store_a",
        "store_b",
        col("either").alias("either_customers"),
        least("both", "either").alias("shared_customers"),
    )


def approx_category_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a customer sketch per month and category, and estimate all subtotals from them."""
    sketches = sketch_category_customers(
        *read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS)
    )
    path = f"{resolve_output_folder(spark, output_dir)}/category_customer_sketches"
    return estimate_customers(publish(sketches, path))


def approx_store_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many customers each pair of stores shares."""
    return estimate_store_overlaps(read_table(spark, data_dir, ORDERS))


def _estimate_distinct_count(sketch: Column) -> Column:
    return theta_sketch_estimate(sketch).cast("bigint")
