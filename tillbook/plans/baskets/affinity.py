"""Product pair affinity and product families based on basket co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, explode, lit

from tillbook.functions.money import safe_divide
from tillbook.operators.baskets import PAIR_COLUMNS, Baskets
from tillbook.operators.components import connected_components
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import ITEMS, read_table

MIN_PAIR_ORDERS = 3


def compute_pair_affinity(
    items: DataFrame, min_orders: int = MIN_PAIR_ORDERS
) -> DataFrame:
    """Compute lift and confidence in both directions for pairs in at least ``min_orders`` baskets."""
    baskets = Baskets(items, min_orders)
    confidence_ab = safe_divide("pair_orders", "orders_a")
    return baskets.with_supports(baskets.frequent_pairs()).withColumns(
        {
            "confidence_ab": confidence_ab,
            "confidence_ba": safe_divide("pair_orders", "orders_b"),
            "lift": confidence_ab * baskets.count() / col("orders_b"),
        }
    )


def find_product_families(
    items: DataFrame, min_orders: int = MIN_PAIR_ORDERS, min_jaccard_percent: int = 2
) -> DataFrame:
    """Assign each sold product a family: its connected component, labeled by the smallest id.

    Two products are linked if they share at least ``min_orders`` baskets and their Jaccard similarity
    is at least ``min_jaccard_percent``. The latter keeps a best seller from linking to everything.
    """
    baskets = Baskets(items, min_orders)
    union_count = col("orders_a") + col("orders_b") - col("pair_orders")
    pairs = baskets.with_supports(baskets.frequent_pairs())
    strong_pairs = pairs.filter(
        col("pair_orders") * 100 >= union_count * min_jaccard_percent
    )
    edges = materialize(strong_pairs.select(PAIR_COLUMNS), "links")
    families = connected_components(edges).withColumnRenamed("node", "product_id")
    return (
        baskets.supports()
        .join(families, "product_id", "left")
        .join(count_partners(edges), "product_id", "left")
        .select(
            "product_id",
            coalesce("component", "product_id").alias("family_id"),
            coalesce("component_size", lit(1)).alias("family_size"),
            coalesce("partners", lit(0)).alias("link_count"),
        )
    )


def count_partners(pairs: DataFrame) -> DataFrame:
    """Return each product's degree in the graph of pairs as ``partners``."""
    endpoints = pairs.select(explode(array(*PAIR_COLUMNS)).alias("product_id"))
    return endpoints.groupBy("product_id").agg(count("*").alias("partners"))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are bought together, with confidence and lift."""
    return compute_pair_affinity(read_table(spark, data_dir, ITEMS))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families connected by strong co-purchase links."""
    return find_product_families(read_table(spark, data_dir, ITEMS))
