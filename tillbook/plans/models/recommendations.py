"""Product recommendations based on popularity and item-to-item affinity."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
)

from tillbook.operators.baskets import Baskets
from tillbook.operators.joins import null_safe_join, union_by_name, null_safe_semi_join
from tillbook.operators.ordering import with_global_row_number
from tillbook.operators.ranking import limit_per_group
from tillbook.operators.sales import aggregate_order_headers
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import ITEMS, ORDERS, read_tables

CUTOFF = date(2024, 10, 1)

# Minimum co-occurrence count and affinity for one product to be related to another. There is no
# cap on the number of related products per product.
MIN_SHARED_ORDERS = 3
MIN_AFFINITY = 0.05
# Added to basket counts to down-weight chance co-occurrences of rare products.
_AFFINITY_SHRINKAGE = 10
# Page size used to search the popularity ranking for products a customer has not purchased.
_PAGE_SIZE = 64
_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]


def recommend(
    orders: DataFrame, items: DataFrame, cutoff: date = CUTOFF, top_n: int = 10
) -> DataFrame:
    """Return the top unpurchased products for each customer with a purchase before the cutoff.

    The score estimates purchase probability: the product's share of all buyers plus its highest
    affinity from any related product the customer has purchased. Unpurchased best sellers are
    always candidates, so the result is the exact top ``top_n`` across all products. A customer
    gets fewer rows only if too few unpurchased products remain.
    """
    prior_orders = orders.dropna(subset="customer_id").filter(
        col("order_date") < lit(cutoff)
    )
    headers = aggregate_order_headers(prior_orders, ["customer_id"]).drop("copies")
    order_products = items.select("order_id", "product_id").dropna().distinct()
    order_products = materialize(
        null_safe_semi_join(order_products, headers, ["order_id"]), "contents"
    )
    purchases = null_safe_join(order_products, headers, ["order_id"])
    (customer_products, popularity), affinities = run_concurrently(
        orders.sparkSession,
        [
            partial(_compute_ownership_and_popularity, purchases),
            partial(_compute_item_affinities, order_products),
        ],
    )
    buyer_shares = popularity.select(col("product_id").alias("companion"), "share")
    affinity_candidates = customer_products.join(
        affinities.join(buyer_shares, "companion"), "product_id"
    ).select(
        "customer_id",
        col("companion").alias("product_id"),
        (col("share") + col("pull")).alias("score"),
    )
    unpurchased = affinity_candidates.join(
        customer_products, _CUSTOMER_PRODUCT_KEYS, "left_anti"
    )
    candidates = (
        union_by_name(
            [
                unpurchased,
                _find_unpurchased_best_sellers(customer_products, popularity, top_n),
            ]
        )
        .groupBy(_CUSTOMER_PRODUCT_KEYS)
        .agg(F.max("score").alias("score"))
    )
    recommendations = limit_per_group(
        candidates, ["customer_id"], [desc("score"), "product_id"], top_n
    )
    return recommendations.select("customer_id", "place", "product_id", "score")


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten previously unpurchased products to each buyer."""
    return recommend(*read_tables(spark, data_dir, ORDERS, ITEMS), cutoff)


def _compute_ownership_and_popularity(
    purchases: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return distinct customer-product pairs and each product's ``position`` by buyer ``share``."""
    customer_products = materialize(
        purchases.select(_CUSTOMER_PRODUCT_KEYS).distinct(), "owned"
    )
    buyer_count = max(customer_products.select("customer_id").distinct().count(), 1)
    buyer_shares = customer_products.groupBy("product_id").agg(
        (count("*") / buyer_count).alias("share")
    )
    return customer_products, with_global_row_number(
        buyer_shares, [desc("share"), "product_id"], "position"
    )


def _compute_item_affinities(contents: DataFrame) -> DataFrame:
    """Compute affinity (``pull``): how much one product raises another's probability in a basket."""
    baskets = Baskets(contents, MIN_SHARED_ORDERS)
    basket_count = max(baskets.count(), 1)
    directed_pairs = [
        struct(
            col(f"product_{source}").alias("product_id"),
            col(f"product_{target}").alias("companion"),
            (
                (col("pair_orders") - 1)
                / (col(f"orders_{source}") + _AFFINITY_SHRINKAGE)
                - col(f"orders_{target}") / basket_count
            ).alias("pull"),
        )
        for source, target in ("ab", "ba")
    ]
    pairs = baskets.with_supports(baskets.frequent_pairs())
    affinities = pairs.select(inline(array(*directed_pairs))).filter(
        col("pull") >= MIN_AFFINITY
    )
    return materialize(affinities, "companions")


def _find_unpurchased_best_sellers(
    customer_products: DataFrame, popularity: DataFrame, top_n: int
) -> DataFrame:
    """Return at least the ``top_n`` unpurchased best sellers per customer, scored by buyer share.

    For a customer with n purchased products, searching the first n + ``top_n`` positions suffices.
    """
    page = floor((col("position") - 1) / _PAGE_SIZE).alias("page")
    purchased_positions = (
        customer_products.join(popularity, "product_id")
        .groupBy("customer_id", page)
        .agg(collect_list("position").alias("taken"))
    )
    last_page = floor((col("count") + top_n - 1) / _PAGE_SIZE)
    customer_pages = (
        customer_products.groupBy("customer_id")
        .count()
        .select("customer_id", explode(sequence(lit(0), last_page)).alias("page"))
    )
    positions = sequence(col("page") * _PAGE_SIZE + 1, (col("page") + 1) * _PAGE_SIZE)
    unpurchased_positions = F.slice(
        coalesce(array_except(positions, "taken"), positions), 1, top_n
    )
    return (
        customer_pages.join(purchased_positions, ["customer_id", "page"], "left")
        .select("customer_id", explode(unpurchased_positions).alias("position"))
        .join(popularity, "position")
        .select(*_CUSTOMER_PRODUCT_KEYS, col("share").alias("score"))
    )
