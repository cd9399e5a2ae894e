"""Frequent itemset mining to find candidate product bundles.

Itemsets grow one product at a time, as in Eclat (Zaki, 2000). Each row holds an order, a frequent
prefix (``stem``) it contains, and its products that extend the prefix to a frequent itemset.
MLlib's FP-growth is not used because it collects each basket into one row and the list of all
frequent products on the driver.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    when,
)

from tillbook.functions.money import safe_divide
from tillbook.operators.baskets import (
    PAIR_COLUMNS,
    Baskets,
    join_both_products,
    explode_pairs,
)
from tillbook.operators.joins import null_safe_join, union_by_name
from tillbook.plans.baskets.affinity import count_partners
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import ITEMS, read_table


def find_frequent_itemsets(items: DataFrame, min_orders: int = 10) -> DataFrame:
    """Find all itemsets of two or more products that occur in at least ``min_orders`` baskets."""
    baskets = Baskets(items, min_orders)
    pairs = materialize(baskets.frequent_pairs(), "pairs")
    itemset_dfs = [
        pairs.select(
            array(*PAIR_COLUMNS).alias("products"), col("pair_orders").alias("count")
        )
    ]
    prefixes = _group_extensions_by_prefix(_orient_pairs_by_degree(baskets, pairs))
    while not prefixes.isEmpty():
        candidates = explode_pairs(prefixes).select(
            "order_id",
            array_append("stem", col("product_a")).alias("stem"),
            col("product_b").alias("last"),
        )
        frequent = (
            candidates.groupBy("stem", "last")
            .count()
            .filter(col("count") >= min_orders)
        )
        frequent = materialize(frequent, "sets")
        itemset = array_append("stem", col("last"))
        itemset_dfs.append(frequent.select(itemset.alias("products"), "count"))
        prefixes = _group_extensions_by_prefix(
            null_safe_join(candidates, frequent, ["stem", "last"], "left_semi")
        )
    return union_by_name(itemset_dfs).select(
        array_join(sort_array("products").cast("array<string>"), ",").alias(
            "product_set"
        ),
        size("products").alias("set_size"),
        col("count").alias("order_count"),
        safe_divide("count", lit(baskets.count())).alias("support"),
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of products, of any size, that are often bought in one order."""
    return find_frequent_itemsets(read_table(spark, data_dir, ITEMS))


def _orient_pairs_by_degree(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Orient each order's frequent pairs so that the lower-degree product is the prefix.

    This bounds the extensions per prefix by the square root of twice the number of
    frequent pairs, regardless of basket size or product popularity.
    """
    order_pairs = join_both_products(baskets.holders(pairs), count_partners(pairs))
    a_is_prefix = col("partners_a") <= col("partners_b")
    oriented = when(a_is_prefix, array(*PAIR_COLUMNS)).otherwise(
        array(*reversed(PAIR_COLUMNS))
    )
    return order_pairs.select(
        "order_id", F.slice(oriented, 1, 1).alias("stem"), oriented[1].alias("last")
    )


def _group_extensions_by_prefix(extensions: DataFrame) -> DataFrame:
    """Collect extensions per order and prefix, keeping groups with the two or more needed to grow."""
    prefixes = extensions.groupBy("order_id", "stem").agg(
        sort_array(collect_list("last")).alias("products")
    )
    return materialize(prefixes.filter(size("products") > 1), "stems")
