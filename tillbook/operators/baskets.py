"""Exact product co-occurrence counts, without enumerating every pair in large baskets.

A basket is the set of products in one order. Only pairs with a support of at least ``m`` are
needed, which allows prefix filtering as in set-similarity joins (Chaudhuri, Ganti and Kaushik,
2006): each product is *excluded* from its ``m - 1`` largest bulk baskets during candidate
generation. Two products that share ``m`` baskets still co-occur in the smallest one, so no
frequent pair is lost. Excluded baskets are then checked for the candidate pairs only. An order
containing the entire catalog therefore generates no candidates, but is still fully counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillbook.operators.joins import null_safe_join
from tillbook.operators.ranking import limit_per_group
from tillbook.sources.scratch import materialize

PAIR_COLUMNS = ["product_a", "product_b"]

# An order with more lines than this is a bulk order, and is split into parts of about this size.
PART_SIZE = 32


class Baskets:
    """Market baskets built from order lines. Quantities, duplicates and null ids are ignored."""

    def __init__(self, items: DataFrame, min_orders: int, part_size: int = PART_SIZE):
        if min_orders < 2:
            raise ValueError(
                "with min_orders below 2, every pair of every basket would qualify"
            )
        self.min_orders = min_orders
        self._parts = _split_baskets(
            items.select("order_id", "product_id").dropna(), part_size
        )
        bulk_items = self._parts.filter(col("part_count") > 1).select(
            "order_id", "part_count", explode("products").alias("product_id")
        )
        self._bulk = materialize(bulk_items, "bulk-members")
        self._absences = _absences(self._bulk, min_orders - 1)
        in_prefix = ~array_contains("out", col("order_id"))
        prefix_items = self._bulk.join(self._absences, "product_id").filter(in_prefix)
        self._playing = _split_baskets(
            prefix_items.select("order_id", "product_id"), part_size
        )

    def count(self) -> int:
        """Return the number of baskets."""
        is_unsplit = col("part_count") == 1
        basket_count = count_if(is_unsplit) + count_distinct(
            when(~is_unsplit, col("order_id"))
        )
        return self._parts.agg(basket_count).first()[0]

    def supports(self) -> DataFrame:
        """Count the ``orders`` that contain each product."""
        products = self._parts.select(explode("products").alias("product_id"))
        return products.groupBy("product_id").agg(F.count("*").alias("orders"))

    def frequent_pairs(self) -> DataFrame:
        """Return pairs with a ``pair_orders`` count of at least ``min_orders``, smaller id first."""
        candidates = (
            self._meetings()
            .groupBy(PAIR_COLUMNS)
            .agg(F.count("*").alias("pair_orders"))
        )
        missed = (
            self._missed_meetings(candidates)
            .groupBy(PAIR_COLUMNS)
            .agg(F.count("*").alias("missed"))
        )
        total = col("pair_orders") + coalesce("missed", lit(0))
        pairs = null_safe_join(candidates, missed, PAIR_COLUMNS, "left").select(
            *PAIR_COLUMNS, total.alias("pair_orders")
        )
        return pairs.filter(col("pair_orders") >= self.min_orders)

    def with_supports(self, pairs: DataFrame) -> DataFrame:
        """Add ``orders_a`` and ``orders_b``, the support count of each product in a pair."""
        return join_both_products(pairs, self.supports())

    def holders(self, frequent_pairs: DataFrame) -> DataFrame:
        """Return one row per frequent pair and ``order_id`` that contains it."""
        prefix_matches = null_safe_join(
            self._meetings(), frequent_pairs, PAIR_COLUMNS, "left_semi"
        )
        return prefix_matches.unionByName(self._missed_meetings(frequent_pairs))

    def _meetings(self) -> DataFrame:
        """Generate each order's candidate pairs from the products that pass the prefix filter."""
        small_baskets = self._parts.filter(col("part_count") == 1)
        same_part_pairs = explode_pairs(
            small_baskets.unionByName(self._playing).select("order_id", "products")
        )
        return same_part_pairs.unionByName(_cross_part_pairs(self._playing))

    def _missed_meetings(self, pairs: DataFrame) -> DataFrame:
        """Find orders that contain a pair but where the prefix filter excluded either product."""
        excluded_orders = array_union("out_a", "out_b")
        missed = (
            join_both_products(pairs, self._absences)
            .filter(col("pair_orders") + size(excluded_orders) >= self.min_orders)
            .select(explode(excluded_orders).alias("order_id"), *PAIR_COLUMNS)
        )
        for product_col in PAIR_COLUMNS:
            bulk_items = self._bulk.select(
                "order_id", col("product_id").alias(product_col)
            )
            missed = null_safe_join(
                missed, bulk_items, ["order_id", product_col], "left_semi"
            )
        return missed


def join_both_products(pairs: DataFrame, product_df: DataFrame) -> DataFrame:
    """Join a table keyed by ``product_id`` to both sides, suffixing columns ``_a`` and ``_b``."""
    value_cols = [column for column in product_df.columns if column != "product_id"]
    for side in "ab":
        renames = {"product_id": f"product_{side}"} | {
            name: f"{name}_{side}" for name in value_cols
        }
        pairs = null_safe_join(
            pairs, product_df.withColumnsRenamed(renames), [f"product_{side}"]
        )
    return pairs


def explode_pairs(df: DataFrame) -> DataFrame:
    """Explode each row's short, sorted ``products`` array into one row per pair."""
    other_cols = [column for column in df.columns if column != "products"]
    exploded = df.select("*", posexplode("products").alias("at", "product_a"))
    later_products = F.slice("products", col("at") + 2, size("products"))
    return exploded.select(
        *other_cols, "product_a", explode(later_products).alias("product_b")
    )


def _split_baskets(items: DataFrame, part_size: int) -> DataFrame:
    """Collect each order's distinct products, hashed into enough parts to keep the arrays short."""
    bulk_orders = (
        items.groupBy("order_id")
        .agg(ceil(F.count("*") / part_size).alias("part_count"))
        .filter(col("part_count") > 1)
    )
    with_part_count = items.join(
        materialize(bulk_orders, "bulk"), "order_id", "left"
    ).fillna(1, "part_count")
    part = pmod(xxhash64("product_id"), col("part_count"))
    parts = with_part_count.groupBy("order_id", "part_count", part.alias("part")).agg(
        sort_array(collect_set("product_id")).alias("products")
    )
    return materialize(parts, "baskets")


def _absences(bulk_items: DataFrame, limit: int) -> DataFrame:
    """Collect into ``out`` each product's ``limit`` largest bulk baskets, which exclude it."""
    largest = limit_per_group(
        bulk_items, ["product_id"], [desc("part_count"), "order_id"], limit
    )
    exclusions = largest.groupBy("product_id").agg(
        collect_list("order_id").alias("out")
    )
    return materialize(exclusions, "absences")


def _cross_part_pairs(parts: DataFrame) -> DataFrame:
    """Generate pairs across an order's parts, using a separate join key for each pair of parts."""
    replicated = parts.withColumn(
        "partner", explode(sequence(lit(0), col("part_count") - 1))
    )
    join_keys = ["order_id", "low", "high"]
    lower = replicated.filter(col("part") < col("partner"))
    upper = replicated.filter(col("part") > col("partner"))
    left = lower.select("order_id", "part", "partner", "products").toDF(
        *join_keys, "ones"
    )
    right = upper.select("order_id", "partner", "part", "products").toDF(
        *join_keys, "others"
    )
    return (
        left.join(right, join_keys)
        .withColumn("one", explode("ones"))
        .withColumn("other", explode("others"))
        .select("order_id", least("one", "other"), greatest("one", "other"))
        .toDF("order_id", *PAIR_COLUMNS)
    )
