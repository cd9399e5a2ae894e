"""The join between orders and order lines that underlies all sales metrics.

A *sales line* is a pair of an order row and a line row with the same non-null ``order_id``.
Both tables contain duplicate ids, and every pair counts. The ``*_sales`` functions produce the
same totals without generating every pair: one or both sides are aggregated before the join, so
duplicates cause neither row fan-out nor task skew.

A side is broadcast only after its size has been checked. Otherwise Spark shuffles it and splits
skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    lit,
    octet_length,
    row_number,
    shiftright,
)

from tillbook.functions.money import (
    REVENUE_PARTS,
    line_cents,
    revenue_parts,
    sum_or_zero,
)
from tillbook.functions.periods import month_start
from tillbook.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    null_safe_semi_join,
)
from tillbook.sources.scratch import materialize

Keys = Sequence[Column | str]

# Revenue is in ``cents``, or in ``REVENUE_PARTS`` for lines from ``prepare_arbitrary_price_lines``.
MEASURES = ("line_count", "units", "cents", *REVENUE_PARTS)

# Up to this many order rows per id, joining lines directly is cheaper than pre-aggregating them.
_SKEW_THRESHOLD_ROWS = 8

_MASK_ROW_BYTES = 64
_MOST_MASK_BYTES = 64 * 2**20


def sale_date() -> Column:
    """Return the order grouping key for daily metrics."""
    return col("order_date").alias("sale_date")


def sale_month() -> Column:
    """Return the order grouping key for monthly metrics: the first day of the month."""
    return month_start("order_date").alias("month")


def sales_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per sales line, with the columns of both tables."""
    return items.drop("received_at").join(orders.drop("received_at"), "order_id")


def materialize_shared_join(
    orders: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ``sales_lines`` materialized for reuse, plus the orders and lines left unjoined.

    Heavily duplicated orders are left unjoined so each report can pre-aggregate by its own keys.
    ``items`` is computed only once; ``orders`` should already be materialized.
    """
    skewed_ids = materialize(_find_skewed_order_ids(orders), "resent-orders")
    if skewed_ids.isEmpty():
        unjoined = [orders.limit(0), items.limit(0)]
    else:
        id_lookup = broadcast_if_small(skewed_ids)
        tables = (orders, materialize(items, "lines"))
        unjoined = [df.join(id_lookup, "order_id", "left_semi") for df in tables]
        orders, items = (df.join(id_lookup, "order_id", "left_anti") for df in tables)
    return materialize(sales_lines(orders, items), "sales-lines", "zstd"), *unjoined


def aggregate_order_headers(
    orders: DataFrame, order_keys: Keys, *extras: Column
) -> DataFrame:
    """Group by non-null ``order_id`` and the keys, computing ``copies`` and any extra aggregates."""
    valid_orders = orders.filter(col("order_id").isNotNull())
    return valid_orders.groupBy("order_id", *order_keys).agg(
        count("*").alias("copies"), *extras
    )


def with_order_copies(
    lines: DataFrame, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``copies``: the number of order rows that have the line's ``order_id``."""
    return null_safe_join(lines, aggregate_order_headers(orders, []), ["order_id"], how)


def prepare_arbitrary_price_lines(items: DataFrame) -> DataFrame:
    """Add revenue parts to support sub-cent or very large prices. Sum with ``rounded_revenue``."""
    return items.select("*", *revenue_parts())


def select_line_measures(items: DataFrame, line_keys: Keys = ()) -> DataFrame:
    """Select each line's ``order_id``, keys and ``MEASURES``."""
    return items.select(
        "order_id",
        *line_keys,
        lit(1).alias("line_count"),
        col("quantity").alias("units"),
        *(
            REVENUE_PARTS
            if REVENUE_PARTS[0] in items.columns
            else [line_cents().alias("cents")]
        ),
    )


def weight_by_copies(joined: DataFrame) -> DataFrame:
    """Multiply the measures of lines joined to order headers by ``copies``, then drop ``copies``."""
    weighted = {
        name: col(name) * col("copies") for name in _get_measure_columns(joined)
    }
    return joined.withColumns(weighted).drop("copies")


def sum_measures(*measures: str) -> list[Column]:
    """Sum each measure, keeping its name. Nulls are ignored; an all-null group sums to null."""
    return [F.sum(measure).alias(measure) for measure in measures]


def count_distinct_orders() -> Column:
    return count_distinct("order_id").alias("order_count")


def count_distinct_customers() -> Column:
    return count_distinct("customer_id").alias("unique_customers")


def build_line_sales(
    orders: DataFrame,
    items: DataFrame,
    order_keys: Keys,
    line_keys: Keys = ("product_id",),
) -> DataFrame:
    """Build weighted sales lines with ``order_id``, the keys and the ``MEASURES``.

    Sum the measures over any grouping of the keys; do not count the rows.
    """
    lines = select_line_measures(items, line_keys)
    if not order_keys:
        return weight_by_copies(with_order_copies(lines, orders))
    skewed_ids = _find_skewed_order_ids(orders)
    if skewed_ids.isEmpty():
        headers = orders.select(
            "order_id", *order_keys, lit(1).cast("bigint").alias("copies")
        )
    else:
        lines = _aggregate_lines_for_orders(lines, skewed_ids)
        headers = aggregate_order_headers(orders, order_keys)
    return weight_by_copies(lines.join(headers, "order_id"))


def preaggregate_skewed_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Pre-aggregate the line measures of heavily duplicated orders to limit join fan-out."""
    skewed_ids = _find_skewed_order_ids(orders)
    return (
        lines
        if skewed_ids.isEmpty()
        else _aggregate_lines_for_orders(lines, skewed_ids)
    )


def build_preaggregated_sales(
    orders: DataFrame, items: DataFrame, order_keys: Keys, line_keys: Keys
) -> DataFrame:
    """Like ``build_line_sales``, but pre-aggregate each order's lines by low-cardinality keys.

    Each order row then matches few rows regardless of its line count, so orders need no aggregation.
    """
    aggregated_lines = _aggregate_lines(select_line_measures(items, line_keys))
    return aggregated_lines.join(orders.select("order_id", *order_keys), "order_id")


def build_category_sales(
    orders: DataFrame, items: DataFrame, products: DataFrame, order_keys: Keys
) -> DataFrame:
    """Build sales pre-aggregated by ``category``, excluding lines with unknown products."""
    return build_preaggregated_sales(
        orders, with_category(items, products), order_keys, ["category"]
    )


def order_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the order rows that have lines, each with its summed line ``MEASURES``.

    Lines are aggregated by order before the shuffle to reduce the amount of data shuffled.
    """
    per_order = _aggregate_lines(
        select_line_measures(items).filter(col("order_id").isNotNull())
    )
    return null_safe_join(orders, per_order, ["order_id"])


def aggregate_order_totals(
    orders: DataFrame, items: DataFrame, order_keys: Keys
) -> DataFrame:
    """Aggregate ``order_sales`` to one row per ``order_id`` and keys."""
    return weight_by_copies(
        order_sales(aggregate_order_headers(orders, order_keys), items)
    )


def filter_orders_with_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the order rows that match at least one of the given lines."""
    return null_safe_semi_join(
        orders, items.filter(col("order_id").isNotNull()), ["order_id"]
    )


def with_category(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's ``category``, dropping rows whose product is not in the catalog."""
    return rows.join(products.select("product_id", "category"), "product_id")


def with_listings(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Left join each row to every ``category`` of its product, with its catalog ``listings`` count.

    Both are null for an unknown product. All but one of a row's matches are flagged ``repeated``.
    The catalog is broadcast as bitmasks of 64 consecutive ids if those fit the size limit.
    """
    grouped = products.dropna(subset="product_id").groupBy("product_id", "category")
    category_rank = row_number().over(
        Window.partitionBy("product_id").orderBy("category")
    )
    catalog = grouped.agg(count("*").alias("listings")).withColumn(
        "repeated", category_rank > 1
    )

    block = shiftright("product_id", 6)
    bit = expr("shiftleft(1L, int(product_id & 63))")
    blocks = catalog.groupBy(block.alias("block"), "category", "listings", "repeated")
    masks = materialize(blocks.agg(bit_or(bit).alias("mask")), "catalog-masks")
    estimated_bytes = count("*") * _MASK_ROW_BYTES + sum_or_zero(
        octet_length("category")
    )
    if masks.agg(estimated_bytes).first()[0] <= _MOST_MASK_BYTES:
        join_condition = [block == col("block"), bit.bitwiseAND(col("mask")) != 0]
        joined = rows.join(broadcast(masks), join_condition, "left").drop(
            "block", "mask"
        )
    else:
        joined = rows.join(materialize(catalog, "catalog"), "product_id", "left")
    return joined.fillna(False, "repeated")


def _get_measure_columns(rows: DataFrame) -> list[str]:
    return [name for name in MEASURES if name in rows.columns]


def _find_skewed_order_ids(orders: DataFrame) -> DataFrame:
    counts = orders.filter(col("order_id").isNotNull()).groupBy("order_id").count()
    return counts.filter(col("count") > _SKEW_THRESHOLD_ROWS).select("order_id")


def _aggregate_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy(lines.drop(*MEASURES).columns).agg(
        *sum_measures(*_get_measure_columns(lines))
    )


def _aggregate_lines_for_orders(lines: DataFrame, order_ids: DataFrame) -> DataFrame:
    id_lookup = broadcast_if_small(materialize(order_ids, "resent-orders"))
    other_lines = lines.join(id_lookup, "order_id", "left_anti")
    return other_lines.unionByName(
        _aggregate_lines(lines.join(id_lookup, "order_id", "left_semi"))
    )
