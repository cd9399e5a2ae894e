"""Synthetic retail data generation at any scale, for load tests and demos.

Every value is derived from a hash of the seed, column name and row id. Unlike ``rand``, this
is deterministic across partitionings and task retries, and it lets an order line compute
its product's price without a join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from tillbook.functions.money import amount
from tillbook.operators.ordering import with_running_totals
from tillbook.operators.sales import sales_lines
from tillbook.session import run_concurrently, compute_task_count
from tillbook.sources.csv_files import read_csv, write_csv_tables
from tillbook.sources.scratch import materialize, resolve_output_folder
from tillbook.sources.tables import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    TableSpec,
    read_tables,
)

# Values and ranges to sample from. All ranges are inclusive.
CITIES = ("Ashbourne", "Brightwater", "Coldharbour", "Dunmore", "Eastwick", "Fairhaven")
CATEGORIES = ("Bakeware", "Camping", "Lighting", "Pet care", "Stationery")
PAYMENT_METHODS = ("debit", "banknote", "wallet", "wire")
LIST_PRICE_CENTS = (1_000, 50_000)
QUANTITY = (1, 5)
DISCOUNT_PERCENT = (0, 35)
DAY_OFFSET = (0, 365)
FIRST_SIGNUP_DATE = date(2023, 1, 1)
FIRST_ORDER_DATE = date(2024, 1, 1)

_IDS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class Chain:
    """The seed and sizes that determine a generated dataset."""

    seed: int = 123
    stores: int = 10
    products: int = 150
    customers: int = 500
    orders: int = 4000
    max_lines: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.stores, self.products, self.customers, self.orders) < 0
            or self.max_lines < 1
        ):
            raise ValueError(
                "sizes cannot be negative, and an order has at least one line"
            )
        if self.orders and not min(self.stores, self.products, self.customers):
            raise ValueError("orders need at least one store, product and customer")

    def draw(self, name: str, bounds: tuple[int, int], *id_cols: str) -> Column:
        """Sample a uniform integer within the bounds, determined by the seed, name and id columns."""
        low, high = bounds
        row_hash = xxhash64(lit(f"{self.seed}/{name}"), *id_cols)
        return low + pmod(row_hash, lit(high - low + 1))

    def choose(self, name: str, values: Sequence[str], id_col: str) -> Column:
        return lit(list(values))[self.draw(name, (0, len(values) - 1), id_col)].alias(
            name
        )

    def draw_date(self, name: str, start_date: date, id_col: str) -> Column:
        return date_add(
            lit(start_date), self.draw(name, DAY_OFFSET, id_col).cast("int")
        ).alias(name)

    def list_cents(self) -> Column:
        return self.draw("list_price", LIST_PRICE_CENTS, "product_id")


def generate_tables(spark: SparkSession, chain: Chain) -> dict[TableSpec, DataFrame]:
    """Generate the five tables with consecutive ids starting at 1 and valid foreign keys."""
    return {
        STORES: _generate_ids(spark, chain.stores, "store_id").select(
            "store_id",
            concat(lit("Store "), "store_id").alias("store_name"),
            chain.choose("city", CITIES, "store_id"),
        ),
        PRODUCTS: _generate_ids(spark, chain.products, "product_id").select(
            "product_id",
            concat(lit("Product "), "product_id").alias("product_name"),
            chain.choose("category", CATEGORIES, "product_id"),
            amount(chain.list_cents()).alias("list_price"),
        ),
        CUSTOMERS: _generate_ids(spark, chain.customers, "customer_id").select(
            "customer_id",
            concat(lit("customer"), "customer_id", lit("@example.com")).alias("email"),
            chain.choose("home_city", CITIES, "customer_id").alias("city"),
            chain.draw_date("signup_date", FIRST_SIGNUP_DATE, "customer_id"),
        ),
        ORDERS: _generate_ids(spark, chain.orders, "order_id").select(
            "order_id",
            chain.draw("customer_id", (1, chain.customers), "order_id").alias(
                "customer_id"
            ),
            chain.draw("store_id", (1, chain.stores), "order_id").alias("store_id"),
            chain.draw_date("order_date", FIRST_ORDER_DATE, "order_id"),
            chain.choose("payment_method", PAYMENT_METHODS, "order_id"),
        ),
        ITEMS: _generate_order_lines(spark, chain),
    }


def write_dataset(spark: SparkSession, output_dir: str, chain: Chain) -> None:
    """Overwrite the five CSV folders under ``output_dir`` with a generated dataset."""
    write_csv_tables(spark, generate_tables(spark, chain), output_dir)


def generate_retail_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = Chain.seed,
) -> DataFrame:
    """Write a synthetic CSV dataset sized to match the source data and read back its order lines."""
    output_dir = resolve_output_folder(spark, output_dir)
    write_dataset(spark, output_dir, infer_generator_config(spark, data_dir, seed))
    return read_generated_lines(spark, output_dir)


def infer_generator_config(spark: SparkSession, data_dir: str, seed: int) -> Chain:
    """Build a config from the store, product, customer and order row counts in ``data_dir``."""
    source_tables = read_tables(spark, data_dir, STORES, PRODUCTS, CUSTOMERS, ORDERS)
    return Chain(
        seed, *run_concurrently(spark, (table.count for table in source_tables))
    )


def read_generated_lines(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the order lines of a generated dataset, joined to their orders and products."""
    orders, items, products = (
        read_csv(spark, dataset_dir, spec) for spec in (ORDERS, ITEMS, PRODUCTS)
    )
    # Spark estimates a CSV table's size from its full file sizes. Without materializing, it would
    # shuffle every line again even when the selected catalog columns are small enough to broadcast.
    catalog = materialize(
        products.select("product_id", "category", "list_price"), "catalog"
    )
    lines = sales_lines(orders, items).join(catalog, "product_id")
    return lines.select(*ITEMS.columns, *ORDERS.columns[1:], "category", "list_price")


def _generate_ids(spark: SparkSession, count: int, id_col: str) -> DataFrame:
    num_tasks = compute_task_count(spark, count, _IDS_PER_TASK)
    return spark.range(
        1, count + 1, numPartitions=min(num_tasks, count // 10_000 + 1)
    ).toDF(id_col)


def _generate_order_lines(spark: SparkSession, chain: Chain) -> DataFrame:
    # A block size of about sqrt(orders) keeps both levels of the running line count small.
    block_bits = chain.orders.bit_length() // 2
    orders = _generate_ids(spark, chain.orders, "order_id").withColumns(
        {
            "lines": chain.draw("lines", (1, chain.max_lines), "order_id"),
            "block": shiftright("order_id", block_bits),
        }
    )
    last_id = col("running_lines")
    line_ids = with_running_totals(
        orders, [], ["order_id"], {"lines": col("lines")}
    ).select(
        explode(sequence(last_id - col("lines") + 1, last_id)).alias("order_item_id"),
        "order_id",
    )
    lines = line_ids.withColumns(
        {
            "product_id": chain.draw(
                "product_id", (1, chain.products), "order_item_id"
            ),
            "quantity": chain.draw("quantity", QUANTITY, "order_item_id").cast("int"),
            "percent": chain.draw("discount", DISCOUNT_PERCENT, "order_item_id"),
        }
    )
    net_cents = floor((chain.list_cents() * (100 - col("percent")) + 50) / 100)
    price_cols = {"unit_price": amount(net_cents), "discount": col("percent") / 100}
    return lines.withColumns(price_cols).select(ITEMS.columns)
