"""Schemas and Parquet readers for the retail tables.

Every job starts with a read, so the readers also call ``apply_join_defaults`` to configure
externally created sessions.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import apply_join_defaults


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The storage names and schema of a retail table.

    ``name`` is the typed Parquet table and ``feed`` is the name of its CSV feed.
    ``fields`` maps each column to its type, in file order. A ``timestamped`` table also
    records each row's load time in ``received_at``, which is not a CSV field.
    """

    name: str
    feed: str
    fields: dict[str, str]
    timestamped: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def stored_columns(self) -> list[str]:
        return [*self.columns, "received_at"] if self.timestamped else self.columns

    @property
    def schema(self) -> str:
        data_types = self.fields | {"received_at": "timestamp_ntz"}
        return ", ".join(
            f"{column} {data_types[column]}" for column in self.stored_columns
        )

    @property
    def landing_table(self) -> str:
        """The name of the landing table that holds the raw CSV lines."""
        return f"{self.feed}_csv"

    def columns_of(self, *data_types: str) -> list[str]:
        return [
            column
            for column, data_type in self.fields.items()
            if data_type in data_types
        ]


STORES = TableSpec(
    "stores",
    "stores",
    {"store_id": "bigint", "store_name": "string", "city": "string"},
)
PRODUCTS = TableSpec(
    "products",
    "products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "list_price": "double",
    },
)
CUSTOMERS = TableSpec(
    "customers",
    "customers",
    {
        "customer_id": "bigint",
        "email": "string",
        "city": "string",
        "signup_date": "date",
    },
)
ORDERS = TableSpec(
    "store_orders",
    "orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "store_id": "bigint",
        "order_date": "date",
        "payment_method": "string",
    },
    timestamped=True,
)
ITEMS = TableSpec(
    "order_items",
    "order_items",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "double",
        "discount": "double",
    },
    timestamped=True,
)

ALL_TABLES = (STORES, PRODUCTS, CUSTOMERS, ORDERS, ITEMS)
DELIVERED_TABLES = (PRODUCTS, ORDERS, ITEMS)

LANDING_SCHEMA = "line_id bigint, file_name string, line_no bigint, received_at timestamp_ntz, line_text string"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder, on any Hadoop file system."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a typed table. The explicit schema avoids schema inference from the file footers."""
    return (
        apply_join_defaults(spark)
        .read.schema(spec.schema)
        .parquet(table_path(data_dir, spec.name))
    )


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read several typed tables, in the order given."""
    return [read_table(spark, data_dir, spec) for spec in specs]


def read_landed_lines(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the raw CSV lines from the landing table for ``spec``."""
    path = table_path(data_dir, spec.landing_table)
    return apply_join_defaults(spark).read.schema(LANDING_SCHEMA).parquet(path)
