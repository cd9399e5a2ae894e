"""Test data builders, with defaults for fields a test does not need to set."""

import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.tables import (
    ALL_TABLES,
    DELIVERED_TABLES,
    ITEMS,
    LANDING_SCHEMA,
    ORDERS,
)

LOADED_AT = datetime(2024, 1, 1, 12)

SCHEMAS = {layout.name: layout.schema for layout in ALL_TABLES} | {
    layout.landing_table: LANDING_SCHEMA for layout in DELIVERED_TABLES
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(day_number)


def order(
    order_id, on=day(1), store=1, customer=1, payment="debit", at=LOADED_AT
) -> tuple:
    return (order_id, customer, store, on, payment, at)


def order_line(
    order_id, product=1, price=10.0, quantity=1, discount=0.0, at=LOADED_AT, line_id=1
) -> tuple:
    return (line_id, order_id, product, quantity, price, discount, at)


def make_landing_rows(
    file_name: str, lines: Sequence[str], first_id=1, at=LOADED_AT
) -> list[tuple]:
    """Build a landing table row for each line of a source file."""
    return [(first_id + n, file_name, n + 1, at, line) for n, line in enumerate(lines)]


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name]) for name, type_name in fields
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    table = make_arrow_table(schema, rows)
    return spark.createDataFrame(table, schema)


def generate_df(spark: SparkSession, row_count: int, **columns: str) -> DataFrame:
    """Generate ``row_count`` rows, with each column defined by a SQL expression over ``id``."""
    return spark.range(row_count).selectExpr(
        *(f"{sql} AS {name}" for name, sql in columns.items())
    )


def make_sales_dfs(
    spark: SparkSession, orders: Iterable[tuple], lines: Iterable[tuple]
) -> list[DataFrame]:
    return [make_df(spark, ORDERS.schema, orders), make_df(spark, ITEMS.schema, lines)]


def make_store_series(
    spark: SparkSession, series: dict[int, dict[int, float | None]]
) -> list[DataFrame]:
    """Build order and order line DataFrames from a ``{store: {day_number: sales}}`` mapping."""
    points = [
        (store, *point)
        for store, daily_sales in series.items()
        for point in daily_sales.items()
    ]
    orders = [
        order(n, day(day_number), store)
        for n, (store, day_number, _) in enumerate(points)
    ]
    return make_sales_dfs(
        spark, orders, [order_line(n, price=point[2]) for n, point in enumerate(points)]
    )


def append_to_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Append rows to each named table as a new Parquet file and return the data directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)
