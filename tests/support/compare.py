"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.statements import load_statement


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.read_parquet(str(files)).create_view(table_path.stem)
    return conn


def fetch(data_dir: str, sql: str) -> list[tuple]:
    """Run SQL against the tables in ``data_dir`` and the ``sales_lines`` and ``category_lines`` views."""
    with connect(data_dir) as conn:
        for view in ("sales_lines", "category_lines"):
            if view in sql:
                conn.sql(load_statement(view)).create_view(view)
        return conn.sql(sql).fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    return sort_rows(map(tuple, df.select(*(columns or "*")).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def data_files(directory: str | Path) -> set[Path]:
    """Return all Parquet files under a directory. Rewriting a partition changes its file names."""
    return set(Path(directory).rglob("*.parquet"))


def assert_matches_sql(df: DataFrame, data_dir: str, statement_name: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the named SQL statement's result."""
    with connect(data_dir) as conn:
        expected = conn.sql(load_statement(statement_name)).to_arrow_table()
    actual = df.toArrow()
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table):
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return zip(*(column.to_pylist() for column in sorted_table.columns))


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
