"""Tests for reading, validating and writing CSV. All lines, including malformed ones, are synthetic."""

import csv
import io
import random
from datetime import date

import pytest

from tests.support.build import append_to_tables, make_landing_rows, order
from tests.support.compare import sort_rows, collect_rows
from tillbook.plans.feeds.ingest import read_csv_feed
from tillbook.plans.feeds.screening import csv_quarantine
from tillbook.session import temporary_settings
from tillbook.sources.tables import ORDERS, read_table

HEADER = ",".join(ORDERS.columns)
SWAPPED_HEADER = "order_id,store_id,customer_id,order_date,payment_method"
MALFORMED_LINE_CASES = {
    "1,2,3,2024-02-29,debit": (1, 2, 3, date(2024, 2, 29), "debit"),
    '"+2","","-3","2023-02-29"," a ""b"", c\\"': (2, None, -3, None, ' a "b", c\\'),
    "3,3.0,9223372036854775808,29/02/2024,": (3, None, None, None, None),
    "4,5": (4, 5, None, None, None),
    "5,1,1,2024-01-01,wire,extra": (5, 1, 1, date(2024, 1, 1), "wire"),
    "-- end of export --": (None,) * 5,
}


def random_strings(alphabet: str, count: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(count)]


@pytest.fixture(params=["files", "landed lines"])
def delivery(request, tmp_path):
    """Return a function that writes an orders feed as a CSV file or as landing table rows."""

    def write(lines: list[str]) -> str:
        if request.param == "files":
            (tmp_path / "orders.csv").write_text("\n".join(lines))
            return str(tmp_path)
        return append_to_tables(
            tmp_path, orders_csv=make_landing_rows("orders.csv", lines)
        )

    return write


def test_malformed_fields_become_null_without_dropping_rows(spark, delivery):
    data_dir = delivery([HEADER, "", *MALFORMED_LINE_CASES, "   "])
    assert collect_rows(read_csv_feed(spark, data_dir, ORDERS)) == sort_rows(
        MALFORMED_LINE_CASES.values()
    )


def test_swapped_columns_load_by_position_unless_headers_are_checked(spark, delivery):
    data_dir = delivery([SWAPPED_HEADER, "1,30,7,2024-01-01,wire"])
    assert collect_rows(
        read_csv_feed(spark, data_dir, ORDERS), "customer_id", "store_id"
    ) == [(30, 7)]
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_csv_feed(spark, data_dir, ORDERS, check_header=True).collect()


def test_every_data_line_is_either_accepted_or_quarantined(spark, tmp_path):
    landing_rows = make_landing_rows("orders.csv", [HEADER, *MALFORMED_LINE_CASES, ""])
    data_dir = append_to_tables(
        tmp_path, orders_csv=landing_rows, products_csv=[], order_items_csv=[]
    )
    quarantine_df = csv_quarantine(spark, data_dir, f"{data_dir}/out")
    assert collect_rows(
        quarantine_df, "line_no", "field_count", "bad_column", "reason"
    ) == [
        (3, 5, "order_date", "bad_value"),
        (4, 5, "customer_id", "bad_value"),
        (5, 2, None, "too_few_fields"),
        (6, 6, None, "too_many_fields"),
        (7, 1, "order_id", "too_few_fields"),
    ]
    accepted_df = read_table(spark, f"{data_dir}/out/accepted", ORDERS)
    assert collect_rows(accepted_df, *ORDERS.columns) == [
        (1, 2, 3, date(2024, 2, 29), "debit")
    ]
