"""Tests that the batch job joins order lines once for all reports. All input data is synthetic."""

from datetime import date
from pathlib import Path

import pytest

from tests.support.build import make_df
from tests.support.compare import sort_rows, collect_rows
from tests.support.usage import finished_stages
from tillbook.operators import sales
from tillbook.plans.feeds.generate import Chain
from tillbook.plans.reports.job import retail_analytics_job
from tillbook.plans.reports.workflow import run_workflow
from tillbook.session import temporary_settings


def test_workflow_shuffles_order_lines_once(spark, tmp_path):
    config = Chain(stores=1, products=1, customers=1, orders=200, max_lines=400)
    with (
        temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}),
        finished_stages(spark) as stages,
    ):
        line_count = (
            run_workflow(spark, str(tmp_path), config)
            .filter("dataset = 'order_items'")
            .count()
        )
    assert sum(stage.rows_shuffled for stage in stages) < 1.5 * line_count


def test_duplicate_listings_affect_only_category_report(spark, tmp_path):
    files = {
        "products": ["1,a,Audio,1", "1,a,Audio,1", "1,a,,1", ",keyless,Audio,1"],
        "orders": ["1,7,3,2024-05-01,wire", *["2,8,3,2024-05-01,wire"] * 10],
        "order_items": ["1,1,1,1,1,0", "2,2,1,1,1,0", "3,1,9,1,100,0", "4,2,9,1,100,0"],
    }
    for name, lines in files.items():
        Path(tmp_path, f"{name}.csv").write_text("\n".join(["header", *lines]))
    retail_analytics_job(spark, str(tmp_path), f"{tmp_path}/out")

    def read_report(report: str, *columns: str) -> list[tuple]:
        return collect_rows(spark.read.parquet(f"{tmp_path}/out/{report}"), *columns)

    assert read_report("top_products_daily", "product_id", "revenue") == [
        (1, 11.0),
        (9, 1100.0),
    ]
    assert read_report("store_sales_outliers", "sale_date", "day_sales") == [
        (date(2024, 5, 1), 1111.0)
    ]
    assert read_report("month_category_ticket") == [
        ("2024-05", None, 2, 2, 11.0, 5.5),
        ("2024-05", "Audio", 2, 2, 22.0, 11.0),
    ]


@pytest.mark.parametrize("most_bytes", [0, 2**20])
def test_listings_match_with_and_without_broadcast(spark, monkeypatch, most_bytes):
    monkeypatch.setattr(sales, "_MOST_MASK_BYTES", most_bytes)
    listings = [(n, f"kind {n % 2}") for n in (-(2**63), -65, -1, 0, 63, 64, 2**63 - 1)]
    unmatched_ids = [None, -64, 1, 127]
    catalog = make_df(
        spark, "product_id bigint, category string", [*listings, (0, "z"), (None, "z")]
    )
    lines = make_df(
        spark, "product_id bigint", [(n,) for n in (*dict(listings), *unmatched_ids)]
    )
    assert collect_rows(sales.with_listings(lines, catalog)) == sort_rows(
        [(0, "z", 1, True)]
        + [(*product, 1, False) for product in listings]
        + [(n, None, None, False) for n in unmatched_ids]
    )
