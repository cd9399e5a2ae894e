"""Tests that category scoring is partitioned by candidate count, not just product count."""

import pytest

from tests.support.build import generate_df
from tests.support.compare import collect_rows
from tests.support.usage import finished_stages
from tillbook import session
from tillbook.plans.models.categories import suggest_categories


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_task_count_scales_with_category_count(spark, monkeypatch, broadcast):
    monkeypatch.setattr(session, "SMALL_TASK_ROWS", 2000, raising=False)
    column_exprs = {
        "product_name": "repeat('a', int(id % 40) + 1)",
        "category": "string(id % 40)",
    }
    products_df = generate_df(
        spark, 1000, product_id="id", list_price="9D", **column_exprs
    )
    with (
        session.temporary_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}
        ),
        finished_stages(spark) as stages,
    ):
        predictions = collect_rows(
            suggest_categories(products_df), "product_id", "predicted_category"
        )
    assert predictions == [(n, str(n % 40)) for n in range(1000)]
    assert max(stage.tasks for stage in stages) == 40
