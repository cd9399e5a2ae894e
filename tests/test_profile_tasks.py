"""Tests that profiling scales its task count with table size to keep rows per task bounded."""

from tests.support.build import generate_df
from tests.support.compare import collect_rows
from tests.support.usage import finished_stages
from tillbook import session
from tillbook.plans.quality.profile import profile_tables
from tillbook.sources.tables import STORES


def test_distinct_counts_keep_task_size_bounded(spark, monkeypatch, many_partitions):
    monkeypatch.setattr(session, "SMALL_TASK_ROWS", 1000, raising=False)
    stores = generate_df(
        spark, 40_000, store_id="id", store_name="string(id)", city="string(null)"
    )
    original_settings = spark.conf.getAll
    with finished_stages(spark) as stages:
        profile = collect_rows(
            profile_tables({STORES: stores}), "column_name", "distinct_count"
        )
    assert profile == [("city", 0), ("store_id", 40_000), ("store_name", 40_000)]
    assert max(stage.rows_fetched / stage.tasks for stage in stages) < 3000
    assert spark.conf.getAll == original_settings
