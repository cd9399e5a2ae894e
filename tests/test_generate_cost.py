"""Tests for the shuffle cost of reading a generated dataset."""

from tests.support.usage import finished_stages
from tillbook.plans.feeds.generate import Chain, write_dataset, read_generated_lines
from tillbook.session import temporary_settings


def test_catalog_text_columns_do_not_cause_second_shuffle_of_order_lines(
    spark, tmp_path
):
    write_dataset(spark, str(tmp_path), Chain(products=10_000, orders=20_000))
    with (
        temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "128k"}),
        finished_stages(spark) as stages,
    ):
        line_count = read_generated_lines(spark, str(tmp_path)).toArrow().num_rows
    assert line_count > 20_000
    assert sum(stage.rows_shuffled for stage in stages) <= line_count + 20_000
