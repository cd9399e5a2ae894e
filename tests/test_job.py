"""End-to-end tests for the batch job and the other CLI commands."""

import re
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

import tillbook
from tests.support.compare import collect_rows
from tillbook import cli
from tillbook.plans.reports import publishing
from tillbook.plans.reports.job import retail_analytics_job

# Synthetic files with CRLF line endings, a price with sub-cent precision and deliberately malformed rows.
INPUT_FILES = {
    "products.csv": [
        "product_id,product_name,category,list_price",
        '1,"Radio, red",Audio,9',
    ],
    "orders.csv": [
        "order_id,customer_id,store_id,order_date,payment_method",
        "1,7,3,2024-05-01,debit",
        "2,7,3,2024-02-30,wire",
    ],
    "order_items.csv": [
        "order_item_id,order_id,product_id,quantity,unit_price,discount",
        "1,1,1,1,1.005,0",
        "2,2,1,2,n/a,0",
        "-- end of export --",
    ],
}
EXPECTED_REPORTS = {
    "top_products_daily": [(None, 1, 2, None, 1), (date(2024, 5, 1), 1, 1, 1.01, 1)],
    "month_category_ticket": [
        (None, "Audio", 1, 1, None, None),
        ("2024-05", "Audio", 1, 1, 1.01, 1.01),
    ],
    "store_sales_outliers": [
        (3, None, None, None, 0.0, False),
        (3, date(2024, 5, 1), 1.01, None, 0.0, False),
    ],
}


@pytest.fixture
def raw(tmp_path) -> str:
    (tmp_path / "raw").mkdir()
    for name, lines in INPUT_FILES.items():
        (tmp_path / "raw" / name).write_bytes("\r\n".join(lines).encode())
    return (tmp_path / "raw").as_uri()


def read_reports(spark, output_dir: Path) -> dict[str, list[tuple]]:
    return {
        name: collect_rows(spark.read.parquet(str(output_dir / name)))
        for name in EXPECTED_REPORTS
    }


def test_job_publishes_and_prints_reports(spark, raw, tmp_path, capsys):
    arguments = [
        "retail_analytics_job",
        raw,
        str(tmp_path),
        "--explain",
        "--check-headers",
    ]
    cli.parse_args(arguments)(spark)
    assert read_reports(spark, tmp_path) == EXPECTED_REPORTS
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in [*EXPECTED_REPORTS, "Physical Plan", "2024-05-01"]
    )


def test_rerun_after_interruption_overwrites_stale_reports(
    spark, raw, tmp_path, monkeypatch
):
    for name in EXPECTED_REPORTS:
        spark.range(1).write.parquet(str(tmp_path / name))
    original_publish = publishing.publish

    def fail_on_second_report(report, path):
        if path.endswith("month_category_ticket"):
            raise InterruptedError
        return original_publish(report, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publishing, "publish", fail_on_second_report)
        retail_analytics_job(spark, raw, str(tmp_path))
    retail_analytics_job(spark, raw, str(tmp_path))
    assert read_reports(spark, tmp_path) == EXPECTED_REPORTS


def test_workflow_matches_separate_generate_job_and_audit_commands(
    spark, tmp_path, capsys
):
    raw_dir = f"{tmp_path}/raw"
    analytics_dir = f"{tmp_path}/analytics"
    cli.parse_args(["generate", raw_dir, "--orders=300", "--seed=7"])(spark)
    cli.parse_args(["retail_analytics_job", raw_dir, analytics_dir])(spark)
    capsys.readouterr()
    cli.parse_args(["audit", analytics_dir])(spark)
    audit_output = capsys.readouterr().out
    stepwise_reports = read_reports(spark, tmp_path / "analytics")
    assert all(
        re.search(rf"{name} *\|{len(stepwise_reports[name])} ", audit_output)
        for name in EXPECTED_REPORTS
    )
    cli.parse_args(["workflow", str(tmp_path), "--orders=300", "--seed=7"])(spark)
    assert read_reports(spark, tmp_path / "analytics") == stepwise_reports


def test_query_output_is_written_under_query_name(spark, awkward_dir, tmp_path):
    cli.parse_args(
        ["dormant_products", awkward_dir, str(tmp_path), "--report-date=2030-01-01"]
    )(spark)
    products_df = spark.read.parquet(f"{awkward_dir}/products.parquet")
    assert (
        spark.read.parquet(str(tmp_path / "dormant_products")).count()
        == products_df.count()
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_command"],
        ["retail_analytics_job", "only-input"],
        ["retail_analytics_job", "in", "out", "extra"],
        ["retail_analytics_job", "in", ""],
        ["customer_rfm", "in", "out", "--report-date", "yesterday"],
        ["generate", "out", "--stores", "0"],
    ],
)
def test_invalid_arguments_print_usage_and_exit_with_status_1(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.parse_args(arguments)
    assert exc_info.value.code == 1
    assert "usage:" in capsys.readouterr().err


def test_package_runs_as_main_module():
    result = subprocess.run(
        [sys.executable, "-m", "tillbook", "--help"],
        cwd=Path(tillbook.__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
        timeout=120,
    )
    assert "retail_analytics_job" in result.stdout
