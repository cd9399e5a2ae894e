"""Tests that each query with a reference SQL statement returns exactly the same result."""

import pytest

from tests.support.compare import assert_matches_sql
from tillbook.catalog import QUERIES
from tillbook.plans.reports.publishing import REPORTS
from tillbook.statements import has_statement


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, name)


@pytest.mark.parametrize("name", [report.name for report in REPORTS])
def test_report_matches_reference_sql_on_full_year_of_sales(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), sample_dir, name)
