"""Tests for the synthetic dataset generator."""

from collections import Counter
from datetime import date

import pytest

from tests.support.compare import fetch
from tillbook.plans.feeds.generate import generate_retail_dataset


def assert_uniform(values, expected) -> None:
    counts = Counter(values)
    assert set(counts) == set(expected)
    mean = counts.total() / len(counts)
    assert all(abs(count - mean) < 5 * mean**0.5 for count in counts.values())


def test_infers_dataset_size_from_existing_tables(spark, awkward_dir):
    lines = generate_retail_dataset(spark, awkward_dir).collect()
    [(order_count,)] = fetch(awkward_dir, "SELECT count(*) FROM store_orders")
    assert {row.order_id for row in lines} == set(range(1, order_count + 1))
    assert sorted(row.order_item_id for row in lines) == list(range(1, len(lines) + 1))
    assert not any(None in row for row in lines)
