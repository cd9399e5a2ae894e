import zlib
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, count, count_distinct, length, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support.build import generate_df
from tests.support.compare import collect_rows
from tillbook.llm.queries import SHARDS, shard_assignments, stored_size
from tillbook.llm.sharding import hilbert_index, assign_hilbert_shards, write_shards
from tillbook.llm.tables import read_corpus_table


def assert_balanced_shards(assignments: list[tuple], num_shards: int) -> None:
    """Assert that shards follow curve order, have contiguous slots and are balanced by size.

    `assignments` must contain sorted (shard, slot, curve_index, size) tuples.
    """
    assert all(prev[2] <= curr[2] for prev, curr in pairwise(assignments))
    sizes = defaultdict(list)
    for shard, slot, _, size in assignments:
        assert slot == len(sizes[shard]) and 0 <= shard < num_shards
        sizes[shard].append(size)
    mean_shard_size = sum(row[3] for row in assignments) / num_shards
    max_row_size = max(row[3] for row in assignments)
    assert all(
        abs(sum(sizes[shard]) - mean_shard_size) <= max_row_size
        for shard in range(num_shards)
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, axes, bits):
    side = 1 << bits
    cells_df = generate_df(
        spark,
        side**axes,
        **{f"x{n}": f"id div {side**n} % {side}" for n in range(axes)},
    )
    curve = collect_rows(
        cells_df.select(hilbert_index(list(map(col, cells_df.columns)), bits), "*")
    )
    assert [index for index, *_ in curve] == list(range(side**axes))
    for (_, *coords), (_, *next_coords) in pairwise(curve):
        assert sum(abs(a - b) for a, b in zip(coords, next_coords)) == 1


def test_written_shards_can_be_pruned_on_every_dimension(
    spark, tmp_path, many_partitions
):
    grid_df = generate_df(
        spark, 4096, day="date_add('2024-01-01', int(id % 64))", score="exp(id div 64)"
    )
    write_shards(
        assign_hilbert_shards(grid_df, [grid_df.day, grid_df.score], lit(1), 16),
        f"{tmp_path}/shards",
    )
    by_shard = spark.read.parquet(f"{tmp_path}/shards").groupBy("shard")
    stats_df = by_shard.agg(count("*"), count_distinct("day"), count_distinct("score"))
    assert collect_rows(stats_df) == [(shard, 256, 16, 16) for shard in range(16)]


def test_edge_case_and_skewed_rows_are_assigned_exactly_once(spark, many_partitions):
    edge_case_docs = [
        (doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, "no id")]
    docs_df = documents(spark, edge_case_docs + [(7, "the same row " * 40)] * 600)
    sharded_df = assign_hilbert_shards(
        docs_df, [docs_df.source, length("text")], stored_size(), 5, [docs_df.doc_id]
    )
    passthrough_columns = [
        f"`{name}`" for name in docs_df.columns if name not in ("shard", "slot")
    ]
    assert collect_rows(sharded_df, *passthrough_columns) == collect_rows(
        docs_df, *passthrough_columns
    )
    assert_balanced_shards(
        collect_rows(sharded_df.select("shard", "slot", "curve_index", stored_size())),
        5,
    )


def test_empty_input_returns_no_shards(spark):
    docs_df = documents(spark, [])
    assert assign_hilbert_shards(docs_df, [docs_df.source], stored_size(), 3).isEmpty()


def test_sample_shards_are_balanced(spark, sample_dir):
    assignments_df = shard_assignments(spark, sample_dir)
    assert_balanced_shards(
        collect_rows(assignments_df, "shard", "slot", "curve_index", "size"), SHARDS
    )
    docs = collect_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]
    assert collect_rows(assignments_df, "doc_id", "size", "text_crc32") == expected
