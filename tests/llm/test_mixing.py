from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, find_words, prose
from tests.support.build import make_df
from tests.support.compare import sort_rows, collect_rows
from tillbook.llm.mixing import apportion, mix_documents, plan_mix
from tillbook.llm.queries import source_mix

WEIGHTS_SCHEMA = "source string, weight double"
BLOCK_WORDS = 16
SOURCE_WEIGHTS = {
    "big": 1.0,
    "small": 3.0,
    "middling": 2.0,
    None: 1.0,
    "wordless": 2.0,
    "unwanted": 0.0,
}


def make_source_documents() -> list[tuple]:
    doc_counts = {
        "big": 300,
        "small": 5,
        "middling": 60,
        "unwanted": 10,
        "unlisted": 10,
    }
    docs = [
        (n, prose(n, 5 + n % 40), source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    docs += [
        (n, text, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose("long", 5000)])
    ]
    return [*docs, docs[0], (None, "no id", "small"), (1, " ", "wordless")]


def expected_targets(sizes: dict, weights: dict) -> dict:
    """Compute weighted targets, capping each source at 3x its size and redistributing the rest."""
    targets, uncapped = dict.fromkeys(sizes, 0), {
        source for source in sizes if weights.get(source)
    }
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            over_cap := {
                source for source in shares if shares[source] > 3 * sizes[source]
            }
        ):
            return targets | shares
        targets |= {source: 3 * sizes[source] for source in over_cap}
        uncapped -= over_cap


def assert_near_targets(plan_df, weights: dict, tolerance: float) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for row in plan_df.collect():
        assert 0 <= row.taken <= 3 * row.size
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        targets[row.source] = row.target
    assert targets == pytest.approx(expected_targets(sizes, weights))
    assert dict(sampled_sizes) == pytest.approx(targets, abs=tolerance)


def build_mix_plan(spark, docs_df, seed=0):
    weights_df = make_df(spark, WEIGHTS_SCHEMA, SOURCE_WEIGHTS.items())
    return plan_mix(
        docs_df, weights_df, block_words=BLOCK_WORDS, blocks_per_shard=100, seed=seed
    )


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(spark, documents(spark, make_source_documents()))


def test_quotas_match_sequential_sainte_lague_allocation(spark, many_partitions):
    sources = [
        ("a", 53, 5000),
        ("b", 24, 5000),
        ("c", 23, 40),
        ("d", 8, 900),
        ("e", 8, 9),
    ]
    allocated, expected = Counter(), Counter()
    for block in range(2500):
        priorities = [
            (-Fraction(weight) / (2 * allocated[name] + 1), name)
            for name, weight, cap in sources
            if allocated[name] < cap
        ]
        _, selected_source = min(priorities)
        allocated[selected_source] += 1
        expected[block // 70, selected_source] += 1
    quotas_df = apportion(
        make_df(spark, f"{WEIGHTS_SCHEMA}, most bigint", sources), 2500, 70
    )
    assert {
        row[:2]: row[2] for row in collect_rows(quotas_df, "shard", "source", "blocks")
    } == expected


def test_plan_covers_all_rows_and_approximates_source_targets(mix):
    sizes = [
        (doc_id, len(find_words(text))) for doc_id, text, _ in make_source_documents()
    ]
    assert collect_rows(mix.documents, "doc_id", "size") == sort_rows(sizes)
    assert_near_targets(mix.documents, SOURCE_WEIGHTS, 2 * BLOCK_WORDS)


def test_pieces_fill_blocks_and_block_counts_match_quotas(mix):
    block_sizes = Counter()
    for *block_key, offset, num_words in collect_rows(
        mix.pieces, "shard", "source", "block", "offset", "words"
    ):
        assert offset == block_sizes[tuple(block_key)]
        block_sizes[tuple(block_key)] += num_words
    partial_block_sources = [
        source
        for (_, source, _), num_words in block_sizes.items()
        if num_words != BLOCK_WORDS
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources)) and set(
        partial_block_sources
    ) <= {"small", "middling"}
    assert Counter(key[:2] for key in block_sizes) == {
        row[:2]: row[2] for row in collect_rows(mix.quotas)
    }


def test_block_sampling_depends_on_seed_but_not_row_order(spark, mix, many_partitions):
    reversed_df = documents(spark, make_source_documents()[::-1])
    assert collect_rows(build_mix_plan(spark, reversed_df).pieces) == collect_rows(
        mix.pieces
    )
    reseeded_mix = build_mix_plan(spark, reversed_df, seed=1)
    assert collect_rows(reseeded_mix.quotas) == collect_rows(
        mix.quotas
    ) and collect_rows(reseeded_mix.pieces) != collect_rows(mix.pieces)


def test_resamples_rows_and_preserves_all_columns(spark):
    rare_docs = [(0, "a b", "rare"), (0, "a b", "rare"), (None, "c d", "rare")]
    docs_df = documents(spark, rare_docs + [(n, "e f", "common") for n in range(17)])
    mixed_df = mix_documents(
        docs_df, make_df(spark, WEIGHTS_SCHEMA, [("rare", 9.0), ("common", 1.0)])
    )
    assert collect_rows(mixed_df.filter(col("source") == "rare")) == collect_rows(
        documents(spark, rare_docs * 3)
    )
    assert len(set(collect_rows(mixed_df.filter(col("source") == "common")))) == 11


def test_empty_input_returns_empty_mix(spark):
    assert mix_documents(
        documents(spark, []), make_df(spark, WEIGHTS_SCHEMA, [])
    ).isEmpty()


def test_sample_mix_matches_source_weights(spark, sample_dir):
    plan_df = source_mix(spark, sample_dir)
    sources = sorted({source for (source,) in collect_rows(plan_df, "source")})
    assert_near_targets(
        plan_df, {source: 1 + n % 3 for n, source in enumerate(sources)}, 40
    )
