from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    find_words,
    prose,
)
from tests.support.compare import assert_matches_sql, sort_rows, collect_rows
from tillbook.llm import jaccard
from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.divide_skip import InvertedIndex, merge_skip
from tillbook.llm.jaccard import drop_near_duplicates, jaccard_groups
from tillbook.llm.queries import similar_documents
from tillbook.llm.rare_shingles import partition_into_blocks, build_shingle_profiles
from tillbook.llm.tables import read_corpus_table
from tillbook.sources.scratch import materialize

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")
SETS = st.lists(
    st.sets(st.integers(-12, 12), min_size=1).map(sorted), min_size=1, max_size=12
)


def brute_force_groups(docs: list[tuple], width: int, percent: int) -> list[tuple]:
    tokenized_docs = [find_words(ascii_lower(text)) for _, text in docs]
    shingle_sets = [
        {
            " ".join(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized_docs
    ]
    groups = [{row} for row in range(len(docs))]
    link_counts = Counter()
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * min(len(left), len(right)) >= percent * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= percent * (len(left) + len(right) - overlap):
                link_counts.update([i, j])
                for row in (merged := groups[i] | groups[j]):
                    groups[row] = merged
    member_ids = [{docs[row][0] for row in group} - {None} for group in groups]
    return sort_rows(
        (
            doc_id,
            len(shingle_sets[row]),
            min(member_ids[row], default=None),
            link_counts[row],
        )
        for row, (doc_id, _) in enumerate(docs)
    )


def make_similar_documents() -> list[tuple]:
    """Build near duplicates of varying similarity, a transitive chain, skew and boilerplate."""
    footer = prose("footer", 30)
    chain = [prose("chain", 150)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 2))
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *chain, *[prose("hot", 90)] * 120]
    texts += [apply_random_edits(prose("hot", 90), n, n % 4) for n in range(90)]
    texts += [
        apply_random_edits(prose(n % 10, 20 + 30 * (n % 10)), n, n // 10)
        for n in range(80)
    ]
    texts += [f"{prose(('own', n), n % 12)} {footer}" for n in range(60)]
    texts += [prose("long", 30_000), apply_random_edits(prose("long", 30_000), 0, 200)]
    id_edge_cases = [
        (None, chain[0]),
        (None, prose("nameless", 9)),
        (7, prose("same id", 9)),
    ]
    return [(7 * i % 1009, text) for i, text in enumerate(texts)] + id_edge_cases


@given(SETS, st.integers(1, 6))
def test_merge_skip_matches_counter(posting_lists, min_count):
    postings = sum(posting_lists, [])
    offsets = lengths_to_offsets(list(map(len, posting_lists))).tolist()
    expected = sorted(
        entry for entry in Counter(postings).items() if entry[1] >= min_count
    )
    assert list(merge_skip(postings, pairwise(offsets), min_count)) == expected


@given(
    SETS,
    st.sets(st.integers(-14, 14), min_size=1),
    st.integers(1, 9),
    st.integers(0, 11),
)
@settings(deadline=None)
def test_divide_skip_returns_sets_meeting_min_overlap(sets, query, min_overlap, start):
    search_range = range(start % len(sets), len(sets))
    index = InvertedIndex(list(map(np.array, sets)))
    matches = index.search(np.array(sorted(query)), min_overlap, search_range)
    overlaps = [(set_id, len(query & set(sets[set_id]))) for set_id in search_range]
    assert list(zip(*matches)) == [
        entry for entry in overlaps if entry[1] >= min_overlap
    ]


@pytest.mark.parametrize(
    ("width", "percent", "shard_shingles"), [(5, 80, 2000), (2, 50, 20_000)]
)
def test_groups_and_link_counts_match_brute_force(
    spark, width, percent, shard_shingles
):
    docs = make_similar_documents()
    groups_df = jaccard_groups(documents(spark, docs), width, percent, shard_shingles)
    assert collect_rows(groups_df, *RESULT_COLUMNS) == brute_force_groups(
        docs, width, percent
    )


@pytest.fixture
def visit_counts(monkeypatch) -> list[int]:
    """Record the number of cross-shard probes in each pass of the similarity join."""
    counts = []

    def materialize_spy(df, name):
        materialized_df = materialize(df, name)
        if name == "visits":
            counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(jaccard, "materialize", materialize_spy)
    return counts


def test_groups_are_exact_without_counting_links(spark, visit_counts):
    docs = make_similar_documents()
    groups_df = jaccard_groups(documents(spark, docs), 5, 80, 700, count_links=False)
    assert collect_rows(groups_df, *RESULT_COLUMNS[:3]) == [
        row[:3] for row in brute_force_groups(docs, 5, 80)
    ]
    assert len(visit_counts) == 2 and all(visit_counts)


def test_large_near_duplicate_group_is_merged_without_probing_every_shard(
    spark, visit_counts
):
    near_duplicates = [
        (n, apply_random_edits(prose("hot", 200), n, 1 + n % 2)) for n in range(1500)
    ]
    groups_df = jaccard_groups(
        documents(spark, near_duplicates), shard_shingles=10_000, count_links=False
    )
    assert collect_rows(groups_df, "component_id") == [(0,)] * len(near_duplicates)
    # The documents span about 65 shards, so finding every link would take roughly 48,000 probes.
    assert sum(visit_counts) < len(near_duplicates)


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    def make_text(num_shingles: int) -> str:
        return " ".join(map(str, range(num_shingles + 4)))

    expected = [
        (1, make_text(80)),
        (3, make_text(63)),
        (4, "twice"),
        (5, None),
        (6, None),
        (None, "alone"),
    ]
    duplicates = [(2, make_text(100)), (4, "twice"), (None, "Twice")]
    deduplicated_df = drop_near_duplicates(documents(spark, duplicates + expected))
    assert collect_rows(deduplicated_df) == collect_rows(documents(spark, expected))


def test_shared_boilerplate_alone_produces_no_candidates(spark):
    docs_df = documents(
        spark, [(n, f"{prose(n, 30)} {prose('footer', 60)}") for n in range(200)]
    )
    profiles_df = build_shingle_profiles(docs_df, 5, 80, block_bytes=5000)
    assert collect_rows(profiles_df, "n_shingles", "fingerprint") == [(86, None)] * 200


@pytest.mark.parametrize("doc_id", [None, 7000])
def test_heavily_duplicated_row_does_not_skew_blocks(spark, doc_id):
    duplicates = [(doc_id, prose("hot", 40))] * 500
    docs_df = documents(spark, [(n, prose(n, 40)) for n in range(1000)] + duplicates)
    blocks_df, num_partitions = partition_into_blocks(docs_df, block_bytes=20_000)
    assert (
        max(Counter(collect_rows(blocks_df, "block")).values())
        < 2 * 1500 / num_partitions
    )
    profile_counts = Counter(
        collect_rows(
            build_shingle_profiles(docs_df, 5, 80, 20_000), "doc_id", "fingerprint"
        )
    )
    candidates = {
        key: count
        for (key, fingerprint), count in profile_counts.items()
        if fingerprint
    }
    assert candidates == {doc_id: 500} and profile_counts.total() == 1500


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_groups_match_brute_force_and_sql(spark, sample_dir):
    docs = collect_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    groups_df = similar_documents(spark, sample_dir, count_links=True)
    assert collect_rows(groups_df, *RESULT_COLUMNS) == brute_force_groups(docs, 4, 85)
    assert_matches_sql(
        similar_documents(spark, sample_dir), sample_dir, "similar_documents"
    )
