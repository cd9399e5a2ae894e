"""Exact Jaccard self-join of word shingle sets, using T-occurrence search.

Identical sets are deduplicated first. The distinct sets that could have a match are sorted to
co-locate similar ones, then partitioned into small index shards. Each set is routed as a query to
the shards in which one of its rarest shingles is also rare, and DivideSkip finds its matches there.
Tasks return a spanning forest of the similarity graph, never the matching pairs themselves.

Grouping does not need edges between sets that are already connected. Each shard is therefore first
queried with its own sets and a few hubs, which merges most near-duplicates of a text into one tree.
After that, only sets in smaller trees query those in larger ones, so the largest group is never
routed to other shards. Counting every edge is optional, since its cost grows with the edge count.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnull,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    xxhash64,
)

from tillbook.llm.divide_skip import InvertedIndex
from tillbook.llm.rare_shingles import build_shingle_profiles
from tillbook.llm.shard_visits import route_hubs, route_to_higher_ranks
from tillbook.llm.tables import replicate_rows
from tillbook.llm.words import shingle_sets
from tillbook.operators.components import connected_components
from tillbook.operators.joins import null_safe_join
from tillbook.operators.ordering import assign_range_blocks, with_exclusive_prefix_sums
from tillbook.session import compute_task_count, temporary_settings
from tillbook.sources.scratch import materialize

# Fixed per-set overhead in a task, measured in shingles.
_SET_WEIGHT = 256
_SHINGLES_PER_TASK = 1 << 22
# A node id is a running total of shingles, and stays below 2 ** 56.
_NODE_BITS = 56
# Profiling shuffles more data than the corpus size, so clean up the shuffle files once the
# profiles are materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_FOREST_SCHEMA = "tree long, root long, links long"


class _SearchContext(NamedTuple):
    """The ``text`` of each candidate ``row``, and the join settings."""

    texts: DataFrame
    width: int
    percent: int
    shard_shingles: int
    count_links: bool


def jaccard_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    shard_shingles: int = 1 << 17,
    count_links: bool = True,
) -> DataFrame:
    """Group documents that are connected by matches of at least ``percent`` Jaccard similarity.

    Each document is represented by its distinct shingles of ``width`` words, with A to Z
    lowercased; a shorter text is a single shingle. Returns one row per input row, with ``doc_id``,
    ``row_hash``, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``is_first``,
    which marks exactly one row with that id in each group. ``count_links`` adds ``n_links``, the
    number of other rows that the row matches, and does not affect the groups.

    A text that is null or has no words has an empty set and matches nothing. Duplicate rows match
    each other. Null ids sort last, and sharing an id does not make two rows match. Other columns
    are ignored. ``shard_shingles`` controls task size and does not affect the result.
    """
    if width < 1 or not 1 <= percent <= 100:
        raise ValueError(
            "shingles need at least one word, and percent lies between 1 and 100"
        )
    with temporary_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        row_id = monotonically_increasing_id().alias("row")
        profiles = materialize(
            build_shingle_profiles(docs, width, percent).select("*", row_id), "profiles"
        )
    candidates = profiles.filter(col("fingerprint").isNotNull())
    sets = materialize(_build_sharded_sets(candidates, shard_shingles), "sets")
    search = _SearchContext(
        candidates.select("row", "text"), width, percent, shard_shingles, count_links
    )
    join_fn = _join_by_all_links if count_links else _join_by_needed_links
    members = materialize(join_fn(sets, search).drop("rarest"), "members")

    doc_cols = ["doc_id", "row_hash", "n_shingles"]
    link_cols = ["n_links"] if count_links else []
    representatives = members.groupBy("tree").agg(F.min("first").alias("first"))
    groups = null_safe_join(
        members.select("fingerprint", "tree", *link_cols), representatives, ["tree"]
    )
    grouped = null_safe_join(candidates, groups, ["fingerprint"]).select(
        *doc_cols,
        *link_cols,
        col("first.doc_id").alias("component_id"),
        (col("first.row") == col("row")).alias("is_first"),
    )
    singletons = profiles.filter(col("fingerprint").isNull()).withColumn(
        "n_links", lit(0)
    )
    return grouped.union(singletons.select(*doc_cols, *link_cols, "doc_id", lit(True)))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the first row of each group found by ``jaccard_groups``, preserving all columns."""
    groups = jaccard_groups(docs, width, percent, count_links=False)
    return replicate_rows(docs, groups, col("is_first"))


def _build_sharded_sets(candidates: DataFrame, shard_shingles: int) -> DataFrame:
    """Return one row per distinct set, with its row count ``copies``, ``node`` id and ``shard``.

    Sets known to be connected share a ``tree`` id; initially each set is its own tree.
    """
    sets = candidates.groupBy("fingerprint", "n_shingles", "anchor").agg(
        count("*").alias("copies"),
        F.min(struct(isnull("doc_id").alias("nameless"), "doc_id", "row")).alias(
            "first"
        ),
        any_value("rarest").alias("rarest"),
    )
    blocks = assign_range_blocks(sets, ["anchor", "n_shingles", "fingerprint"])
    return with_exclusive_prefix_sums(
        blocks, node=col("n_shingles") + _SET_WEIGHT
    ).withColumns({"shard": expr(f"node div {shard_shingles}"), "tree": col("node")})


def _join_by_all_links(sets: DataFrame, search: _SearchContext) -> DataFrame:
    """Assign each set its final ``tree`` and ``n_links``, finding every edge exactly once."""
    visits = materialize(
        route_to_higher_ranks(sets, col("shard"), search.percent), "visits"
    )
    forest = _build_forest(
        _assign_search_tasks(sets, visits, search.shard_shingles, at_home=True), search
    )
    link_counts = forest.groupBy("tree").agg(F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    return _merge_trees(
        sets.join(link_counts, "tree", "left").withColumn("n_links", n_links), forest
    )


def _join_by_needed_links(sets: DataFrame, search: _SearchContext) -> DataFrame:
    """Assign each set its final ``tree``. Only edges within the same tree may be skipped."""
    visits = materialize(route_hubs(sets, search.percent), "visits")
    forest = _build_forest(
        _assign_search_tasks(sets, visits, search.shard_shingles, at_home=True), search
    )
    sets = materialize(_merge_trees(sets, forest), "trees")

    with_tree_sizes = null_safe_join(sets, sets.groupBy("tree").count(), ["tree"])
    size_rank = shiftleft(floor(log2("count")), _NODE_BITS) + col("tree")
    visits = materialize(
        route_to_higher_ranks(with_tree_sizes, size_rank, search.percent), "visits"
    )
    if visits.isEmpty():
        return sets
    forest = _build_forest(
        _assign_search_tasks(sets, visits, search.shard_shingles, at_home=False), search
    )
    return _merge_trees(sets, forest)


def _assign_search_tasks(
    sets: DataFrame, visits: DataFrame, shard_shingles: int, at_home: bool
) -> DataFrame:
    """Assign indexed sets and queries to search tasks, salting hot shards by ``lane``.

    A shard's index is replicated for each salt value. With ``at_home``, the indexed sets of every
    shard also query each other, in lane 0.
    """
    task_cols = ["shard", col("first.row").alias("row"), "tree", "n_shingles", "copies"]
    visits = visits.join(sets.drop("shard"), "node")
    query_load = F.sum(col("n_shingles") + _SET_WEIGHT)
    salt_counts = visits.groupBy("shard").agg(
        ceil(query_load / shard_shingles).alias("lanes")
    )
    query_sets = null_safe_join(visits, salt_counts, ["shard"]).select(
        *task_cols, pmod(xxhash64("node"), "lanes"), lit(False)
    )
    indexed_sets = sets.join(
        salt_counts, "shard", "left" if at_home else "inner"
    ).select(
        *task_cols,
        explode(sequence(lit(0), coalesce("lanes", lit(1)) - 1)).alias("lane"),
        lit(True).alias("resident"),
    )
    is_query = ~col("resident") | ((col("lane") == 0) & lit(at_home))
    return materialize(
        indexed_sets.union(query_sets).withColumn("searches", is_query), "seats"
    )


def _build_forest(assignments: DataFrame, search: _SearchContext) -> DataFrame:
    texts, width, percent, _, count_links = search
    total_load = assignments.agg(F.sum(col("n_shingles") + _SET_WEIGHT)).first()[0] or 0
    # Near-duplicates compress so well that shuffle size is a poor estimate of the workload.
    n_tasks = compute_task_count(
        assignments.sparkSession, total_load, _SHINGLES_PER_TASK
    )
    grouped = (
        assignments.join(texts, "row")
        .repartition(n_tasks, "shard", "lane")
        .groupBy("shard", "lane")
    )
    forest = grouped.applyInArrow(
        lambda group: _search_shard(group, width, percent, count_links), _FOREST_SCHEMA
    )
    return materialize(forest, "forest")


def _search_shard(
    assignments: pa.Table, width: int, percent: int, count_links: bool
) -> pa.Table:
    """Return the new tree ``root`` and matching row count of each set matched in this task."""
    assignments = assignments.sort_by(
        [("resident", "descending"), ("n_shingles", "ascending")]
    )
    sets = shingle_sets(assignments["text"].combine_chunks(), width)
    trees = assignments["tree"].to_numpy()
    copies = assignments["copies"].to_numpy()
    indexed_sizes = assignments["n_shingles"].filter(assignments["resident"]).to_numpy()
    index = InvertedIndex(sets[: len(indexed_sizes)])
    roots = trees.copy()
    link_counts = np.zeros_like(trees)

    # Run routed queries first, since a hub among them can connect most indexed sets in one search.
    for query_id in np.flatnonzero(assignments["searches"])[::-1]:
        size = len(sets[query_id])
        start, end = np.searchsorted(
            indexed_sizes, [-(-size * percent // 100), size * 100 // percent + 1]
        )
        eligible_ids = np.arange(
            query_id + 1 if query_id < len(indexed_sizes) else start, end
        )
        if not count_links:
            eligible_ids = eligible_ids[roots[eligible_ids] != roots[query_id]]
        if not len(eligible_ids):
            continue
        id_range = range(eligible_ids[0], eligible_ids[-1] + 1)
        min_overlaps = -(-percent * (size + indexed_sizes) // (100 + percent))
        candidates, overlaps = index.search(
            sets[query_id], int(min_overlaps[id_range.start]), id_range
        )
        matches = candidates[overlaps >= min_overlaps[candidates]]
        if len(matches):
            link_counts[matches] += copies[query_id]
            link_counts[query_id] += copies[matches].sum()
            roots_to_merge = np.append(roots[matches], roots[query_id])
            roots[np.isin(roots, roots_to_merge, kind="sort")] = roots_to_merge.min()
    return pa.table({"tree": trees, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _merge_trees(sets: DataFrame, forest: DataFrame) -> DataFrame:
    """Assign a single ``tree`` id to all sets whose trees are connected in the forest."""
    components = connected_components(
        forest.filter("tree != root").select("tree", "root")
    )
    tree_components = components.select(col("node").alias("tree"), "component")
    merged = null_safe_join(sets, tree_components, ["tree"], "left")
    return merged.withColumn("tree", coalesce("component", "tree")).drop("component")
