"""Route each shingle set to the index shards it needs to query.

Two similar sets share a shingle that is in the larger set's prefix (its rarest shingles) and in a
shorter prefix of the smaller set. An inverted index maps each shingle and role to its shards.

Both routing functions take sets with ``node``, ``shard``, ``n_shingles`` and ``rarest`` columns,
and return distinct (``node``, ``shard``) pairs, excluding each node's own shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillbook.operators.joins import null_safe_join
from tillbook.sources.scratch import materialize

_JOIN_KEYS = ["shingle", "as_smaller"]
# Prefix shingles per set used to look up hubs. Hubs are an optimization and do not affect results.
_HUB_SHINGLES = 8


def route_to_higher_ranks(sets: DataFrame, rank: Column, percent: int) -> DataFrame:
    """Route each set to every shard that could contain a similar set with a higher ``rank``."""
    entries = _prefix_entries(sets, percent, rank.alias("rank"))
    rank_bounds = entries.groupBy("shingle").agg(
        F.min("rank").alias("lowest"), F.max("rank").alias("highest")
    )
    multi_rank_entries = null_safe_join(
        entries, rank_bounds.filter("lowest < highest").drop("lowest"), ["shingle"]
    )
    entries = _explode_roles(materialize(multi_rank_entries, "contested"))
    shard_index = _build_shard_index(entries, F.max("rank").alias("shard_rank"))
    # Sets with a shingle's highest rank never probe the index for it, however many are tied.
    probes = entries.filter("rank < highest")
    return _filter_by_set_size(
        probes.join(shard_index, _JOIN_KEYS).filter("rank < shard_rank"), percent
    )


def route_hubs(sets: DataFrame, percent: int) -> DataFrame:
    """Route each rare shingle's hub to the shards whose sets request it.

    The hub is the set with the smallest fraction of even rarer shingles. Among near-duplicates it
    is the least edited one, which most others match. Each set requests hubs for the few prefix
    shingles with the smallest hashes, so similar sets request the same hubs.
    """
    hub_score = ((F.size("rarest") - col("place")) / col("n_shingles")).alias(
        "plainness"
    )
    hash_cutoff = array_max(F.slice(sort_array("rarest"), 1, _HUB_SHINGLES))
    entries = _prefix_entries(
        sets.withColumn("last_call", hash_cutoff), percent, hub_score, "last_call"
    )
    hub_requests = _explode_roles(entries.filter("shingle <= last_call"))
    hub = F.max(struct("plainness", "node", "home", "n_shingles"))
    hubs = (
        hub_requests.groupBy(_JOIN_KEYS)
        .agg(hub.alias("hub"))
        .select(*_JOIN_KEYS, "hub.*")
    )
    return _filter_by_set_size(
        null_safe_join(_build_shard_index(hub_requests), hubs, _JOIN_KEYS), percent
    )


def _prefix_entries(
    sets: DataFrame, percent: int, *extra_columns: Column | str
) -> DataFrame:
    """Explode each set's prefix. ``leads`` marks the shorter prefix used for a pair's smaller set."""
    size = col("n_shingles")
    prefix_reduction = ceil(size * 2 * percent / (100 + percent)) - ceil(
        size * percent / 100
    )
    in_short_prefix = (col("place") < F.size("rarest") - prefix_reduction).alias(
        "leads"
    )
    shingles = sets.select("*", posexplode("rarest").alias("place", "shingle"))
    return shingles.select(
        "node",
        col("shard").alias("home"),
        size,
        "shingle",
        in_short_prefix,
        *extra_columns
    )


def _explode_roles(entries: DataFrame) -> DataFrame:
    roles = when(col("leads"), lit([False, True])).otherwise(lit([False]))
    return entries.withColumn("as_smaller", explode(roles))


def _build_shard_index(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Map each shingle and probe role to the shards that contain sets in the opposite role."""
    probe_role = (~col("as_smaller")).alias("as_smaller")
    return entries.groupBy("shingle", probe_role, col("home").alias("shard")).agg(
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
        *extra_aggs
    )


def _filter_by_set_size(matches: DataFrame, percent: int) -> DataFrame:
    """Keep index matches to other shards whose set sizes could meet the similarity threshold."""
    size = col("n_shingles")
    min_size = col("smallest")
    max_size = col("largest")
    has_larger = (max_size >= size) & (min_size * percent <= size * 100)
    has_smaller = (min_size < size) & (max_size * 100 >= size * percent)
    return (
        matches.filter(col("shard") != col("home"))
        .filter(when(col("as_smaller"), has_larger).otherwise(has_smaller))
        .select("node", "shard")
        .distinct()
    )
