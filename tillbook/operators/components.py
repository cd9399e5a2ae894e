"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

In each pass, every node merges into the neighbour with the smallest hash. This shrinks the
graph by a constant factor regardless of topology, so even a long chain needs only a logarithmic
number of passes, each on fewer edges than the last.

Hash ordering only halves a star, so the first passes order by node id instead. They collapse
cliques and stars of any size, which make up most duplicate graphs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillbook.operators.joins import null_safe_join
from tillbook.sources.scratch import materialize

_PASSES_BY_ID = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its component's smallest id and ``component_size``.

    ``edges`` has two columns of non-null node ids; direction and duplicates are ignored. It is
    read several times and should be materialized.
    """
    edges = edges.toDF("one", "other")
    merges = []
    while not merges or not edges.isEmpty():
        merges.append(materialize(_merge_targets(edges, seed=len(merges)), "merges"))
        edges = materialize(_contract_edges(edges, merges[-1]), "edges")

    roots = merges.pop()
    for mapping in reversed(merges):
        joined = null_safe_join(
            mapping, roots.toDF("target", "root"), ["target"], "left"
        )
        roots = joined.select("node", coalesce("root", "target").alias("target"))
    roots = materialize(roots, "components")
    components = roots.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return null_safe_join(roots, components, ["target"]).drop("target")


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each node's ``target``: itself or a neighbour, whichever sorts first in this pass."""
    src_key, dst_key = (
        col(endpoint) if seed < _PASSES_BY_ID else xxhash64(lit(seed), endpoint)
        for endpoint in ("one", "other")
    )
    candidates = edges.select(
        explode(array("one", "other")).alias("node"),
        when(src_key < dst_key, col("one")).otherwise(col("other")).alias("target"),
        least(src_key, dst_key).alias("place"),
    )
    return candidates.groupBy("node").agg(min_by("target", "place").alias("target"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in ("one", "other"):
        edges = null_safe_join(
            edges, merges.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    return (
        edges.filter(col("new_one") != col("new_other"))
        .select(least("new_one", "new_other"), greatest("new_one", "new_other"))
        .toDF("one", "other")
        .distinct()
    )
