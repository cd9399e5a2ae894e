"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size blocks.

The mix is a sequence of word blocks. A source that has been allocated k blocks has the quotient
weight / (2k + 1), and the next block goes to the highest quotient. Every prefix of the sequence is
itself a proportional allocation, so splitting it into shards gives every shard integer quotas close
to the weights. Each source is capped at ``max_epochs`` passes, and the remainder is redistributed
to the others. The seed only determines which blocks fill the quotas once they are fixed.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from tillbook.llm.arrays import map_texts
from tillbook.llm.tables import replicate_rows, row_key, sanitize_text
from tillbook.llm.words import count_words
from tillbook.operators.joins import null_safe_join
from tillbook.operators.ordering import (
    assign_range_blocks,
    with_running_totals,
    with_exclusive_prefix_sums,
    with_global_row_number,
)
from tillbook.sources.scratch import materialize

MAX_BLOCK_WORDS = 2048
BLOCKS_PER_SOURCE = 1024

_BIDS_PER_ROW = 1024
# A prime larger than any block count, so multiplying by it modulo that count is a permutation.
_PRIME = 2**61 - 1


class MixPlan(NamedTuple):
    """The three tables that define a data mix.

    ``quotas``: the number of ``blocks`` each ``shard`` takes from each ``source``.
    ``pieces``: the document segments in each ``shard``, ``source`` and ``block``. A segment has
    length ``words``, starts at ``first_word`` of ``doc_id`` and is placed at ``offset`` in the
    block. All indices are zero-based.
    ``documents``: each input row's key, source, ``size``, ``source_size``, its source's ``target``
    and the number of words ``taken`` from it, including repeats.
    """

    quotas: DataFrame
    pieces: DataFrame
    documents: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int | None = None,
    blocks_per_shard: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``fraction`` times the total word count, using each ``source``'s ``weight``.

    Targets are proportional to the weights but capped at ``max_epochs`` times the source size,
    with the excess redistributed. Each source ends up within about one block of its target. The
    default block size gives the average source ``BLOCKS_PER_SOURCE`` blocks and is capped at
    ``MAX_BLOCK_WORDS``. The same rows and seed give the same mix, regardless of partitioning.

    Words are delimited by ASCII whitespace; texts that are null or have no words are never
    sampled. A null source is treated like any other. Sources without a positive weight get no
    blocks, and multiple weights for a source are summed. Ties go to the source that sorts first.
    Each row is a separate document, regardless of its id. Other columns are ignored, and empty
    input gives an empty mix.
    """
    if fraction < 0 or min(max_epochs, blocks_per_shard) < 1 or (block_words or 1) < 1:
        raise ValueError(
            "the share must not be negative, and the other sizes must be positive"
        )
    word_count = map_texts(count_words, "long", sanitize_text()).alias("size")
    doc_sizes = docs.select(*row_key("source"), "source", word_count)
    doc_sizes = materialize(
        doc_sizes.withColumn("row", monotonically_increasing_id()), "sizes"
    )
    sources = null_safe_join(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights.groupBy("source").agg(
            F.sum(col("weight").cast("double")).alias("weight")
        ),
        ["source"],
        "left",
    )
    sources = materialize(
        sources.withColumn("most", col("source_size") * max_epochs), "sources"
    )
    n_sources, total_words = sources.agg(count("*"), F.sum("source_size")).first()
    budget = fraction * (total_words or 0)
    block_size = (
        block_words
        or int(min(budget / (BLOCKS_PER_SOURCE * n_sources or 1), MAX_BLOCK_WORDS))
        or 1
    )

    eligible_sources = sources.filter("weight > 0 AND most > 0")
    capped = eligible_sources.select(
        "source", "weight", ceil(col("most") / block_size).alias("most")
    )
    quotas = materialize(
        apportion(capped, round(budget / block_size), blocks_per_shard), "quotas"
    )
    block_counts = quotas.groupBy("source").agg(F.sum("blocks").alias("won"))
    allocations = materialize(
        null_safe_join(sources, block_counts, ["source"]), "winners"
    )
    sampled = _sample_blocks(null_safe_join(quotas, allocations, ["source"]), seed)
    pieces = null_safe_join(
        _split_into_blocks(doc_sizes, allocations, block_size, seed),
        sampled,
        ["source", "block"],
    )

    uncapped_target = greatest("weight", lit(0.0)) * _words_per_weight(
        eligible_sources, budget
    )
    targets = sources.select(
        "source", "source_size", least(uncapped_target, "most").alias("target")
    )
    documents = (
        null_safe_join(doc_sizes, targets, ["source"])
        .join(pieces.groupBy("row").agg(F.sum("words").alias("taken")), "row", "left")
        .fillna(0, ["taken"])
    )
    return MixPlan(quotas.drop("held"), pieces.drop("row"), documents.drop("row"))


def mix_documents(docs: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """Replicate each row as many times as ``plan_mix`` samples it, preserving all columns.

    At most one document per source is partially sampled, and it is rounded to whole copies.
    """
    planned = plan_mix(docs, weights, **options).documents
    copies = F.round(col("taken") / greatest("size", lit(1)))
    return replicate_rows(docs, planned, copies, "source")


def apportion(sources: DataFrame, n_blocks: int, blocks_per_shard: int) -> DataFrame:
    """Compute the quota of ``blocks`` for each ``shard`` and ``source``.

    ``held`` is the number of blocks allocated to the source in earlier shards. Every source must
    have a positive ``weight`` and a capacity, ``most``, of at least one block.
    """
    last_index = least("most", lit(max(n_blocks, 1))) - 1
    # Generate quotients in chunks so that a large source is spread across many tasks.
    chunks = sources.withColumn(
        "first", explode(sequence(lit(0), last_index, lit(_BIDS_PER_ROW)))
    ).repartition("source", "first")
    block_indices = sequence(
        "first", least(col("first") + _BIDS_PER_ROW - 1, last_index)
    )
    candidates = chunks.select("source", "weight", explode(block_indices).alias("held"))
    quotient = col("weight") / (2 * col("held") + 1)
    return (
        with_global_row_number(
            candidates, [quotient.desc(), asc_nulls_last("source"), "held"], "seat"
        )
        .filter(col("seat") <= n_blocks)
        .groupBy(expr(f"(seat - 1) div {blocks_per_shard}").alias("shard"), "source")
        .agg(count("*").alias("blocks"), F.min("held").alias("held"))
    )


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute the words per unit of weight after redistributing the excess of capped sources.

    Assuming the wrong set of capped sources underestimates this rate. The capped sources have the
    lowest capacity-to-weight ratios, so the rate is the maximum over all split points in that order.
    """
    ordered = assign_range_blocks(
        sources, [(col("most") / col("weight")).desc(), "source"]
    )
    splits = with_exclusive_prefix_sums(
        ordered, richer_most=col("most"), richer_weight=col("weight")
    )
    total_capacity = sources.agg(F.sum("most")).first()[0] or 0
    remaining_budget = budget - (total_capacity - col("richer_most") - col("most"))
    return (
        splits.agg(
            F.max(remaining_budget / (col("richer_weight") + col("weight")))
        ).first()[0]
        or 0.0
    )


def _sample_blocks(quotas: DataFrame, seed: int) -> DataFrame:
    """Fill each quota from a seeded permutation of the blocks allocated to its source."""
    sample_index = explode(sequence("held", col("held") + col("blocks") - 1))
    permuted = col("turn").cast("decimal(19)") * _PRIME + xxhash64(lit(seed), "source")
    block_index = pmod(permuted, "won").cast("long")
    return quotas.withColumn("turn", sample_index).select(
        "shard", "source", block_index.alias("block")
    )


def _split_into_blocks(
    doc_sizes: DataFrame, allocations: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Concatenate each source's documents, reshuffled per epoch, and split them into blocks."""
    n_epochs = ceil(least(col("won") * block_size, "most") / col("source_size"))
    doc_epochs = null_safe_join(
        doc_sizes.filter("size > 0"), allocations, ["source"]
    ).select(*doc_sizes.columns, explode(sequence(lit(1), n_epochs)).alias("epoch"))
    sort_key = xxhash64(lit(seed), "epoch", "doc_id", "row_hash")
    concatenated = with_running_totals(
        assign_range_blocks(doc_epochs, ["source", "epoch", sort_key, "row"]),
        ["source"],
        ["place_in_block"],
        {"size": col("size")},
    )
    doc_start = col("running_size") - col("size")
    doc_end = col("running_size")
    block_indices = sequence(
        _block_index(doc_start, block_size), _block_index(doc_end - 1, block_size)
    )
    block_start = col("block") * block_size
    piece_start = greatest(doc_start, block_start)
    return concatenated.withColumn("block", explode(block_indices)).select(
        "source",
        "block",
        (piece_start - block_start).alias("offset"),
        "row",
        "doc_id",
        (piece_start - doc_start).alias("first_word"),
        (least(doc_end, block_start + block_size) - piece_start).alias("words"),
    )


def _block_index(word_offset: Column, block_size: int) -> Column:
    return call_function("div", word_offset, lit(block_size))
