"""Hilbert curve sharding over multiple metadata columns, implemented in pure Spark SQL.

Sorting by one column enables file skipping on that column only. Consecutive cells of a Hilbert
curve are close in every dimension, so each curve segment covers a narrow range of all of them,
and Parquet statistics can prune files on whichever dimension a reader filters by.
"""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    get,
    getbit,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
)

from tillbook.operators.ordering import assign_range_blocks, with_exclusive_prefix_sums
from tillbook.session import run_concurrently

MAX_DIMENSIONS = 6

_ADDED_COLUMNS = ("curve_index", "shard", "slot")


def assign_hilbert_shards(
    rows: DataFrame,
    dimensions: Sequence[Column],
    size: Column,
    n_shards: int,
    ties: Sequence[Column] = (),
    bits: int = 8,
) -> DataFrame:
    """Add zero-based ``curve_index``, ``shard`` and ``slot`` (row number within the shard) columns.

    Each dimension, of any sortable type, is quantised to ``bits`` bits by rank, with nulls first.
    The curve is split into ranges of equal total ``size``, to within the largest row. A null size
    counts as 0, and a size of 1 gives equal row counts. Rows in the same cell are ordered by
    ``ties``, and a dense cell can span shards. Duplicate rows each get their own slot. Input columns
    are preserved unless they clash with the three new names. Empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    quantise = partial(_quantised_rank, rows, rows.count(), bits)
    coordinates = run_concurrently(
        rows.sparkSession, (partial(quantise, column) for column in dimensions)
    )
    indexed = rows.select(
        struct("*").alias("row"),
        hilbert_index(coordinates, bits).alias("curve_index"),
        coalesce(size.cast("long"), lit(0)).alias("size"),
        *(tiebreaker.alias(f"tie_{i}") for i, tiebreaker in enumerate(ties)),
    )
    blocks = assign_range_blocks(indexed, ["curve_index", *indexed.columns[3:]])
    # Safe to broadcast: ranges end at block or shard boundaries, so there are fewer than blocks + shards.
    shard_ranges = broadcast(_split_into_shard_ranges(blocks, n_shards))
    offset = col("place_in_block") - col("first_place")
    input_columns = [
        col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    return (
        blocks.join(shard_ranges, "block")
        .filter(offset.between(0, col("rows") - 1))
        .select(
            *input_columns,
            "curve_index",
            "shard",
            (col("first_slot") + offset).alias("slot"),
        )
        .sortWithinPartitions("shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Large shards are written by multiple tasks."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a cell whose coordinates are integers below ``2 ** bits``."""
    n_dims = len(coordinates)
    if not (1 <= n_dims <= MAX_DIMENSIONS and 1 <= bits <= min(12, 63 // n_dims)):
        raise ValueError(
            f"take 1 to {MAX_DIMENSIONS} dimensions of 1 to 12 bits, 63 bits in all"
        )
    transitions = expr(f"array({', '.join(map(str, _build_state_table(n_dims)))})")

    def apply_transition(acc: Column, level: Column) -> Column:
        corner = sum(
            getbit(acc[f"x{axis}"], level) * (1 << axis) for axis in range(n_dims)
        )
        transition = transitions[shiftleft(acc["state"], n_dims) + corner]
        index = shiftleft(acc["index"], n_dims) + transition % (1 << n_dims)
        return acc.withField("state", shiftright(transition, n_dims)).withField(
            "index", index
        )

    initial = struct(
        *(coordinate.alias(f"x{axis}") for axis, coordinate in enumerate(coordinates)),
        lit(0).alias("state"),
        lit(0).cast("long").alias("index"),
    )
    return aggregate(sequence(lit(bits - 1), lit(0)), initial, apply_transition)[
        "index"
    ]


def _build_state_table(n_dims: int) -> list[int]:
    """Build the Hilbert curve's state transition table (Hamilton and Rau-Chaplin, 2008).

    A state is the corner at which the curve enters a cube and the axis along which it leaves. The
    entry for ``state << n_dims | corner`` holds the rank of that corner's sub-cube in its low bits,
    and the state inside the sub-cube in its high bits.
    """
    n_corners = 1 << n_dims

    def to_gray_code(value: int) -> int:
        return value ^ value >> 1

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> (n_dims - shift)) % n_corners

    transitions = [0] * (n_dims * n_corners * n_corners)
    for axis, entry, rank in product(range(n_dims), range(n_corners), range(n_corners)):
        corner = entry ^ rotate_left(to_gray_code(rank), axis + 1)
        even_rank = max(rank - 1, 0) & ~1
        next_entry = entry ^ rotate_left(to_gray_code(even_rank), axis + 1)
        flipped_bit = (
            (to_gray_code(even_rank + 1) ^ to_gray_code(even_rank + 2)).bit_length() - 1
            if rank
            else 0
        )
        next_state = (axis + flipped_bit + 1) % n_dims << n_dims | next_entry
        transitions[(axis << n_dims | entry) << n_dims | corner] = (
            next_state << n_dims | rank
        )
    return transitions


def _quantised_rank(
    rows: DataFrame, count: int, bits: int, dimension: Column
) -> Column:
    """Return the exact midrank of a row's value among all rows, scaled to ``[0, 2 ** bits)``."""
    value_counts = assign_range_blocks(
        rows.groupBy(dimension.alias("value")).count(), ["value"]
    )
    level = floor((col("lower") + col("count") / 2) / count * (1 << bits))
    bins_df = (
        with_exclusive_prefix_sums(value_counts, lower=col("count"))
        .filter(col("value").isNotNull())
        .groupBy(level.alias("level"))
        .agg(F.min("value").alias("lowest"))
    )
    bins = sorted(bins_df.collect(), key=lambda row: row.level)
    lower_bounds = array(
        *(lit(row.lowest).cast(value_counts.schema["value"].dataType) for row in bins)
    )

    def binary_search_step(position: Column, stride: Column) -> Column:
        meets_bound = get(lower_bounds, position + stride - 1) <= dimension
        return position + when(meets_bound, stride).otherwise(0)

    position = aggregate(
        lit([1 << bit for bit in range(bits, -1, -1)]), lit(0), binary_search_step
    )
    return lit([0, *(row.level for row in bins)])[position]


def _split_into_shard_ranges(blocks: DataFrame, n_shards: int) -> DataFrame:
    """Split sorted blocks into per-shard ranges, assigning rows by their cumulative size midpoint."""
    total_size = blocks.agg(F.sum("size")).first()[0] or 1
    scaled_midpoint = (col("size_before") + col("size") / 2) * n_shards / total_size
    shard_ranges = (
        with_exclusive_prefix_sums(blocks, size_before=col("size"))
        .groupBy(
            "block",
            least(scaled_midpoint.cast("int"), lit(n_shards - 1)).alias("shard"),
        )
        .agg(F.min("place_in_block").alias("first_place"), F.count("*").alias("rows"))
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy("shard").orderBy("block"))
    return shard_ranges.withColumn("first_slot", cumulative_rows - col("rows"))
