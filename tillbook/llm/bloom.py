"""A size-bounded Bloom filter for discarding non-matching hashes before a join."""

from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

# The filter uses 1 to 64 MiB. Overfilling it adds false positives but never false negatives.
_MIN_CELLS = 1 << 17
_MAX_CELLS = 1 << 23
# A hash's low bits select a 64-bit cell; the six bits at each shift select a bit within that cell.
_BIT_SHIFTS = (40, 46, 52)


class BloomFilter(NamedTuple):
    cells: Broadcast

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of hashes that match the filter, including any false positives."""
        cells = self.cells.value[hashes & (len(self.cells.value) - 1)]
        candidates = np.flatnonzero(cells)
        for shift in _BIT_SHIFTS:
            candidates = candidates[
                cells[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates


def build_bloom_filter(df: DataFrame, column: str) -> BloomFilter:
    """Build a Bloom filter from a column of 64-bit hashes, collecting at most one row per cell."""
    num_cells = min(max(1 << df.count().bit_length(), _MIN_CELLS), _MAX_CELLS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int({column} >> {shift} & 63))" for shift in _BIT_SHIFTS
    )
    nonzero_cells = (
        df.groupBy(col(column).bitwiseAND(num_cells - 1).alias("cell"))
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return BloomFilter(df.sparkSession.sparkContext.broadcast(cells))
