"""NumPy views of Arrow batches for vectorized text processing on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Bytes of text per slice. Bounds memory use, since intermediate arrays are about 20x the input.
SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into a single index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each contiguous segment. Empty segments sum to 0."""
    is_nonempty = lengths > 0
    nonempty_sums = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty]
    )
    sums = np.zeros(len(lengths), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def lookup_indices(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def texts_from_buffers(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a UTF-8 data buffer and offsets without copying the data."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers).cast(
        pa.string()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per contiguous segment of values."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes sum to roughly ``target_size``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with roughly ``target_size`` bytes of ``text`` each."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_size
        ):
            yield batch[row_slice]
        # Workers are reused across tasks, and Arrow's pool would otherwise retain all its memory.
        pa.default_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to a non-null text column, chunked by ``slice_by_size``."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_size(sizes)]
        )

    return arrow_udf(apply_in_slices, return_type)(text)
