"""Find each document's rarest shingles by corpus-wide document frequency, for prefix filtering.

Two sufficiently similar sets must share one of their rarest few shingles. For most documents these
occur nowhere else, which prunes the document from a similarity join before pairs are generated.

A corpus has as many shingles as words, so they are shuffled as packed binary arrays. Documents are
partitioned into blocks. Each block pre-aggregates its shingle counts and shuffles them to hash
buckets, and each bucket returns the totals for shingles that occur in multiple documents. However
frequent a shingle is, it is sent to its bucket at most once per block.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, octet_length, pmod

from tillbook.llm.arrays import (
    lengths_to_offsets,
    lookup_indices,
    texts_to_buffers,
    slice_text_batches,
)
from tillbook.llm.tables import row_key, sanitize_text
from tillbook.llm.words import shingle_sets
from tillbook.sources.scratch import materialize

# Target bytes of text that a task shingles at a time. Each document adds a fixed overhead.
BLOCK_BYTES = 4 << 20
_DOCUMENT_BYTES = 64

_POSTING_SCHEMA = "block int, bucket int, keys binary, counts binary"
_PROFILE_SCHEMA = (
    "doc_id long, row_hash long, n_shingles long, "
    "fingerprint binary, anchor long, rarest array<long>, text string"
)
_CANDIDATE_TYPE = pa.struct(
    {"fingerprint": pa.binary(), "anchor": pa.int64(), "rarest": pa.list_(pa.int64())}
)


def build_shingle_profiles(
    docs: DataFrame, width: int, percent: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's key and ``n_shingles``, plus extra fields for near-duplicate candidates.

    A candidate is a row that could be at least ``percent`` similar to another. It keeps its ``text``
    and gets a 128-bit ``fingerprint`` of its shingle set, an ``anchor`` that similar sets tend to
    share, and its ``rarest`` shingles that also occur in other documents, by ascending frequency.
    Any two sets that meet the threshold have one of these rarest shingles in common.
    """
    blocks, n_blocks = partition_into_blocks(docs, block_bytes)
    totals = (
        blocks.groupBy("block")
        .applyInArrow(
            lambda block: _count_block_shingles(block, width, n_blocks), _POSTING_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(_aggregate_shingle_totals, _POSTING_SCHEMA)
    )
    return (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(
            lambda block, block_totals: _profile_block(
                block, block_totals, width, n_blocks, percent
            ),
            _PROFILE_SCHEMA,
        )
    )


def partition_into_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Hash-partition documents into blocks of about ``block_bytes``.

    Returns each row's key, text and ``block``, along with the number of blocks. Assignments are
    stable across recomputation. Rows with the same id and text are salted across blocks if their
    duplicates would overflow a block.
    """
    rows = docs.select(*row_key(), sanitize_text())
    size = octet_length("text") + _DOCUMENT_BYTES
    bytes_by_key = rows.groupBy("doc_id", "row_hash").agg(
        F.sum(size).alias("bytes"), (F.sum(size) - F.max(size)).alias("repeated")
    )
    total_bytes, max_duplicate_bytes = (
        bytes_by_key.agg(F.sum("bytes"), F.max("repeated")).fillna(0).first()
    )
    n_blocks = max(
        total_bytes // block_bytes + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    if max_duplicate_bytes > block_bytes:
        # Salt duplicates with a generated id, materialized so that it is stable across reads.
        rows = materialize(
            rows.withColumn("number", monotonically_increasing_id()), "numbered"
        )
    block = pmod(F.hash(*rows.drop("text").columns), lit(n_blocks))
    return rows.withColumn("block", block).drop("number").repartition("block"), n_blocks


def _count_block_shingles(block: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Count each shingle's document frequency within a block, returning one row per bucket."""
    shingles = np.concatenate(_block_shingle_sets(block, width))
    bucketed_keys, counts = np.unique(
        _bucketed_keys(shingles, n_buckets), return_counts=True
    )
    bucket_starts = np.flatnonzero(np.diff(bucketed_keys >> 32, prepend=-1))
    offsets = np.append(bucket_starts, len(bucketed_keys))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(bucket_starts)),
            "bucket": (bucketed_keys[bucket_starts] >> 32).astype(np.int32),
            "keys": _pack_uint32(bucketed_keys, offsets),
            "counts": _pack_uint32(counts, offsets),
        }
    )


def _aggregate_shingle_totals(posts: pa.Table) -> pa.Table:
    """Return corpus-wide totals for each block's shingles that occur in multiple documents."""
    (keys, offsets), (counts, _) = _unpack_uint32(posts["keys"]), _unpack_uint32(
        posts["counts"]
    )
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.minimum(np.bincount(codes, counts), np.iinfo(np.uint32).max)[codes]
    shared_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    return (
        posts.select(["block", "bucket"])
        .append_column("keys", _pack_uint32(keys[shared_indices], offsets))
        .append_column("counts", _pack_uint32(totals[shared_indices], offsets))
        .filter(np.diff(offsets) > 0)
    )


def _profile_block(
    block: pa.Table, totals: pa.Table, width: int, n_buckets: int, percent: int
) -> pa.Table:
    (keys, offsets), (counts, _) = _unpack_uint32(totals["keys"]), _unpack_uint32(
        totals["counts"]
    )
    shared_keys = (
        np.repeat(totals["bucket"].to_numpy().astype(np.int64), np.diff(offsets)) << 32
        | keys
    )
    sets = _block_shingle_sets(block, width)
    sizes = np.array([len(shingles) for shingles in sets])
    # Shingles missing from the totals get index -1, which selects the appended frequency of 1.
    frequencies = np.append(counts, 1)[
        lookup_indices(_bucketed_keys(np.concatenate(sets), n_buckets), shared_keys)
    ]
    candidates = pa.array(
        [
            _build_candidate(
                shingles, frequencies[start : start + len(shingles)], percent
            )
            for shingles, start in zip(sets, lengths_to_offsets(sizes))
        ],
        _CANDIDATE_TYPE,
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "row_hash": block["row_hash"],
            "n_shingles": sizes,
            **dict(zip(_CANDIDATE_TYPE.names, candidates.flatten())),
            "text": pc.if_else(candidates.is_valid(), block["text"], None),
        }
    )


def _build_candidate(
    shingles: np.ndarray, frequencies: np.ndarray, percent: int
) -> tuple | None:
    """Return the fingerprint, anchor and rarest shingles, or None if too few shingles are shared."""
    is_shared = frequencies > 1
    overlap_slack = np.count_nonzero(is_shared) - max(
        (len(shingles) * percent + 99) // 100, 1
    )
    if overlap_slack < 0:
        return None
    rarest = shingles[is_shared][
        np.argsort(frequencies[is_shared], kind="stable")[: overlap_slack + 1]
    ]
    return xxhash.xxh3_128_digest(shingles), shingles[is_shared][0], rarest


def _block_shingle_sets(block: pa.Table, width: int) -> list[np.ndarray]:
    batches = slice_text_batches(block.to_batches())
    return [
        shingles for batch in batches for shingles in shingle_sets(batch["text"], width)
    ]


def _bucketed_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Encode each shingle's bucket in the high 32 bits and its key within the bucket in the low 32.

    Rare key collisions inflate a shingle's frequency. This is safe because all documents see the
    same frequencies, and prefix filtering finds every similar pair under any consistent ordering.
    """
    return (shingles >> 32) % n_buckets << 32 | shingles & 0xFFFFFFFF


def _pack_uint32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the low 32 bits of ``values`` into one binary value per pair of consecutive offsets."""
    low_bits = values.astype(np.uint32)
    return pa.array(
        [low_bits[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )


def _unpack_uint32(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = texts_to_buffers(values.combine_chunks())
    return data.view(np.uint32), offsets // 4
