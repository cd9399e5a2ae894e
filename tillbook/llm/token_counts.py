"""Count tokens without materializing token ids, encoding each distinct pre-token only once.

A document's count is the sum of frequency times piece count over its pre-tokens. Word frequencies
make that join heavily skewed, so it is split in two. The most common pre-tokens are broadcast and
looked up map-side, and only the rare ones, none of which is a hot key, are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from tillbook.llm.arrays import (
    to_list_array,
    segment_ids,
    lookup_indices,
    segment_sums,
    slice_text_batches,
)
from tillbook.llm.pre_tokens import TokenizerFile, read_tokenizer
from tillbook.llm.tables import sanitize_text
from tillbook.sources.scratch import materialize

_MAX_COMMON_PRE_TOKEN_BYTES = 32
_DOCUMENT_COUNTS_SCHEMA = (
    "doc_id long, n_bytes long, common_pieces long, "
    "rare array<struct<pre_token: string, frequency: long>>"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_limit: int = 1 << 19
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size ``n_bytes`` and untruncated token count ``n_tokens``.

    Counts match the tokenizer library's, excluding BOS, EOS and padding tokens. Only the driver
    needs the tokenizer file. At most ``broadcast_limit`` pre-tokens, of 32 bytes or less, are
    broadcast; this limit does not affect results.

    Null text is treated as empty and has no tokens. Rows with null or duplicate ids are counted
    separately. Other columns are ignored, and empty input returns an empty result.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    vocabulary = (
        texts.mapInArrow(
            partial(_count_pre_tokens, tokenizer), "pre_token string, uses long"
        )
        .groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .mapInArrow(
            partial(_count_pieces, tokenizer),
            "pre_token string, uses long, pieces long",
        )
    )
    vocabulary = materialize(vocabulary, "pre-tokens")

    common_vocabulary = _most_common_pre_tokens(vocabulary, broadcast_limit).select(
        "pre_token", "pieces"
    )
    common = docs.sparkSession.sparkContext.broadcast(common_vocabulary.toArrow())
    doc_counts = texts.mapInArrow(
        partial(_count_per_document, tokenizer, common), _DOCUMENT_COUNTS_SCHEMA
    )
    doc_counts = materialize(
        doc_counts.withColumn("row", monotonically_increasing_id()), "tallies"
    )
    rare_counts = (
        doc_counts.select("row", inline("rare"))
        .join(vocabulary, "pre_token")
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("pieces")).alias("rare_pieces"))
    )
    n_tokens = col("common_pieces") + coalesce("rare_pieces", lit(0))
    return doc_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _most_common_pre_tokens(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short pre-tokens, in whole log-frequency buckets."""
    short_pre_tokens = vocabulary.filter(
        octet_length("pre_token") <= _MAX_COMMON_PRE_TOKEN_BYTES
    )
    frequency_bucket = floor(4 * log2("uses"))
    cumulative_count = 0
    for bucket, count in sorted(
        short_pre_tokens.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count > limit:
            return short_pre_tokens.filter(frequency_bucket > bucket)
    return short_pre_tokens


def _count_pre_tokens(
    tokenizer: TokenizerFile, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        pre_tokens, _ = tokenizer.pre_tokens(batch["text"])
        yield pa.record_batch(
            pre_tokens.value_counts().flatten(), ["pre_token", "uses"]
        )


def _count_pieces(
    tokenizer: TokenizerFile, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    piece_counter = tokenizer.piece_counter()
    for batch in batches:
        piece_counts = pa.array(
            piece_counter(batch["pre_token"].to_pylist()), pa.int64()
        )
        yield batch.append_column("pieces", piece_counts)


def _count_per_document(
    tokenizer: TokenizerFile, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's total piece count for common pre-tokens and frequencies of rare ones."""
    common_piece_counts = common.value["pieces"].to_numpy()
    for batch in slice_text_batches(batches):
        pre_tokens, per_text = tokenizer.pre_tokens(batch["text"])
        encoded = pre_tokens.dictionary_encode()
        codes = encoded.indices.to_numpy()
        common_codes = lookup_indices(common.value["pre_token"], encoded.dictionary)
        piece_counts = np.full(len(encoded.dictionary), -1)
        piece_counts[common_codes[common_codes >= 0]] = common_piece_counts[
            common_codes >= 0
        ]

        is_rare = (piece_counts < 0)[codes]
        text_ids = segment_ids(per_text)
        pairs, frequencies = np.unique(
            text_ids[is_rare] << 32 | codes[is_rare], return_counts=True
        )
        rare_entries = pa.StructArray.from_arrays(
            [encoded.dictionary.take(pairs.astype(np.int32)), frequencies],
            ["pre_token", "frequency"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "common_pieces": segment_sums(
                    np.maximum(piece_counts, 0)[codes], per_text
                ),
                "rare": to_list_array(
                    rare_entries, np.bincount(pairs >> 32, minlength=len(batch))
                ),
            }
        )
