"""Detect benchmark passages in documents with a prefix-filtered containment join.

Each passage of a benchmark item is a set of shingles, ordered by ascending corpus frequency.
A document that contains enough of them must contain one of the rarest few, so only that prefix is
joined with the document shingles. Each join match determines a candidate window. If the window is
within the bounds of the document, its words are verified against the passage.

The corpus is scanned twice and never shuffled, and the benchmark may be of any size.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    count_if,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    slice_text_batches,
)
from tillbook.llm.bloom import BloomFilter, build_bloom_filter
from tillbook.llm.tables import replicate_rows, row_key, sanitize_text
from tillbook.llm.words import (
    ALNUM_OR_NON_ASCII,
    TokenizedTexts,
    split_words,
    window_hashes,
)
from tillbook.operators.joins import null_safe_join
from tillbook.sources.scratch import materialize

SHINGLE_WORDS = 3

_PASSAGE_SCHEMA = (
    "item_id string, words array<string>, width long, shingles array<long>"
)
# The scan emits one row per document (with a null shingle) and one per candidate shingle in it.
_SCAN_SCHEMA = (
    "row long, doc_id long, row_hash long, n_words long, "
    "shingle long, position long, context array<string>"
)
_CONTEXTS_PER_BATCH = 10_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, passage_words: int = 10, percent: int = 100
) -> DataFrame:
    """Locate passages of ``benchmark``, a table of item_id and text, in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    passage is any ``passage_words`` consecutive words of an item, or the whole item if shorter. A
    document window matches if at least ``percent`` of a passage's shingles appear at the same
    offsets: 100 requires an exact match, and lower values allow some word substitutions.

    Returns one row per input row, with ``doc_id``, ``row_hash``, ``n_words``, the word ``spans``
    of matching windows (zero-based start, exclusive end), their total length ``n_hit``, and the
    sorted ids of the matching ``items`` as strings. Null texts have no words and match nothing.
    Rows with a null or duplicate id are evaluated independently. Duplicate items count once, and
    an item with a null id produces hits but is not listed. Other columns are ignored, and either
    table may be empty.
    """
    if passage_words < 1 or not 1 <= percent <= 100:
        raise ValueError(
            "passages need at least one word, and percent lies between 1 and 100"
        )
    texts = docs.select(*row_key(), sanitize_text())
    items = benchmark.select(F.col("item_id").cast("string"), sanitize_text())
    passages = items.mapInArrow(
        partial(_extract_passages, passage_words), _PASSAGE_SCHEMA
    ).distinct()
    passages = materialize(passages, "passages")
    widths = [row.width for row in passages.select("width").distinct().collect()]
    prefixes = materialize(
        _build_prefix_index(passages, texts, widths, percent), "prefixes"
    )

    scan = partial(
        _scan, build_bloom_filter(prefixes, "shingle"), widths, passage_words
    )
    numbered = texts.withColumn("row", monotonically_increasing_id())
    scanned = materialize(numbered.mapInArrow(scan, _SCAN_SCHEMA), "scanned")
    hits = _merge_match_spans(
        _match_windows(scanned.join(prefixes, "shingle"), passage_words)
    )
    return (
        scanned.filter(F.col("shingle").isNull())
        .join(hits, "row", "left")
        .select(
            "doc_id",
            "row_hash",
            "n_words",
            coalesce("spans", array()).alias("spans"),
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("items", array()).alias("items"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows with no ``find_contamination`` hits, preserving all columns."""
    return replicate_rows(
        docs, find_contamination(docs, benchmark, **options), F.col("n_hit") == 0
    )


def _build_prefix_index(
    passages: DataFrame, texts: DataFrame, widths: list[int], percent: int
) -> DataFrame:
    """Map each item and prefix shingle to the ``passages`` whose prefix contains that shingle."""
    shingles = passages.select("*", posexplode("shingles").alias("offset", "shingle"))
    count_shingles = partial(
        _count_shingles, build_bloom_filter(shingles, "shingle"), widths
    )
    frequencies = (
        texts.select("text")
        .mapInArrow(count_shingles, "shingle long, count long")
        .groupBy("shingle")
        .agg(F.sum("count").alias("frequency"))
    )
    frequency_window = Window.partitionBy("item_id", "words").orderBy(
        "frequency", "shingle", "offset"
    )
    return (
        null_safe_join(shingles, frequencies, ["shingle"], "left")
        .withColumn("needed", ceil(size("shingles") * percent / 100))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(F.col("rank") <= size("shingles") - F.col("needed") + 1)
        .filter(F.col("frequency").isNotNull())
        .groupBy("item_id", "shingle", "width")
        .agg(collect_list(struct("words", "offset", "needed")).alias("passages"))
    )


def _match_windows(candidates: DataFrame, reach: int) -> DataFrame:
    """Return the ``start`` and ``end`` of each shingle's matching windows, which all overlap."""
    position = F.col("position")
    width = F.col("width").cast("int")

    def window_start(passage: Column) -> Column:
        return position - passage["offset"]

    def window_end(passage: Column) -> Column:
        return window_start(passage) + size(passage["words"])

    def is_match(passage: Column) -> Column:
        words = passage["words"]
        context_offset = least(position, lit(reach)).cast("int") - passage["offset"]
        matched_positions = F.filter(
            sequence(lit(1), size(words) - width + 1),
            lambda pos: F.slice(words, pos, width)
            == F.slice("context", context_offset + pos, width),
        )
        in_bounds = (window_start(passage) >= 0) & (
            window_end(passage) <= F.col("n_words")
        )
        return when(in_bounds, size(matched_positions) >= passage["needed"]).otherwise(
            False
        )

    verified = candidates.withColumn("passages", F.filter("passages", is_match))
    span = struct(
        array_min(transform("passages", window_start)).alias("start"),
        array_max(transform("passages", window_end)).alias("end"),
    )
    matched_spans = when(size("passages") > 0, array(span))
    return verified.select("row", "item_id", inline(matched_spans))


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into disjoint spans."""
    doc_window = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matches.withColumn("opens", coalesce(F.col("start") > prev_max_end, lit(True)))
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("row", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            collect_set("item_id").alias("items"),
        )
    )
    return spans.groupBy("row").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        sort_array(array_distinct(flatten(collect_set("items")))).alias("items"),
    )


def _tokenize(batch: pa.RecordBatch) -> TokenizedTexts:
    return split_words(pc.ascii_lower(batch["text"]), ALNUM_OR_NON_ASCII)


def _word_lists(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return to_list_array(
        words.vocabulary.take(words.codes[concat_ranges(starts, lengths)]), lengths
    )


def _extract_passages(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = _tokenize(batch)
        hashes = words.hashes()
        text_offsets = lengths_to_offsets(words.per_text)[:-1]
        lengths = np.minimum(words.per_text, longest)
        for length in np.unique(lengths[lengths > 0]).tolist():
            passage_counts = np.where(lengths == length, words.per_text - length + 1, 0)
            starts = concat_ranges(text_offsets, passage_counts)
            width = min(length, SHINGLE_WORDS)
            sizes = np.full(len(starts), length)
            shingles = window_hashes(hashes[concat_ranges(starts, sizes)], sizes, width)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(segment_ids(passage_counts)),
                    "words": _word_lists(words, starts, sizes),
                    "width": np.full(len(starts), width),
                    "shingles": to_list_array(*shingles),
                }
            )


def _filter_shingles(
    words: TokenizedTexts, wanted: BloomFilter, widths: Sequence[int]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (shingles, text indices, word positions) of the Bloom filter hits for each width."""
    hashes = words.hashes()
    for width in widths:
        shingles, shingle_counts = window_hashes(hashes, words.per_text, width)
        hit_indices = wanted.passing(shingles)
        offsets = lengths_to_offsets(shingle_counts)
        text_indices = np.searchsorted(offsets, hit_indices, "right") - 1
        yield shingles[hit_indices], text_indices, hit_indices - offsets[text_indices]


def _count_shingles(
    wanted: BloomFilter, widths: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        for shingles, *_ in _filter_shingles(_tokenize(batch), wanted, widths):
            yield pa.record_batch(
                list(np.unique_counts(shingles)), ["shingle", "count"]
            )


def _scan(
    wanted: BloomFilter,
    widths: Sequence[int],
    reach: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit a row per document, and one per Bloom filter hit with context up to ``reach`` words away."""
    for batch in slice_text_batches(batches):
        words = _tokenize(batch)
        text_offsets = lengths_to_offsets(words.per_text)
        documents = batch.select(["row", "doc_id", "row_hash"])
        documents = documents.append_column("n_words", pa.array(words.per_text))
        nulls = pa.nulls(len(batch), pa.int64())
        yield _build_scan_batch(
            documents, nulls, nulls, pa.nulls(len(batch), pa.list_(pa.string()))
        )

        for hits in _filter_shingles(words, wanted, widths):
            for offset in range(0, len(hits[0]), _CONTEXTS_PER_BATCH):
                shingles, text_indices, positions = (
                    col[offset : offset + _CONTEXTS_PER_BATCH] for col in hits
                )
                starts = np.maximum(positions - reach, 0)
                ends = np.minimum(positions + reach, words.per_text[text_indices])
                contexts = _word_lists(
                    words, text_offsets[text_indices] + starts, ends - starts
                )
                yield _build_scan_batch(
                    documents.take(text_indices), shingles, positions, contexts
                )


def _build_scan_batch(
    documents: pa.RecordBatch, *hit_columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    names = [*documents.schema.names, "shingle", "position", "context"]
    return pa.record_batch([*documents.columns, *hit_columns], names)
