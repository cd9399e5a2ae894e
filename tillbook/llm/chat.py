"""Format conversations for training, building each batch in a single Arrow buffer.

Each turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
To prevent marker injection, text is escaped by adding a backslash between ``<`` and ``|`` wherever
they are adjacent or separated only by backslashes. This is fully reversible. Roles are URL-encoded.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from urllib.parse import unquote_plus

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    floor,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    transform,
    url_encode,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    slice_by_size,
    texts_to_buffers,
    slice_text_batches,
    texts_from_buffers,
)
from tillbook.llm.tables import sanitize_text
from tillbook.operators.joins import broadcast_if_small, null_safe_join
from tillbook.operators.ordering import assign_range_blocks, with_running_totals
from tillbook.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]
_TURN_OVERHEAD_BYTES = len(TURN_START + TURN_END) + 2
_FORMATTED_SCHEMA = (
    "struct<text: string, loss_spans: array<struct<start: long, end: long>>>"
)
_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ESCAPED_MARKER_PATTERN = re.compile(r"<\\(\\*)\|")
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGESTS_PER_BATCH = 10_000


def format_conversations(
    turns_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    learn_turn_end: bool = False,
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows into ``text`` and ``loss_spans`` per conv_id.

    Loss spans are half-open code point ranges covering the text of turns from ``loss_roles``, plus
    their end markers if ``learn_turn_end`` is set. Conversations larger than ``part_bytes`` are
    flagged ``is_split`` and split at turn boundaries into rows whose texts, concatenated in
    ``part`` order, form the full conversation. All others produce a single row with part 0.

    Turns are ordered by turn number (nulls last), then role and text. Duplicate rows are kept. A
    null role or text is treated as empty, and rows with a null conv_id form one conversation. Other
    columns are ignored, and empty input produces empty output.
    """

    def escape_turn(turn: Column) -> Column:
        return struct(
            url_encode(turn["role"]).alias("role"),
            regexp_replace(turn["text"], r"<(\\*+)\|", r"<$1\\|").alias("text"),
            turn["role"].isin(*loss_roles).alias("learnt"),
        )

    def assemble(conversations: pa.Array) -> pa.Array:
        return _assemble_conversations(conversations, len(TURN_END) * learn_turn_end)

    normalized_df = turns_df.select(
        col("conv_id").cast("long"),
        isnull("turn").alias("unnumbered"),
        col("turn").cast("long"),
        sanitize_text("role"),
        sanitize_text(),
    )
    return (
        _with_parts(normalized_df, part_bytes)
        .groupBy("conv_id", "is_split", "part")
        .agg(sort_array(collect_list(struct(*_TURN_SORT_COLUMNS))).alias("turns"))
        .withColumn(
            "formatted",
            arrow_udf(assemble, _FORMATTED_SCHEMA)(transform("turns", escape_turn)),
        )
        .select("conv_id", "is_split", "part", "formatted.*")
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into its original (role, text) pairs."""
    return [
        (unquote_plus(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def unescape(text: str) -> str:
    """Reverse marker escaping to restore a turn's original text."""
    return _ESCAPED_MARKER_PATTERN.sub(r"<\1|", text)


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute digests for validation against the source.

    Return, per conv_id, ``n_turns``, ``turns_sha256`` (over each turn's role, newline, text and
    newline), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans) and
    ``formatted_chars``. The parts of a split conversation stream through a task one at a time.
    """
    split_df = formatted_df.where("is_split").repartition("conv_id")
    schema = from_arrow_schema(_DIGEST_SCHEMA)
    return (
        formatted_df.where("NOT is_split")
        .mapInArrow(_digest_batches, schema)
        .union(
            split_df.sortWithinPartitions("conv_id", "part").mapInArrow(
                _digest_batches, schema
            )
        )
    )


def _with_parts(df: DataFrame, part_bytes: int) -> DataFrame:
    """Add ``is_split`` and ``part`` columns, sorting only the turns of oversized conversations."""
    turn_bytes = octet_length("role") + octet_length("text") + _TURN_OVERHEAD_BYTES
    sizes_df = df.groupBy("conv_id").agg(F.sum(turn_bytes).alias("size"))
    oversized_df = materialize(
        sizes_df.where(col("size") > part_bytes).select("conv_id"), "overlong"
    )
    unsplit_cols = {"is_split": lit(False), "part": lit(0).cast("long")}
    if oversized_df.isEmpty():
        return df.withColumns(unsplit_cols)

    oversized_df = broadcast_if_small(oversized_df)
    blocks = assign_range_blocks(
        null_safe_join(df, oversized_df, ["conv_id"]), ["conv_id", *_TURN_SORT_COLUMNS]
    )
    part = floor((col("running_size") - turn_bytes) / part_bytes)
    split_df = with_running_totals(
        blocks, ["conv_id"], ["place_in_block"], {"size": turn_bytes}
    )
    return (
        null_safe_join(df, oversized_df, ["conv_id"], "left_anti")
        .withColumns(unsplit_cols)
        .union(split_df.select(*df.columns, lit(True), part))
    )


def _assemble_conversations(
    conversations: pa.Array, loss_suffix_chars: int
) -> pa.Array:
    """Scatter each turn's five segments into one buffer and return the texts and loss spans."""
    turns = conversations.flatten()
    turn_counts = conversations.value_lengths().to_numpy()
    segments = [
        pa.repeat(TURN_START, len(turns)),
        turns.field("role"),
        pa.repeat("\n", len(turns)),
        turns.field("text"),
        pa.repeat(f"{TURN_END}\n", len(turns)),
    ]
    segments_per_turn, text_index = len(segments), 3
    byte_lengths = np.column_stack([pc.binary_length(segment) for segment in segments])
    byte_offsets = lengths_to_offsets(byte_lengths.ravel())
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    buffer_view = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        starts = byte_offsets[i:-1:segments_per_turn]
        sizes = byte_lengths[:, i]
        for row_slice in slice_by_size(sizes):
            buffer_view[concat_ranges(starts[row_slice], sizes[row_slice])], _ = (
                texts_to_buffers(segment[row_slice])
            )

    conv_bounds = lengths_to_offsets(turn_counts) * segments_per_turn
    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    conv_starts = np.repeat(char_offsets[conv_bounds[:-1]], turn_counts)
    is_loss_turn = turns.field("learnt").to_numpy(zero_copy_only=False)
    starts = char_offsets[text_index::segments_per_turn] - conv_starts
    ends = (
        char_offsets[text_index + 1 :: segments_per_turn]
        - conv_starts
        + loss_suffix_chars
    )
    spans = pa.StructArray.from_arrays(
        [starts[is_loss_turn], ends[is_loss_turn]], ["start", "end"]
    )
    loss_spans = to_list_array(spans, segment_sums(is_loss_turn, turn_counts))
    texts = texts_from_buffers(buffer, byte_offsets[conv_bounds])
    return pa.StructArray.from_arrays([texts, loss_spans], ["text", "loss_spans"])


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        part for batch in slice_text_batches(batches) for part in batch.to_pylist()
    )
    digests = (
        _digest_conversation(*group)
        for group in groupby(parts, lambda part: part["conv_id"])
    )
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=_DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns = parse_turns(part["text"])
        span_texts = (
            part["text"][span["start"] : span["end"]] for span in part["loss_spans"]
        )
        loss_text = "".join(map(unescape, span_texts))
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
