"""Vectorized word tokenization and shingling over the UTF-8 bytes of a batch of texts.

Shingles are compared by 64-bit hash, so two different shingles collide about once in 10**19
comparisons.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillbook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    texts_to_buffers,
    texts_from_buffers,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table of the bytes that match the pattern."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


# The two tokenization modes: split on ASCII whitespace, or on any non-alphanumeric ASCII
# character.
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALNUM_OR_NON_ASCII = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order, dictionary-encoded against a vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        return string_hashes(self.vocabulary)[self.codes]


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> TokenizedTexts:
    """Tokenize each text into maximal runs of ``word_bytes``."""
    data, word_mask, bounds, per_text = _find_words(texts, word_bytes)
    words = texts_from_buffers(
        data[word_mask], lengths_to_offsets(bounds[1::2] - bounds[::2])
    ).dictionary_encode()
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), per_text)


def count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text, splitting on ASCII whitespace."""
    *_, per_text = _find_words(texts, NOT_SPACE)
    return pa.array(per_text)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def window_hashes(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each segment's sliding windows of ``width``; also return the count per segment."""
    num_starts = max(len(values) - width + 1, 0)
    hashes = np.full(num_starts, width, np.uint64) * _HASH_MULTIPLIER
    for offset in range(width):
        hashes += values[offset : offset + num_starts]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    window_counts = np.maximum(lengths - width + 1, 0)
    return (
        hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], window_counts)].view(
            np.int64
        ),
        window_counts,
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    pad_lengths = np.where(words.per_text > 0, np.maximum(width - words.per_text, 0), 0)
    padded = np.insert(
        words.hashes(), np.repeat(np.cumsum(words.per_text), pad_lengths), 0
    )
    hashes, window_counts = window_hashes(padded, words.per_text + pad_lengths, width)
    return [
        sorted_distinct(shingles)
        for shingles in np.split(hashes, np.cumsum(window_counts))[:-1]
    ]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, but always sort-based, which is much faster with few duplicates."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _find_words(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the byte buffer, word byte mask, word start/end offsets and word count per text."""
    data, offsets = texts_to_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    word_mask = np.frombuffer(data.tobytes().translate(word_bytes.tobytes()), bool)
    bounds = np.flatnonzero(np.diff(word_mask, prepend=False))
    return data, word_mask, bounds, np.diff(np.searchsorted(bounds, offsets)) // 2
