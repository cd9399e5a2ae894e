import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import ascii_lower, find_words
from tillbook.llm.arrays import SLICE_BYTES, slice_by_size
from tillbook.llm.words import (
    ALNUM_OR_NON_ASCII,
    count_words,
    shingle_sets,
    split_words,
)

TEXTS = st.lists(st.text("aAbé🙂 \n\t.\u00a0\x00", max_size=30), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_matches_regex_reference(texts):
    array = pa.array(["sliced off", *texts], pa.string())[1:]
    assert count_words(array).to_pylist() == [len(find_words(text)) for text in texts]
    words = split_words(array, ALNUM_OR_NON_ASCII)
    expected = [
        find_words(text, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+") for text in texts
    ]
    assert words.vocabulary.take(words.codes).to_pylist() == sum(expected, [])
    assert words.per_text.tolist() == list(map(len, expected))


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(hashes.tolist())
        for hashes in shingle_sets(pa.array(texts, pa.string()), width)
    ]
    word_lists = [find_words(ascii_lower(text)) for text in texts]
    unhashed = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_slices_cover_all_rows_and_split_after_large_rows():
    sizes = np.array([0, 5, 3 * SLICE_BYTES, 1, SLICE_BYTES, 0])
    assert list(slice_by_size(sizes)) == [slice(0, 3), slice(3, 5), slice(5, 6)]
    assert list(slice_by_size(sizes[:0])) == []
