import json
import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support.compare import sort_rows, collect_rows
from tillbook.llm.arrays import to_list_array
from tillbook.llm.pre_tokens import read_tokenizer
from tillbook.llm.queries import TOKENIZER_FILE, token_counts
from tillbook.llm.tables import read_corpus_table
from tillbook.llm.token_counts import count_tokens

TEXT_FRAGMENTS = [
    *"a the 's 'll ' 12 . ... , !? ; é e\u0301 Σ 東京 🙂 <|endoftext|> <s> <| \u2581".split(),
    *" \n\r\t\x0b\x00\x1c\x85\xa0\u2003\u2028\u3000",
    "  ",
    "\n\n",
]


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def load_reference_counter(path: str) -> Callable[[str], int]:
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", [TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_subword_counts_per_pre_token_sum_to_full_text_count(name):
    path = tokenizer_path(name)
    tokenizer = read_tokenizer(path)
    reference_counter = load_reference_counter(path)
    count_subwords = tokenizer.piece_counter()

    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
            | st.text()
        )
    )
    @settings(deadline=None, max_examples=150)
    def assert_counts_match(texts):
        pre_tokenized = to_list_array(
            *tokenizer.pre_tokens(pa.array(texts, pa.string()))
        ).to_pylist()
        assert [
            sum(count_subwords(pre_tokens)) for pre_tokens in pre_tokenized
        ] == list(map(reference_counter, texts))

    assert_counts_match()


def test_rejects_position_dependent_tokenizer(tmp_path):
    config = json.loads(Path(tokenizer_path()).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="word by word"):
        read_tokenizer(f"{tmp_path}/prefixed.json")


@pytest.mark.parametrize("most_common", [0, 200])
def test_counts_are_exact_regardless_of_broadcast_size(spark, most_common):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(TEXT_FRAGMENTS),
        " ".join(TEXT_FRAGMENTS),
        prose("long", 60_000),
    ]
    docs = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "same id, other text")]
    counts_df = count_tokens(documents(spark, docs), tokenizer_path(), most_common)
    reference_counter = load_reference_counter(tokenizer_path())
    expected = (
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text in docs
    )
    assert collect_rows(counts_df) == sort_rows(expected)


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(documents(spark, []), tokenizer_path()).isEmpty()


def test_sample_counts_match_reference_tokenizer(spark, sample_dir):
    reference_counter = load_reference_counter(tokenizer_path())
    docs = collect_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()), count := reference_counter(text), count > 512)
        for doc_id, text in docs
    ]
    assert collect_rows(token_counts(spark, sample_dir)) == expected
