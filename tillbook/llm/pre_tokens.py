"""Split texts into pre-tokens: substrings that a tokenizer encodes independently of context.

Texts are split only at boundaries that no token can cross, which can be detected from ASCII
characters alone. The tokenizer library then encodes each pre-token with its own Unicode tables and
special tokens, so the token counts sum to exactly the count for the full text.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillbook.llm.arrays import texts_to_buffers, texts_from_buffers
from tillbook.llm.words import NOT_SPACE, byte_class

# Non-ASCII whitespace characters. A run of whitespace may be a single token.
_MULTIBYTE_SPACES = (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_IS_MULTIBYTE_SPACE_SUFFIX = np.zeros((256, 256), bool)
for _space in _MULTIBYTE_SPACES:
    _IS_MULTIBYTE_SPACE_SUFFIX[tuple(_space.encode()[-2:])] = True

# Pairs of byte classes that define a split boundary, keyed by tokenizer file extension.
_SPLIT_RULES = {
    ".json": [
        (NOT_SPACE, ~NOT_SPACE),
        (byte_class(rb"[0-9A-Za-z]"), byte_class(rb"[.,:;!?]")),
    ],
    ".model": [(NOT_SPACE, byte_class(b" "))],
}
_PROBE_TEXT = "It's 10.5 km,  e.g. from A to B:\n\nwalk!\tWhy? \r\n  Über\u00a0 naïve 東京. <s> x;  "


class TokenizerFile(NamedTuple):
    """An in-memory vocabulary file for ``tokenizers`` (.json) or ``sentencepiece`` (.model)."""

    suffix: str
    content: bytes

    def piece_counter(self) -> Callable[[list[str]], list[int]]:
        """Load the tokenizer and return a function that counts the tokens in each pre-token."""
        if self.suffix == ".model":
            processor = SentencePieceProcessor(model_proto=self.content)
            # Each pre-token starts with a space, which SentencePiece prepends to any non-empty text.
            n_space_tokens = len(processor.encode("a ")) - len(processor.encode("a"))
            return lambda texts: [
                len(processor.encode(text[1:])) or n_space_tokens for text in texts
            ]
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            len(encoding)
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts in order, and the pre-token count per text."""
        if self.suffix == ".model":
            # SentencePiece represents a space as U+2581 and prepends one to every text.
            texts = pc.replace_substring(texts, "\u2581", " ")
            texts = pc.replace_substring_regex(texts, r"(?s)^(.)", r" \1")
        data, offsets = texts_to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        raw = data.tobytes()
        for byte_classes in _SPLIT_RULES[self.suffix]:
            before, after = (
                np.frombuffer(raw.translate(table.tobytes()), bool)
                for table in byte_classes
            )
            is_boundary[1:-1] |= before[:-1] & after[1:]
        candidates = np.flatnonzero(is_boundary)
        is_boundary[
            candidates[
                _IS_MULTIBYTE_SPACE_SUFFIX[data[candidates - 2], data[candidates - 1]]
            ]
        ] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return texts_from_buffers(data, boundaries), np.diff(
            np.searchsorted(boundaries, offsets)
        )


def read_tokenizer(path: str) -> TokenizerFile:
    """Read a local tokenizer file, rejecting it if a probe shows tokens spanning pre-tokens."""
    tokenizer = TokenizerFile(Path(path).suffix, Path(path).read_bytes())
    if tokenizer.suffix not in _SPLIT_RULES:
        raise ValueError(
            f"a tokenizer file ends in {' or '.join(_SPLIT_RULES)}: {path}"
        )
    count_tokens = tokenizer.piece_counter()
    if tokenizer.suffix == ".model":
        probe = _PROBE_TEXT
        expected_count = len(
            SentencePieceProcessor(model_proto=tokenizer.content).encode(probe)
        )
    else:
        added_tokens = [
            token["content"] for token in json.loads(tokenizer.content)["added_tokens"]
        ]
        probe = " ".join([*added_tokens, _PROBE_TEXT])
        (expected_count,) = count_tokens([probe])
    pre_tokens, _ = tokenizer.pre_tokens(pa.array([probe]))
    if sum(count_tokens(pre_tokens.to_pylist())) != expected_count:
        raise ValueError(f"the tokens of {path} cannot be counted word by word")
    return tokenizer
