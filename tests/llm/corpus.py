"""Synthetic documents for the corpus tests: random text and edge-case rows."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.build import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "block copies count host is_first n_words part row row_hash rows score shard size slot a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Ünï ünï\u00a0ünï\u2003x 東京 🙂\x00\x1f y",
    "line\nline\n\n \n \nline\r\nline",
    "#*$% a&b |<> it's",
    "x" * 70_000,
]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ke li mo nu ra se ti vo zu an el".split()


def prose(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    """Apply `num_edits` random word substitutions, deletions or insertions to the text."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = prose(rng.random(), rng.randint(0, 2)).split()
    return " ".join(words)


def find_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples and add the conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [(*row, "web")[:3] for row in rows])
    )
