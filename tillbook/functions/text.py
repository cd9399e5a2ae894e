"""Normalization of text keys."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, trim, when


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text, preserving accents. Return null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", lower(trimmed))
