"""Spark SQL text expressions. Case and whitespace handling is ASCII-only and locale-independent."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    split,
    translate,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Java regexes treat exactly the characters above as whitespace.
NON_WHITESPACE_PATTERN = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged, with a fast path for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract all leftmost, non-overlapping regex matches, or the given capture group of each."""
    return regexp_extract_all(text, lit(pattern), group)


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count non-overlapping regex matches, returning 0 for null text."""
    return regexp_count(null_to_empty(text), lit(pattern)).cast("long")


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null or empty text yields a single empty line."""
    return split(null_to_empty(text), "\n")


def index_range(count: Column) -> Column:
    """Return the indices from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
