"""Tokenize titles into words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of two or more Unicode letters, numbers or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def lower_case(text: Column) -> Column:
    """Lowercase using the Unicode collation so the result does not depend on the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def words(title: Column) -> Column:
    """Tokenize a title into lowercase words, preserving order and duplicates."""
    return F.regexp_extract_all(lower_case(title), F.lit(WORD_PATTERN), 0)
