"""Words of a text as Spark expressions: runs of ASCII letters, digits and all non-ASCII characters."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _split(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NON_WORD), "")


def words(text: Column) -> Column:
    """The words in order, A-Z in lower case; null has none."""
    return _split(lower_ascii(text))


def count_words(text: Column) -> Column:
    return F.size(_split(text)).cast("long")
