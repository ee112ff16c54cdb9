"""Column expressions for words, shared by the SQL-only operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Between words: space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = r"[\x20\x09-\x0D]"
#: Between words of lower-cased text: ASCII characters other than letters and digits.
PUNCTUATION = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, so that results do not depend on a locale."""
    return F.translate(text, _UPPER, _UPPER.lower())


def words(text: Column, separator: str = SPACE) -> Column:
    """The words of a text in order: what stands between separators.  NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator + "+"), "")
