"""Text cleaning and record formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# White-space characters removed from both ends of a value.
WHITESPACE = " \t\n\u000b\f\r"


def strip_text(col: Column | str) -> Column:
    """Remove surrounding white space (tabs and carriage returns included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def unquote(col: Column | str) -> Column:
    """Remove one pair of enclosing double quotes, if both ends carry one."""
    c = F.col(col) if isinstance(col, str) else col
    # one reference to the value keeps the expression small when it is nested
    return F.regexp_replace(c, r'(?s)^"(.*)"$', "$1")


def clean_category(col: Column | str) -> Column:
    """Normalise a categorical value: trim, drop one pair of enclosing quotes, lower-case.

    NULL stays NULL.
    """
    return F.lower(unquote(strip_text(col)))


def format_record(template: str, *cols: Column | str) -> Column:
    """Render a row as text with a printf-style ``template`` (``%s``, ``%d``)."""
    return F.format_string(template, *cols)
