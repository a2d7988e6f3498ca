"""Parsing numbers written as text in uploaded sheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits and an optional fraction, with surrounding white space.
NUMBER_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"
_INTEGER_PART = r"^\s*([+-]?[0-9]+)"
_INTEGRAL_TEXT = r"^\s*[+-]?[0-9]+(\.0+)?\s*$"


def is_number_text(col: Column) -> Column:
    return col.rlike(NUMBER_TEXT)


def integer_part(col: Column) -> Column:
    """The integer part of number text; empty for other text."""
    return F.regexp_extract(col, r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$", 1)


def truncated_long(col: Column) -> Column:
    """Number text truncated toward zero ('7.9' -> 7, '-0.5' -> 0); other text -> NULL."""
    integer_part = F.regexp_extract(col, _INTEGER_PART, 1)
    return F.when(is_number_text(col), integer_part.try_cast("long"))


def non_numeric(col: Column) -> Column:
    """True when the text is present but is not a number."""
    return col.isNotNull() & ~is_number_text(col)


def has_fraction(col: Column) -> Column:
    """True for number text with a true fraction ('7.5', not '7.0'), and for text that is no number."""
    return ~col.rlike(_INTEGRAL_TEXT)


def integral_long(col: Column) -> Column:
    """Integral number text ('61', '61.0') as long; a true fraction or other text -> NULL."""
    integer_part = F.regexp_extract(col, _INTEGER_PART, 1)
    return F.when(col.rlike(_INTEGRAL_TEXT), integer_part.try_cast("long"))
