"""Label handling: missing-value tokens, case folding, white-space stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellscope.schema import MISSING_TOKENS

# White space stripped from label edges: space, tab, newline, vertical tab, form feed, return.
_EDGE_SPACE = " \t\n\x0b\x0c\r"


def null_if_missing(col: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL when the text equals one of the missing-value tokens exactly."""
    return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)


def fold_lower(col: Column) -> Column:
    """Full Unicode lower-casing; white space is kept and NULL stays NULL."""
    return F.lower(col)


def fold_upper(col: Column) -> Column:
    """Full Unicode upper-casing; white space is kept and NULL stays NULL."""
    return F.upper(col)


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.btrim(col, F.lit(_EDGE_SPACE))


def display_label(col: Column) -> Column:
    """'cd8_t_cell' -> 'Cd8 T Cell': underscores to spaces, words capitalised."""
    return F.initcap(F.replace(col, F.lit("_"), F.lit(" ")))
