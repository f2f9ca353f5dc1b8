"""Null tokens: text values the raw CSV reader of the loading job treats as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that count as missing when they are the whole value (exact match).
NULL_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "None", "nan", "NaN", "#N/A", "<NA>")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: str | Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True when the text is NULL or exactly one of the null tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*tokens)


def null_if_token(c: str | Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The text itself, or NULL when it is a null token. Nothing is trimmed."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)
