"""Column expressions: null tokens, day-first time parsing, scopes, rounding."""

from roastery.functions.nulls import NULL_TOKENS, is_missing_text, null_if_token
from roastery.functions.scope import Scope
from roastery.functions.times import (
    day_bounds,
    is_unparseable,
    parse_time,
    year_month,
)

__all__ = [
    "NULL_TOKENS",
    "Scope",
    "day_bounds",
    "is_missing_text",
    "is_unparseable",
    "null_if_token",
    "parse_time",
    "year_month",
]
