"""Format and parse the string that stores a pool's reward token addresses in staging."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    lit,
    split,
    transform,
    translate,
    when,
)

# Represents a null list, or a null address within a list.
NULL_PLACEHOLDER = "None"


def format_reward_list(addresses: Column) -> Column:
    """Format an array as ``["a", "b"]``, with an unquoted ``None`` for a null element or array."""
    quoted = transform(addresses, lambda address: concat(lit('"'), address, lit('"')))
    formatted = concat(lit("["), array_join(quoted, ", ", NULL_PLACEHOLDER), lit("]"))
    return coalesce(formatted, lit(NULL_PLACEHOLDER))


def parse_reward_list(text: Column) -> Column:
    """Parse a staged list into distinct addresses with spaces removed; null if missing or empty."""
    addresses = split(translate(text, '[]" ', ""), ",")
    return when(~text.isin(NULL_PLACEHOLDER, "[]"), array_distinct(addresses))
