"""Encode and decode the pipe-delimited lists of words and user ids stored in the serving tables."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    lit,
    sort_array,
    split,
)

SEPARATOR = "|"


def decode_list(text: Column | str) -> Column:
    """Split a pipe-delimited string into distinct non-empty items. Null yields an empty array."""
    items = split(coalesce(text, lit("")), "\\" + SEPARATOR)
    return array_distinct(array_remove(items, ""))


def encode_list(items: Column | str) -> Column:
    """Sort the items by code point and join them into a pipe-delimited string."""
    return array_join(sort_array(items), SEPARATOR)
