"""Column helpers shared by the corpus operators."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, from_json, lit, make_valid_utf8

#: Matches a word: one or more characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(column_name: str = "text") -> Column:
    """Make a text column safe to pass to Python: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column_name), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def integers(values: Iterable[int]) -> Column:
    """Build a constant ``array<bigint>`` column, sending all values to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")
