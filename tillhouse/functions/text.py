"""Normalisation helpers for user-entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
)


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def tidy(text: Column | str) -> Column:
    """Lowercase, trim and collapse whitespace, returning null if the result is empty. Accents are preserved."""
    return null_if_empty(trim(regexp_replace(lower(text), r"[ \t\r\n]+", " ")))


def trim_or_default(text: Column, default: str) -> Column:
    """Trim the text, returning ``default`` if the result is null or empty."""
    return coalesce(null_if_empty(trim(text)), lit(default))


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in the given order, or an empty string if none match."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
