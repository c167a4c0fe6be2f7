"""Exact conversion of JSON number text to typed columns.

Messages are parsed with every field as text, so a 19-digit id never passes
through a double and a quoted number reads like a bare one. These helpers
then validate and convert the text with built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON number: optional minus, digits, optional fraction, optional exponent.
JSON_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# An integer written as an optional minus and digits only.
PLAIN_INTEGER = r"^-?[0-9]+\z"


def is_json_number(text: Column) -> Column:
    return F.coalesce(text.rlike(JSON_NUMBER), F.lit(False))


def truncated_long(text: Column) -> Column:
    """A JSON number as a long, its fraction truncated toward zero.

    Null when the text is not a number or its integer part does not fit in a
    signed 64-bit integer. ``decimal(38,18)`` keeps 20 integer digits, enough
    to hold every long exactly before the range check. Without an exponent the
    digits before the point are the answer, however long the fraction is.
    """
    whole = F.regexp_extract(text, r"^(-?[0-9]+)(\.[0-9]+)?\z", 1)
    number = F.when(whole != "", whole.try_cast("long")).otherwise(text.try_cast("decimal(38,18)").try_cast("long"))
    return F.when(is_json_number(text), number)


def strict_long(text: Column) -> Column:
    """An integer written as digits (optional minus) as a long; else null."""
    return F.when(F.coalesce(text.rlike(PLAIN_INTEGER), F.lit(False)), text.try_cast("long"))


def json_double(text: Column) -> Column:
    """A JSON number as a double; null for any other text and beyond a double's range."""
    value = text.try_cast("double")
    return F.when(is_json_number(text) & (F.abs(value) < float("inf")), value)
