"""Strict parsers for numeric strings. Invalid input returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType

from daybook.functions.text import full_match
from daybook.schemas import PRICE


def cast_matching(text: Column, pattern: str, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type`` if it fully matches ``pattern`` and is in range; otherwise null.

    A cast alone is too lenient: it accepts exponents, tabs and non-ASCII digits.
    """
    return when(full_match(text, pattern), text.try_cast(data_type))


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse an integer, allowing a sign and surrounding spaces."""
    return cast_matching(text, r" *[+-]?[0-9]+ *", data_type)


def parse_price(text: Column) -> Column:
    """Parse a decimal, allowing a sign and surrounding spaces. Round to cents, half away from zero."""
    return cast_matching(text, r" *[+-]?[0-9]+(?:\.[0-9]+)? *", PRICE)
