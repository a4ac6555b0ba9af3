"""Strict date parsers, and calendar helpers that are independent of the session time zone."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    find_in_set,
    floor,
    lit,
    lower,
    lpad,
    octet_length,
    pmod,
    regexp_substr,
    substring,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
    year,
)

from daybook.functions.text import full_match
from daybook.schemas import DATE, TIMESTAMP

# The four supported order date formats. Length and separators identify each one, so the order of
# day and month is never guessed.
ORDER_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "MM-dd-yyyy", "dd-MMM-yyyy")
# The formats in which day and month can be confused, with the two fields swapped.
_SWAPPED_DATE_FORMATS = ("MM/dd/yyyy", "dd-MM-yyyy")
_MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def parse_iso_date(text: Column) -> Column:
    """Parse a date, returning null unless the entire string is a valid ``yyyy-MM-dd`` date."""
    return regexp_substr(text, lit(rf"\A{_ISO_DATE_PATTERN}\z")).try_cast(DATE)


def parse_order_date(text: Column) -> Column:
    """Parse a date in any of the four order date formats; null if invalid."""
    return _parse_any_format(text, ORDER_DATE_FORMATS)


def parse_swapped_date(text: Column) -> Column:
    """Parse a numeric order date with day and month swapped; null if invalid."""
    return _parse_any_format(text, _SWAPPED_DATE_FORMATS)


def detect_order_date_format(text: Column) -> Column:
    """Return the order date format that matches the string's layout, even if the date is invalid."""
    return coalesce(
        *(when(_matches_format(text, fmt), fmt) for fmt in ORDER_DATE_FORMATS)
    )


def _parse_any_format(text: Column, formats: tuple[str, ...]) -> Column:
    """Normalize to ISO format before parsing, so each row is parsed once regardless of the number of formats."""
    return parse_iso_date(
        coalesce(
            *(when(_matches_format(text, f), _to_iso_format(text, f)) for f in formats)
        )
    )


def _matches_format(text: Column, date_format: str) -> Column:
    separator_checks = (
        substring(text, pos, 1) == char
        for pos, char in enumerate(date_format, 1)
        if char in "-/"
    )
    return reduce(and_, separator_checks, octet_length(text) == len(date_format))


def _to_iso_format(text: Column, date_format: str) -> Column:
    def extract_field(token: str) -> Column:
        return substring(text, date_format.index(token) + 1, len(token))

    month = extract_field("MM")
    if "MMM" in date_format:
        month_index = find_in_set(lower(extract_field("MMM")), lit(_MONTH_NAMES))
        month = lpad(month_index.cast("string"), 2, "0")
    return concat_ws("-", extract_field("yyyy"), month, extract_field("dd"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]`` as a UTC timestamp; null if invalid."""
    return when(
        full_match(text, f"{_ISO_DATE_PATTERN} {_TIME_PATTERN}"),
        concat(text, lit("Z")).try_cast(TIMESTAMP),
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(_SECONDS_PER_HOUR)))


def month_start(date_col: str = "run_date") -> Column:
    """Truncate ``date_col`` to the first day of the month, aliased as ``month_start``."""
    return trunc(date_col, "month").alias("month_start")


def month_number(date_col: str) -> Column:
    """Return a sequential month index, for computing differences in calendar months."""
    return year(date_col) * 12 + F.month(date_col)
