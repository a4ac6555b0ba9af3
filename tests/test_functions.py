"""Tests comparing the date and number parsers with Python reference implementations on fuzzed synthetic input."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from daybook.days import date_range, parse_run_date
from daybook.functions.dates import parse_order_date
from daybook.functions.numbers import parse_price, parse_integer
from daybook.functions.sql import DATE_FORMATS
from daybook.functions.text import is_null_marker
from daybook.runtime import small_frame
from daybook.schemas import INT, STRING, build_schema
from tests.odd_tables import DATE_TEXTS, NUMBER_TEXTS, PRICE_TEXTS


def parse_all(spark, parser, texts):
    df = small_frame(spark, [(text,) for text in texts], build_schema(text=STRING))
    return dict(df.select("text", parser(col("text"))).collect())


def add_typos(texts):
    rng, texts = Random(0), [text for text in texts if text]

    def add_typo(text):
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice(["", *"0123456789-/ .+,Te\t"])
            + text[position + rng.randrange(2) :]
        )

    return {*texts, *(add_typo(text) for text in texts for _ in range(150))}


def reference_parse_date(text):
    for pattern, date_format in DATE_FORMATS.values():
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                return None
    return None


def reference_parse_quantity(text):
    is_valid = re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**31) <= int(text) < 2**31
    return int(text) if is_valid else None


def reference_parse_price(text):
    if not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text):
        return None
    price = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=100))
    return price if abs(price) < 10**8 else None


@pytest.mark.parametrize(
    ("reader", "plain", "examples"),
    [
        (parse_order_date, reference_parse_date, DATE_TEXTS),
        (lambda text: parse_integer(text, INT), reference_parse_quantity, NUMBER_TEXTS),
        (parse_price, reference_parse_price, PRICE_TEXTS),
    ],
    ids=["date", "quantity", "price"],
)
def test_parser_matches_python_reference(spark, reader, plain, examples):
    texts = add_typos(examples)
    assert parse_all(spark, reader, texts) == {text: plain(text) for text in texts}


def test_separator_determines_day_month_order(spark):
    texts = ["2025-04-03", "03/04/2025", "04-03-2025", "03-APR-2025"]
    assert set(parse_all(spark, parse_order_date, texts).values()) == {date(2025, 4, 3)}


def test_parses_all_month_abbreviations(spark):
    expected = {
        f"{month_start:%d-%b-%Y}": month_start
        for month_start in (date(2025, month, 1) for month in range(1, 13))
    }
    assert parse_all(spark, parse_order_date, expected) == expected


def test_null_markers_ignore_only_case_and_surrounding_spaces(spark):
    markers = ["NULL", " nUlL  ", "\\N", "\\n"]
    non_markers = ["", "  ", "\tNULL", "NULL\n", "NUL", "N", "nulls"]
    actual = parse_all(spark, is_null_marker, markers + non_markers)
    assert actual == dict.fromkeys(markers, True) | dict.fromkeys(non_markers, False)


@pytest.mark.parametrize(
    "value", [None, "", "20250317", "2025-3-17", "2025-02-30", datetime(2025, 3, 17)]
)
def test_rejects_malformed_run_date(value):
    with pytest.raises(ValueError):
        parse_run_date(value)


def test_date_range_is_inclusive_and_rejects_reversed_bounds():
    assert date_range("2024-02-28", "2024-03-01") == [
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2024, 3, 1),
    ]
    with pytest.raises(ValueError):
        date_range("2024-03-01", "2024-02-28")
