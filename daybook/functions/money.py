"""Monetary expressions. Amounts are aggregated as decimals and cast to double only in final reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def sale_value() -> Column:
    """Return the exact product of ``quantity`` and ``unit_price``; null if either is null."""
    return col("quantity") * col("unit_price")


def units_sold(quantity: Column | str) -> Column:
    """Return the absolute quantity, cast to long first so the minimum 32-bit value does not overflow."""
    return F.abs(_to_column(quantity).cast("long"))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def as_double(name: str) -> Column:
    """Cast column ``name`` to double, keeping its name."""
    return col(name).cast("double").alias(name)
