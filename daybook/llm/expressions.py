"""Helpers for operators implemented as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    greatest,
    lit,
    size,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array column as ``data_type``."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def zip_with_next(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``combine`` to each pair of adjacent elements in ``values``."""
    num_pairs = greatest(size(values) - 1, lit(0))
    return zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), combine
    )
