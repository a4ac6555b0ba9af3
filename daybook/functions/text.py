"""String predicates and null marker handling."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

# The null marker used in database exports.
EXPORT_NULL = "\\N"
# All case variants of the two null markers. A lookup is cheaper than case-folding each value.
_NULL_MARKERS = sorted(
    {
        "".join(chars)
        for marker in ("NULL", EXPORT_NULL)
        for chars in product(*zip(marker, marker.lower()))
    }
)


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike with ``$``, a trailing newline is not accepted."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_null_marker(text: Column) -> Column:
    """Check whether the string is ``NULL`` or ``\\N``, ignoring case and surrounding spaces."""
    return trim(text).isin(_NULL_MARKERS)


def null_if_in(text: Column, *null_values: str) -> Column:
    """Replace exact matches of ``null_values`` with null."""
    return when(~text.isin(*null_values), text)
