"""Row hashing and bitmap helpers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import call_function, isnull, lit, xxhash64


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``columns``. Spark's hash functions skip nulls, so null flags are hashed too."""
    return xxhash64(*columns, *(isnull(name) for name in columns))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with one bit set, selected by the lowest six bits of ``position``."""
    return call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )
