"""Separate rows with duplicate keys, which are expected to be rare, from all other rows."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from daybook.operators.skew import salted_join
from daybook.runtime import allows_broadcasts, fits_broadcast, materialize

# Caps the Bloom filter's broadcast size. More keys per 64-bit word only raise the false positive rate.
MAX_FILTER_WORDS = 2**20
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


class DuplicateSplit(NamedTuple):
    """The duplicate ``keys`` with their ``copies``, optional ``totals``, all ``rows`` and their three categories.

    When no category is materialized, ``exempt_or_repeated`` provides those two in a single scan.
    """

    keys: DataFrame
    totals: DataFrame | None
    rows: DataFrame
    exempt: DataFrame
    repeated: DataFrame
    unique: DataFrame
    exempt_or_repeated: DataFrame | None = None


def split_duplicates(
    rows: DataFrame,
    key: Sequence[str],
    is_exempt: Column | None = None,
    *,
    with_totals: bool = False,
    store_exempt: bool = False,
) -> DuplicateSplit:
    """Split ``rows`` by whether their ``key`` occurs more than once. The key may be null only in exempt rows.

    Only the keys are shuffled and counted, eagerly, and the duplicate ones are materialized. If these can be
    broadcast, no row is shuffled. Otherwise a Bloom filter of them is broadcast, and only the rows that match it
    are tagged by an exact join and materialized, partitioned by tag. If broadcasts are disabled, all rows go
    through that join, so they are read twice and shuffled once regardless of how the categories are used later.

    With ``with_totals``, the same aggregation also gives the ``total`` row count by all but the last key column.
    With ``store_exempt``, exempt rows are materialized with any Bloom filter matches, to avoid another scan.
    """
    key, is_exempt = list(key), lit(False) if is_exempt is None else is_exempt
    non_exempt = rows.filter(~is_exempt)
    keys, totals = (
        _count_keys_and_totals(rows, key, is_exempt)
        if with_totals
        else (_find_duplicate_keys(non_exempt, key), None)
    )
    if fits_broadcast(keys):
        splits = (non_exempt.join(keys, key, how) for how in ("left_semi", "left_anti"))
        joined = rows.join(keys.withColumnRenamed("copies", "_copies"), key, "left")
        exempt_or_repeated = joined.filter(is_exempt | isnotnull("_copies")).select(
            *rows.columns
        )
        return DuplicateSplit(
            keys, totals, rows, rows.filter(is_exempt), *splits, exempt_or_repeated
        )

    if not allows_broadcasts(rows.sparkSession):
        return _tag_duplicates(rows, keys, key, is_exempt)._replace(totals=totals)
    filter_input, bypasses_filter = (
        (rows, is_exempt) if store_exempt else (non_exempt, lit(False))
    )
    candidates, known_unique = _prefilter_by_keys(
        filter_input, keys, key, bypasses_filter
    )
    tagged = _tag_duplicates(candidates, keys, key, bypasses_filter)
    exempt = tagged.exempt if store_exempt else rows.filter(is_exempt)
    return DuplicateSplit(
        keys,
        totals,
        rows,
        exempt,
        tagged.repeated,
        known_unique.unionByName(tagged.unique),
    )


def _find_duplicate_keys(
    rows: DataFrame, key: list[str], or_else: Column | bool = False
) -> DataFrame:
    """Materialize the row count (``copies``) of each key that is duplicated or satisfies ``or_else``."""
    counts = rows.groupBy(*key).agg(count("*").alias("copies"))
    return materialize(counts.filter((col("copies") > 1) | or_else), "repeated_keys")


def _count_keys_and_totals(
    rows: DataFrame, key: list[str], is_exempt: Column
) -> tuple[DataFrame, DataFrame]:
    """Count non-exempt duplicate keys, and get totals by counting every row again with a null last key column."""
    *group_cols, last_col = key
    for_total = col("_for_total")
    exploded = (
        rows.withColumn("_for_total", explode(lit([False, True])))
        .filter(for_total | ~is_exempt)
        .withColumn(last_col, when(~for_total, col(last_col)))
    )
    is_total = isnull(last_col)
    counts = _find_duplicate_keys(exploded, key, or_else=is_total)
    return counts.filter(~is_total), counts.filter(is_total).select(
        *group_cols, col("copies").alias("total")
    )


def _prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, key: list[str], is_exempt: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` with a Bloom filter of ``keys`` into possible matches (plus exempt rows) and non-matches."""
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = xxhash64(*key)
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    bit_positions = (
        shiftrightunsigned(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), pos) for pos in bit_positions),
    )
    bloom = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    may_match = (col("_word") == word_index) & (col("_bits").bitwiseAND(mask) == mask)
    candidates = (
        rows.join(bloom, may_match, "left")
        .filter(is_exempt | isnotnull("_word"))
        .select(*rows.columns)
    )
    return candidates, rows.filter(~is_exempt).join(bloom, may_match, "left_anti")


def _tag_duplicates(
    rows: DataFrame, keys: DataFrame, key: list[str], is_exempt: Column
) -> DuplicateSplit:
    """Join ``rows`` to the duplicate ``keys`` and materialize them, partitioned by ``kind``."""
    probes = rows.withColumn("_key", when(~is_exempt, struct(*key)))
    lookup = keys.select(struct(*key).alias("_key"), col("copies").alias("_copies"))
    kind = (
        when(isnull("_key"), "exempt")
        .when(isnull("_copies"), "unique")
        .otherwise("repeated")
    )
    joined = salted_join(probes, lookup, ["_key"], "left", counted_in="_copies")
    tagged = materialize(
        joined.select(*rows.columns, kind.alias("kind")),
        "tagged_rows",
        partition_by=["kind"],
    )
    splits = (
        tagged.filter(col("kind") == name).drop("kind")
        for name in ("exempt", "repeated", "unique")
    )
    return DuplicateSplit(keys, None, tagged.drop("kind"), *splits)
