"""Mitigate data skew by distributing each hot key across many tasks."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from daybook.runtime import core_count, fits_broadcast, materialize

ROWS_PER_SALT_BUCKET = 100_000
MAX_SALT_BUCKETS = 10_000
# Caps the broadcast size. A key outside the N most frequent holds less than 1/N of the rows.
MAX_HOT_KEYS = 10_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``rows`` (inner, left, semi or anti) to a ``lookup`` with few rows per key, salting hot keys.

    A lookup small enough to broadcast needs no salting. Size estimates run high, so one that appears
    too large is materialized and measured, which often avoids shuffling ``rows``.

    Otherwise a count by join key finds the hot keys, their rows are distributed across salt buckets,
    and their lookup rows are replicated to every bucket. The salt comes from the input partition id,
    which spreads even identical rows and is stable across retries. Adaptive query execution alone is
    not enough: it does not optimize a skewed join that is followed by an aggregation on the same key.

    If a column of ``lookup`` already holds each key's row count, pass its name as ``counted_in``;
    ``rows`` is then read only once.
    """
    key = list(key)
    if not fits_broadcast(lookup):
        lookup = materialize(lookup, "lookup")
    if fits_broadcast(lookup):
        return rows.join(lookup, key, how)

    required_buckets = least(
        ceil(col("count") / rows_per_lane), lit(MAX_SALT_BUCKETS)
    ).cast("int")
    counts = (
        lookup.select(*key, col(counted_in).alias("count"))
        if counted_in
        else rows.groupBy(*key).count()
    )
    hot_keys = broadcast(
        counts.filter(col("count") > rows_per_lane)
        .orderBy(desc("count"), *key)
        .limit(MAX_HOT_KEYS)
        .select(*key, required_buckets.alias("_lanes"))
    )
    num_buckets = coalesce("_lanes", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, key, "left")
            .withColumn("_lane", salt)
            .drop("_lanes", "_origin")
        )

    # Rows with a null in the join key match nothing, so they can take any salt.
    has_null_key = reduce(or_, map(isnull, key))
    salt = when(has_null_key, col("_origin")).otherwise(pmod("_origin", num_buckets))
    salted_rows = add_salt(rows.withColumn("_origin", spark_partition_id()), salt)
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_buckets - 1)))
    return salted_rows.join(replicated_lookup, [*key, "_lane"], how).drop("_lane")


def subtract_rows(
    rows: DataFrame,
    rows_to_remove: DataFrame,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Subtract rows like ``exceptAll``, but distribute the remaining copies of a frequent row across tasks."""
    signed = rows.withColumn("_sign", lit(1)).unionByName(
        rows_to_remove.withColumn("_sign", lit(-1))
    )
    remaining = col("_left")
    chunks = (
        signed.groupBy(*rows.columns)
        .agg(F.sum("_sign").alias("_left"))
        .filter(remaining > 0)
        .withColumn(
            "_start", explode(sequence(lit(0), remaining - 1, lit(rows_per_lane)))
        )
    )
    chunk_size = least(remaining - col("_start"), lit(rows_per_lane))
    return (
        chunks.repartition(core_count(rows.sparkSession), *chunks.columns)
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .select(*rows.columns)
    )
