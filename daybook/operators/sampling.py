"""Exact-size random samples, determined by row contents and a seed and independent of row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from daybook.functions.hashes import row_hash
from daybook.operators.ranking import top_rows

_FRACTION_BITS = 52


def sample_per_stratum(
    rows: DataFrame, stratum_cols: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum, or all if it has fewer, and add its size as ``stratum_rows``.

    Each row gets an exponential arrival time from its hash, and the earliest are selected. Identical rows
    need independent draws to keep the sample unbiased, but may be too many to enumerate. So only their first
    ``sample_size`` arrivals are generated: with n rows remaining, the next interarrival time has rate n.
    """
    seeded_hash = xxhash64(row_hash(rows.columns), "_copy", lit(seed))
    uniform = (
        shiftrightunsigned(seeded_hash, 64 - _FRACTION_BITS) + 0.5
    ) / 2.0**_FRACTION_BITS
    interarrival_time = -log(uniform) / (col("count") - col("_copy") + 1)
    arrivals = (
        rows.groupBy(*rows.columns)
        .count()
        .withColumn(
            "_copy", explode(sequence(lit(1), least("count", lit(sample_size))))
        )
        .withColumn(
            "_time",
            F.sum(interarrival_time).over(
                Window.partitionBy(*rows.columns).orderBy("_copy")
            ),
        )
    )
    sampled = top_rows(arrivals, stratum_cols, ["_time"], sample_size, "_place").select(
        *rows.columns
    )
    stratum_sizes = rows.groupBy(*stratum_cols).agg(count("*").alias("stratum_rows"))
    return sampled.join(stratum_sizes, list(stratum_cols))
