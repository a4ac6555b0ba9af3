"""Ranks, running totals and medians over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from daybook.runtime import checkpoint

SortOrder = Sequence[Column | str]


def running_total(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder, amount: Column
) -> DataFrame:
    """Add each row's ``position`` in its group, the ``running`` sum of ``amount`` and the group ``total``.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned evenly,
    each partition is summed independently, and a group that spans partitions is offset by its sums in
    the preceding ones. ``order`` must leave no ties, and no group column may be null.
    """
    # Range boundaries are sampled, so checkpoint to fix the partitioning before it is read twice.
    partitioned = checkpoint(
        rows.repartitionByRange(*group_cols, *order).withColumns(
            {
                "_range": spark_partition_id(),
                "_amount": amount,
                "_everything": lit(True),
            }
        )
    )
    group_cols = group_cols or ["_everything"]
    segment_key = ["_range", *group_cols]
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a partition's first and last group can span partitions, so this has at most two rows per partition.
    offsets = broadcast(
        partitioned.groupBy(*segment_key)
        .agg(count("*").alias("_rows"), F.sum("_amount").alias("_sum"))
        .select(
            *segment_key,
            F.sum("_rows").over(preceding_window).alias("_rows_before"),
            F.sum("_sum").over(preceding_window).alias("_sum_before"),
            F.sum("_sum").over(group_window).alias("_total"),
            count("*").over(group_window).alias("_pieces"),
        )
        .filter(col("_pieces") > 1)
    )
    segment_window = Window.partitionBy(*segment_key).orderBy(*order)
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partitioned.join(offsets, segment_key, "left").select(
        *rows.columns,
        (coalesce("_rows_before", lit(0)) + row_number().over(segment_window)).alias(
            "position"
        ),
        (coalesce("_sum_before", lit(0)) + F.sum("_amount").over(running_window)).alias(
            "running"
        ),
        coalesce("_total", F.sum("_amount").over(unbounded_window)).alias("total"),
    )


def number_rows(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder, rank_col: str
) -> DataFrame:
    """Add each row's 1-based row number within its group as ``rank_col``."""
    numbered = running_total(rows, group_cols, order, lit(0))
    return numbered.select(*rows.columns, col("position").alias(rank_col))


def top_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so large groups are never shuffled in full.
    """
    numbered = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return numbered.filter(col(rank_col) <= limit)


def middle_values(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's exact low and high median of ``value_col`` as ``lower_middle`` and ``upper_middle``.

    The two are equal for an odd count. Values must be non-null, and equal ones are aggregated before sorting.
    """
    counts = running_total(
        rows.groupBy(*group_cols, value_col).count(),
        group_cols,
        [value_col],
        col("count"),
    )
    midpoint_offset = col("running") * 2 - col("total")
    return counts.groupBy(*group_cols).agg(
        F.min(when(midpoint_offset >= 0, col(value_col))).alias("lower_middle"),
        F.min(when(midpoint_offset > 0, col(value_col))).alias("upper_middle"),
    )
