"""Detect missing transactions from gaps in their sequence numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, shiftright, substring, substring_index

from daybook.functions.text import full_match
from daybook.runtime import union_all
from daybook.sources.tables import read_table

_DROP_ID_PATTERN = "CSV-[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{1,18}"
# Right shift for each level of the block hierarchy. Numbers that are equal after the shift share a block.
_BLOCK_BITS = (16, 39, 63)


def find_sequence_gaps(df: DataFrame, group_col: str, sequence_col: str) -> DataFrame:
    """Return the missing ranges between each group's observed non-negative sequence numbers.

    One group may contain most of the rows, so a group is never sorted as a whole. Gaps are found
    within blocks of numbers first, then between block boundaries at each higher level.
    """
    distinct_df = df.select(group_col, sequence_col).distinct()
    ranges_df = distinct_df.select(
        group_col, col(sequence_col).alias("low"), col(sequence_col).alias("high")
    )
    boundary_dfs = []
    for bits in _BLOCK_BITS:
        blocks_df = ranges_df.withColumn("block", shiftright("low", bits))
        next_low = lead("low").over(
            Window.partitionBy(group_col, "block").orderBy("low")
        )
        boundary_dfs.append(
            blocks_df.select(group_col, "high", next_low.alias("next_low"))
        )
        ranges_df = blocks_df.groupBy(group_col, "block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    start = col("high") + 1
    end = col("next_low") - 1
    return (
        union_all(boundary_dfs)
        .filter(start <= end)
        .select(
            group_col,
            start.alias("gap_start"),
            end.alias("gap_end"),
            (end - start + 1).alias("missing_count"),
        )
    )


def drop_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each day's ``CSV-<day>-<number>`` IDs. Late-arriving rows fill earlier gaps."""
    valid_ids_df = read_table(spark, data_dir, "csv_drop").filter(
        full_match(col("txn_id"), _DROP_ID_PATTERN)
    )
    sequence_df = valid_ids_df.select(
        substring("txn_id", len("CSV-") + 1, len("yyyy-MM-dd")).alias("id_day"),
        substring_index("txn_id", "-", -1).try_cast("long").alias("number"),
    )
    return find_sequence_gaps(sequence_df, "id_day", "number")
