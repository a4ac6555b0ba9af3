"""Small-file compaction for date-partitioned folders and tables."""

import math
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    pmod,
    spark_partition_id,
    xxhash64,
)

from daybook.days import date_filter
from daybook.functions.hashes import row_hash
from daybook.runtime import run_concurrently, core_count, small_frame
from daybook.schemas import DATE, INT, LONG, build_schema
from daybook.storage.dated import DatePartitionedFolder, get_table_metadata
from daybook.storage.swaps import PartitionSwap, list_pending_swaps

TARGET_FILE_BYTES = 128 * 1024 * 1024


class CompactionMismatchError(RuntimeError):
    """Raised when compacted partitions do not match the original rows. Those partitions are left unchanged."""


def get_file_stats(rows: DataFrame, date_column: str) -> DataFrame:
    """Return the number of non-empty ``files`` and their total ``bytes`` for each date in a table scan."""
    files_df = rows.select(
        date_column, "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    return files_df.groupBy(date_column).agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact(
    folder: DatePartitionedFolder, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the date partitions that have more files than their size requires.

    The new files are staged inside the folder. Once a staged partition is verified against the live one, the
    two directories are swapped, so the result persists without a catalog. If the job is interrupted mid-swap,
    the next reader completes that partition's swap and the next run compacts the rest. The old files stay under
    ``_retired`` for retention rules to remove. Do not write to the folder during compaction.

    Returns each date's pre-compaction ``files`` and ``bytes``, and whether it was ``compacted``.
    """
    spark = folder.spark
    date_column = folder.date_column
    for pending_swap in list_pending_swaps(spark, folder.path):
        pending_swap.retire()
    df = folder.read()
    file_stats = get_file_stats(df, date_column).collect() if folder.dates() else []
    target_counts = {day: math.ceil(size / target_bytes) for day, _, size in file_stats}
    compaction_plan = {
        day: target_counts[day]
        for day, file_count, _ in file_stats
        if file_count > target_counts[day]
    }
    if compaction_plan:
        live_df = df.filter(date_filter(compaction_plan, date_column))
        swap = PartitionSwap(spark, folder.path)
        staging_folder = DatePartitionedFolder(
            spark, swap.staging, folder.schema, date_column
        )
        staging_folder.replace(
            _deal_into_files(live_df, date_column, compaction_plan),
            compaction_plan,
            cluster=False,
        )
        _verify_and_swap_partitions(swap, live_df, staging_folder)
    report_df = small_frame(
        spark, file_stats, build_schema(**{date_column: DATE}, files=LONG, bytes=LONG)
    )
    return report_df.withColumn("compacted", date_filter(compaction_plan, date_column))


def compact_table(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact an unbucketed Parquet catalog table that is partitioned by a single date column."""
    metadata = get_table_metadata(spark, table)
    is_parquet = (
        "parquet"
        in f"{metadata.get('provider')} {metadata.get('serde_library')}".lower()
    )
    if (
        not is_parquet
        or metadata.get("num_buckets")
        or len(metadata.get("partition_columns", ())) != 1
    ):
        raise ValueError(
            f"{table} is not a Parquet table without buckets that is partitioned by date alone"
        )
    (date_column,) = metadata["partition_columns"]
    schema = build_schema(
        spark.table(table).drop(date_column).schema, **{date_column: DATE}
    )
    try:
        return compact(
            DatePartitionedFolder(spark, metadata["location"], schema, date_column),
            target_bytes,
        )
    finally:
        spark.catalog.refreshTable(table)


def _deal_into_files(
    rows: DataFrame, date_column: str, files: dict[date, int]
) -> DataFrame:
    """Repartition ``rows`` so that each date is written as at most ``files[date]`` evenly sized files."""
    spark = rows.sparkSession
    file_counts_df = small_frame(
        spark, list(files.items()), build_schema(**{date_column: DATE}, _files=INT)
    )
    extra_files = sum(files.values()) - len(files)
    # Include the input partition ID in the hash so that duplicate rows do not all land in one file.
    salt = xxhash64(*rows.columns, spark_partition_id())
    return (
        rows.join(broadcast(file_counts_df), date_column)
        .withColumn("_file", pmod(salt, col("_files")))
        .repartition(core_count(spark) + extra_files, date_column, "_file")
    )


def _verify_and_swap_partitions(
    swap: PartitionSwap, old: DataFrame, new: DatePartitionedFolder
) -> None:
    """Swap in each staged partition whose row count and checksum match the original, then raise if any differ."""
    date_column = new.date_column
    expected, actual = run_concurrently(
        partial(_compute_partition_checksums, df, date_column)
        for df in (old, new.read())
    )
    mismatched_dates = sorted(
        day for day in expected if expected[day] != actual.get(day)
    )
    run_concurrently(
        partial(swap.exchange, new.partition_of(day))
        for day in expected
        if day not in mismatched_dates
    )
    swap.retire()
    if mismatched_dates:
        raise CompactionMismatchError(
            f"the old files stay in use for {', '.join(map(str, mismatched_dates))}"
        )


def _compute_partition_checksums(
    rows: DataFrame, date_column: str
) -> dict[date, tuple]:
    """Return each date's row count and order-independent checksum (the exact sum of its row hashes)."""
    checksum = F.sum(row_hash(rows.columns).cast("decimal(20,0)"))
    checksums_df = rows.groupBy(date_column).agg(count("*"), checksum)
    return {row[0]: row[1:] for row in checksums_df.collect()}
