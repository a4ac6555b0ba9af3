"""Column profiling for diagnosing quality gate failures and detecting data drift."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructField

from daybook.functions.text import is_null_marker
from daybook.runtime import materialize, union_all
from daybook.schemas import STRING
from daybook.sources.tables import read_channels

# Approximate maximum number of values a task holds in memory during deduplication.
VALUES_PER_TASK = 500_000
# Approximate row count of the broadcast sample, large enough to capture values that could cause skew.
PROBED_ROWS = 50_000


def _column_counts(field: StructField) -> Column:
    """Build a struct of the column statistics that can be aggregated in constant memory."""
    is_string = lit(field.dataType == STRING)
    text = col(field.name) if field.dataType == STRING else lit(None).cast(STRING)
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(isnull(field.name)).alias("null_count"),
        when(is_string, count_if(trim(text) == "")).alias("blank_count"),
        when(is_string, count_if(is_null_marker(text))).alias("marker_count"),
        F.max(length(text)).alias("max_length"),
    )


def _distinct_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Return a (``run_date``, ``column_name``) row per distinct non-null value of ``columns`` on each date.

    Each column is repartitioned by row count, because Spark sizes partitions by compressed bytes, which can
    give one task millions of values. Sampled values are counted separately and excluded from the repartition
    so that hot keys do not cause skew. Each value is counted exactly once regardless of the sample.
    """
    row_count = rows.count()
    num_partitions = math.ceil(row_count / VALUES_PER_TASK)
    sample_df = (
        materialize(rows.sample(min(PROBED_ROWS / row_count, 1.0), seed=0), "probed")
        if num_partitions > 1
        else None
    )

    def deduplicate_column(name: str) -> DataFrame:
        keys = ["run_date", name]
        values_df = rows.select(*keys).filter(isnotnull(name))
        if sample_df is None:
            return values_df.distinct()
        sampled_keys_df = (
            sample_df.select(*keys)
            .filter(isnotnull("run_date") & isnotnull(name))
            .distinct()
        )
        remaining_df = (
            values_df.join(broadcast(sampled_keys_df), keys, "left_anti")
            .repartition(num_partitions, *keys)
            .distinct()
        )
        return sampled_keys_df.select("run_date").union(remaining_df.select("run_date"))

    return union_all(
        deduplicate_column(name).select("run_date", lit(name).alias("column_name"))
        for name in columns
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts, plus string statistics, per run date and column.

    Per-task memory does not grow with input size. ``rows`` is scanned per column, so materialize expensive inputs.
    """
    fields = [field for field in rows.schema.fields if field.name != "run_date"]
    stats_df = rows.groupBy("run_date").agg(
        array(*map(_column_counts, fields)).alias("columns")
    )
    distinct_df = _distinct_values(rows, [field.name for field in fields]).withColumn(
        "is_value", lit(True)
    )
    return (
        union_all([stats_df.select("run_date", inline("columns")), distinct_df])
        .groupBy("run_date", "column_name")
        .agg(
            *(F.max(name).alias(name) for name in ("row_count", "null_count")),
            count("is_value").alias("distinct_count"),
            *(
                F.max(name).alias(name)
                for name in ("blank_count", "marker_count", "max_length")
            ),
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column by channel and run date."""
    return union_all(
        profile_columns(df).select(lit(channel.name).alias("source_channel"), "*")
        for channel, df in read_channels(spark, data_dir).items()
    )
