"""Detect missing loads and load volume anomalies.

Both checks first reduce the fact table to one row per channel and date to keep window partitions small.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    get,
    inline,
    lead,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    unix_date,
    weekday,
    when,
)

from daybook.days import collect_distinct_dates, build_run_calendar
from daybook.sources.tables import read_history

LOOKBACK_WEEKS = 8
MIN_HISTORY_WEEKS = 3
HIGH_FACTOR = 1.5
LOW_FACTOR = 0.5


def find_load_gaps(fact: DataFrame) -> DataFrame:
    """Find each channel's date ranges with no rows, between the first and last run dates.

    ``days_without_any_load`` distinguishes a job-wide outage from a single-channel outage.
    """
    dates = collect_distinct_dates(fact) or [date.today()]
    loads = fact.select("source_channel", "run_date").distinct()
    # Add sentinel rows just outside the date range to detect leading and trailing gaps.
    sentinels = array(
        struct(date_sub(lit(dates[0]), 1).alias("run_date"), lit(-1).alias("step")),
        struct(
            date_add(lit(dates[-1]), 1).alias("run_date"), lit(len(dates)).alias("step")
        ),
    )
    timeline = (
        loads.join(build_run_calendar(fact.sparkSession, dates), "run_date")
        .select("source_channel", "run_date", "step")
        .unionByName(
            loads.select("source_channel").distinct().select("*", inline(sentinels))
        )
    )
    channel_window = Window.partitionBy("source_channel").orderBy("run_date")
    next_load_date = lead("run_date").over(channel_window)
    gap_days = datediff(next_load_date, "run_date") - 1
    days_with_other_loads = lead("step").over(channel_window) - col("step") - 1
    return timeline.select(
        "source_channel",
        date_add("run_date", 1).alias("gap_start"),
        date_sub(next_load_date, 1).alias("gap_end"),
        gap_days.alias("gap_days"),
        (gap_days - days_with_other_loads).alias("days_without_any_load"),
    ).filter(col("gap_days") > 0)


def check_load_volumes(fact: DataFrame) -> DataFrame:
    """Compare each load's row count with the median for the same weekday over the previous eight weeks."""
    weekday_window = (
        Window.partitionBy("source_channel", weekday("run_date"))
        .orderBy(unix_date("run_date"))
        .rangeBetween(-7 * LOOKBACK_WEEKS, -7)
    )
    num_weeks = col("weeks_seen")
    row_count = col("row_count")
    baseline = col("usual_rows")
    median = (
        get("earlier", shiftright(num_weeks - 1, 1))
        + get("earlier", shiftright(num_weeks, 1))
    ) / 2
    volume_status = (
        when(num_weeks < MIN_HISTORY_WEEKS, "unknown")
        .when(row_count > baseline * HIGH_FACTOR, "high")
        .when(row_count < baseline * LOW_FACTOR, "low")
        .otherwise("normal")
    )
    return (
        fact.groupBy("run_date", "source_channel")
        .agg(count("*").alias("row_count"))
        .withColumn("earlier", sort_array(collect_list(row_count).over(weekday_window)))
        .withColumn("weeks_seen", size("earlier"))
        .withColumn("usual_rows", median)
        .withColumn("verdict", volume_status)
        .drop("earlier")
    )


def missing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's missing date ranges in the history, for backfilling."""
    return find_load_gaps(read_history(spark, data_dir))


def run_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each load in the history by volume to detect duplicate and partial runs."""
    return check_load_volumes(read_history(spark, data_dir))
