"""Analysis of redelivered sales: version history, overcounting and arrival lag.

A sale occurs at most once per run date, so each per-sale window partition is bounded by the number of run dates.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lag,
    lead,
    min_by,
    row_number,
    struct,
    when,
)

from daybook.functions.dates import month_start
from daybook.functions.money import safe_divide, sale_value, sum_or_zero
from daybook.operators.versions import SALE_KEY
from daybook.runtime import scratch_folder, write_table
from daybook.schemas import FACT
from daybook.sources.tables import read_history

_VALUE_COLUMNS = [name for name in FACT.names if name not in (*SALE_KEY, "run_date")]


def _delivery_window() -> WindowSpec:
    return Window.partitionBy(*SALE_KEY).orderBy("run_date")


def build_sale_versions(fact: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a sale; ``valid_to`` is exclusive."""
    values = struct(*_VALUE_COLUMNS)
    window = _delivery_window()
    return (
        fact.withColumn("unchanged", values.eqNullSafe(lag(values).over(window)))
        .filter(~col("unchanged"))
        .select(
            *SALE_KEY,
            row_number().over(window).alias("version_no"),
            *_VALUE_COLUMNS,
            col("run_date").alias("valid_from"),
            lead("run_date").over(window).alias("valid_to"),
        )
    )


def summarize_superseded_loads(fact: DataFrame) -> DataFrame:
    """Summarize loaded rows and revenue per month and channel, and how much later runs superseded."""
    superseded = col("superseded")
    return (
        fact.withColumn(
            "superseded", lead("run_date").over(_delivery_window()).isNotNull()
        )
        .groupBy(month_start(), "source_channel")
        .agg(
            count("*").alias("loaded_rows"),
            count_if(superseded).alias("superseded_rows"),
            sum_or_zero(sale_value()).cast("double").alias("loaded_revenue"),
            sum_or_zero(when(superseded, sale_value()))
            .cast("double")
            .alias("superseded_revenue"),
        )
    )


def compute_arrival_lags(fact: DataFrame) -> DataFrame:
    """Compute each channel's distribution of days from sale date to first run date, with cumulative share."""
    lag_days = datediff("run_date", "txn_date")
    first_arrivals = fact.groupBy(*SALE_KEY).agg(
        min_by(lag_days, "run_date").alias("lag_days"),
        min_by(sale_value(), "run_date").alias("value"),
    )
    channel_window = Window.partitionBy("source_channel")
    cumulative_count = F.sum("sale_count").over(channel_window.orderBy("lag_days"))
    return (
        first_arrivals.filter(isnotnull("lag_days"))
        .groupBy("source_channel", "lag_days")
        .agg(
            count("*").alias("sale_count"),
            sum_or_zero("value").cast("double").alias("revenue"),
        )
        .withColumn(
            "cumulative_share",
            safe_divide(cumulative_count, F.sum("sale_count").over(channel_window)),
        )
    )


def sale_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 version table for all sales in the history."""
    versions = build_sale_versions(read_history(spark, data_dir))
    return write_table(versions, scratch_folder(spark, "sale_versions"))


def reimport_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the warehouse overstates historical sales because of reimports."""
    return summarize_superseded_loads(read_history(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of historical sales in days, to help size the restatement lookback window."""
    return compute_arrival_lags(read_history(spark, data_dir))
