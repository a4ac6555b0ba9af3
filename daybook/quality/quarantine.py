"""Quarantine rows that fail validation and track their resolution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    lit,
    when,
)

from daybook.channels import DROPS, ORDERS, Channel
from daybook.days import collect_distinct_dates, latest_run_date
from daybook.operators.sampling import sample_per_stratum
from daybook.operators.screening import (
    DuplicatePolicy,
    ChannelValidation,
    first_missing_field,
    is_incomplete,
)
from daybook.schemas import ORDER_SCHEMA
from daybook.sources.tables import read_table
from daybook.storage.lake import Lake


def write_quarantine(lake: Lake, df: DataFrame, channel: Channel) -> DataFrame:
    """Overwrite the channel's quarantine for the run dates in ``df`` and return the written rows."""
    run_dates = collect_distinct_dates(df)
    lake.quarantine[channel].replace(
        ChannelValidation(df, channel).rejected(), run_dates
    )
    return (
        lake.quarantine[channel]
        .read(run_dates)
        .select("run_date", *channel.source_columns, "reject_reason")
    )


def track_quarantined_orders(orders_df: DataFrame) -> DataFrame:
    """Summarize when and how often each order was quarantined, and when a later import resolved it."""
    run_date = col("run_date")
    quarantined_on = when((count("*") > 1) | bool_or(is_incomplete(ORDERS)), run_date)
    # Aggregate to one row per order and date so window partitions are bounded by the number of dates.
    daily_status_df = (
        orders_df.filter(isnotnull("order_id"))
        .groupBy("order_id", "run_date")
        .agg(quarantined_on.alias("quarantined_on"))
    )
    last_quarantined = F.max("quarantined_on").over(Window.partitionBy("order_id"))
    open_until = coalesce("resolved_on", lit(latest_run_date(orders_df)))
    return (
        daily_status_df.withColumn("last", last_quarantined)
        .filter(isnotnull("last"))
        .groupBy("order_id")
        .agg(
            F.min("quarantined_on").alias("first_quarantined"),
            F.max("quarantined_on").alias("last_quarantined"),
            count("quarantined_on").alias("quarantined_runs"),
            F.min(when(run_date > col("last"), run_date)).alias("resolved_on"),
        )
        .withColumn("days_open", datediff(open_until, "first_quarantined"))
    )


def sample_incomplete(orders_df: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Draw a reproducible random sample of ``size`` incomplete orders per run date and first missing field."""
    incomplete_df = orders_df.filter(is_incomplete(ORDERS)).withColumn(
        "missing_field", first_missing_field(ORDERS)
    )
    sample_df = sample_per_stratum(
        incomplete_df, ["run_date", "missing_field"], size, seed
    )
    return sample_df.select(
        "run_date", "missing_field", "stratum_rows", *ORDER_SCHEMA.names
    )


def quarantine_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return rejected orders: incomplete rows and one row per duplicate ID."""
    return write_quarantine(
        Lake.scratch(spark), read_table(spark, data_dir, "raw_sales"), ORDERS
    )


def quarantine_drop_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return rejected CSV drop rows: incomplete rows and one row per duplicate ID."""
    return write_quarantine(
        Lake.scratch(spark), read_table(spark, data_dir, "csv_drop"), DROPS
    )


def validate_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate orders with the keep-first duplicate policy and return the valid rows.

    All remaining rows are quarantined, so the valid and quarantined counts sum to the input count.
    """
    orders_df = read_table(spark, data_dir, "raw_sales")
    validation = ChannelValidation(orders_df, ORDERS, DuplicatePolicy.KEEP_FIRST)
    Lake.scratch(spark).quarantine[ORDERS].replace(
        validation.rejected(), collect_distinct_dates(orders_df)
    )
    copies_dropped = (col("copies") - 1).alias("copies_dropped")
    return validation.valid().select("run_date", *ORDER_SCHEMA.names, copies_dropped)


def quarantine_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which quarantined orders were corrected at the source and which remain unresolved."""
    return track_quarantined_orders(read_table(spark, data_dir, "raw_sales"))


def quarantine_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 incomplete orders per run date and missing field for manual review."""
    return sample_incomplete(read_table(spark, data_dir, "raw_sales"))
