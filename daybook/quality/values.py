"""Audit how raw source values are parsed and repaired."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, day, isnotnull, month, when

from daybook.channels import DROPS
from daybook.functions.dates import (
    month_start,
    detect_order_date_format,
    parse_swapped_date,
    parse_order_date,
    utc_day,
)
from daybook.functions.money import sale_value, sum_or_zero
from daybook.operators.unify import with_typed_values
from daybook.sources.tables import read_history, read_table

_DROP_FIELDS = {
    "cust_id": "customer_id",
    "qty": "quantity",
    "price": "unit_price",
    "txn_date": "txn_date",
}


def parse_order_dates(orders_df: DataFrame) -> DataFrame:
    """Return each order's parsed date and detected format. Both are null if parsing fails."""
    raw_date = col("order_date")
    return (
        orders_df.withColumn("txn_date", parse_order_date(raw_date))
        .withColumn(
            "date_format",
            when(isnotnull("txn_date"), detect_order_date_format(raw_date)),
        )
        .select("run_date", "order_id", "order_date", "date_format", "txn_date")
    )


def parse_drop_values(drops_df: DataFrame) -> DataFrame:
    """Parse each CSV drop row's numeric and date fields, and count non-empty fields that fail to parse."""
    non_empty_count = sum(
        when(col(name) != "", 1).otherwise(0) for name in _DROP_FIELDS
    )
    parsed_count = sum(isnotnull(name).cast("int") for name in _DROP_FIELDS.values())
    return with_typed_values(
        drops_df.withColumn("filled", non_empty_count), DROPS
    ).select(
        "run_date",
        "txn_id",
        *_DROP_FIELDS.values(),
        (col("filled") - parsed_count).alias("unreadable_fields"),
    )


def find_swapped_dates(orders_df: DataFrame) -> DataFrame:
    """Return orders whose date matches their UTC creation date only when day and month are swapped."""
    raw_date = col("order_date")
    created_date = utc_day(col("created_at"))
    swapped_df = orders_df.filter(
        (parse_swapped_date(raw_date) == created_date)
        & (day(created_date) != month(created_date))
    )
    return swapped_df.select(
        "run_date",
        "order_id",
        "order_date",
        parse_order_date(raw_date).alias("read_date"),
        created_date.alias("likely_date"),
    )


def summarize_quantity_repairs(fact_df: DataFrame) -> DataFrame:
    """Compare reported and signed revenue for each month, channel and product with repaired quantities."""
    is_repaired = col("was_negative_qty")
    revenue = sale_value()
    signed_revenue = when(is_repaired, -revenue).otherwise(revenue)
    return (
        fact_df.groupBy(month_start(), "source_channel", "product_name")
        .agg(
            count("*").alias("row_count"),
            count_if(is_repaired).alias("repaired_rows"),
            sum_or_zero(when(is_repaired, col("quantity"))).alias("repaired_units"),
            sum_or_zero(revenue).cast("double").alias("revenue"),
            sum_or_zero(signed_revenue).cast("double").alias("signed_revenue"),
        )
        .filter(col("repaired_rows") > 0)
    )


def standardize_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse imported order dates in the four supported formats. Invalid dates become null."""
    return parse_order_dates(read_table(spark, data_dir, "raw_sales"))


def cast_drop_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast CSV drop fields to their target types. Unparseable values become null and are counted."""
    return parse_drop_values(read_table(spark, data_dir, "csv_drop"))


def swapped_day_month_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report imported orders whose day and month were likely swapped."""
    return find_swapped_dates(read_table(spark, data_dir, "raw_sales"))


def negative_quantity_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue impact of repairing negative quantities instead of treating them as returns."""
    return summarize_quantity_repairs(read_history(spark, data_dir))
