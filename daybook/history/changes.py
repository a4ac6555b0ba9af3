"""Change data capture (CDC) for a table that is only available as full snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from daybook.days import collect_distinct_dates, date_filter, build_run_calendar
from daybook.runtime import scratch_folder
from daybook.schemas import DATE, LONG, ORDER_SCHEMA, STRING, build_schema
from daybook.sources.tables import read_table
from daybook.storage.dated import DatePartitionedFolder

CHANGE_SCHEMA = build_schema(
    run_date=DATE,
    order_id=LONG,
    previous_date=DATE,
    change_type=STRING,
    versions_before=LONG,
    versions_after=LONG,
)


def diff_snapshots(snapshots: DataFrame, dates: list[date]) -> DataFrame:
    """Return the orders whose distinct rows differ between consecutive ``dates``, which must be sorted.

    Each row is emitted as the "after" image for its own date and the "before" image for the next. Two
    aggregations then compare the sides, avoiding a skewed join on orders with very many rows.
    """
    calendar = build_run_calendar(snapshots.sparkSession, dates)
    diff_sides = array(
        struct(col("run_date"), lit(True).alias("is_after")),
        struct(col("next_date").alias("run_date"), lit(False).alias("is_after")),
    )
    versions = (
        snapshots.filter(date_filter(dates) & isnotnull("order_id"))
        .join(calendar, "run_date")
        .select(*ORDER_SCHEMA.names, inline(diff_sides))
        .filter(date_filter(dates[1:]))
        .groupBy("run_date", *ORDER_SCHEMA.names)
        .agg(
            bool_or(~col("is_after")).alias("before"),
            bool_or("is_after").alias("after"),
        )
    )
    orders = versions.groupBy("run_date", "order_id").agg(
        count_if("before").alias("versions_before"),
        count_if("after").alias("versions_after"),
        bool_or(col("before") != col("after")).alias("differs"),
    )
    change_type = (
        when(col("versions_before") == 0, "inserted")
        .when(col("versions_after") == 0, "deleted")
        .otherwise("updated")
    )
    changed_orders = orders.filter("differs").withColumn("change_type", change_type)
    return changed_orders.join(calendar, "run_date").select(*CHANGE_SCHEMA.names)


def import_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a change feed of the orders inserted, updated or deleted in each import."""
    snapshots = read_table(spark, data_dir, "raw_sales")
    dates = collect_distinct_dates(snapshots)
    change_feed = DatePartitionedFolder(
        spark, scratch_folder(spark, "order_changes"), CHANGE_SCHEMA
    )
    change_feed.replace(diff_snapshots(snapshots, dates), dates[1:])
    return change_feed.read()
