"""Alternative physical layouts for the warehouse tables: unpartitioned, and bucketed by region."""

from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from daybook.days import max_date_or_today
from daybook.functions.money import as_double, sum_or_zero
from daybook.operators.rollups import MEASURES, sum_columns
from daybook.runtime import union_all
from daybook.schemas import SALES_BY_REGION_PRODUCT
from daybook.sources.tables import read_history
from daybook.storage.dated import DatePartitionedTable
from daybook.warehouse.tables import Warehouse, load_rollups_from_fact

REGION_BUCKETS = 5


def create_unpartitioned_copy(warehouse: Warehouse) -> DataFrame:
    """Copy ``sales_by_region`` to the unpartitioned ``sales_by_region_flat`` and return the copy."""
    table_name = "sales_by_region_flat"
    writer = (
        warehouse.by_region.read()
        .hint("rebalance")
        .write.format("parquet")
        .mode("overwrite")
    )
    if location := warehouse.location_of(table_name):
        writer = writer.option("path", location)
    writer.saveAsTable(warehouse.name_of(table_name))
    return warehouse.spark.table(warehouse.name_of(table_name))


def compute_date_totals(by_region_df: DataFrame, day: date) -> DataFrame:
    """Sum revenue, units and transactions for one date. On a partitioned table, this scans a single partition."""
    transactions = sum_or_zero("total_transactions").alias("total_transactions")
    day_df = by_region_df.filter(col("txn_date") == day)
    return day_df.agg(*sum_columns("total_revenue", "total_units"), transactions)


def get_or_create_bucketed_rollup(
    warehouse: Warehouse, num_buckets: int = REGION_BUCKETS
) -> DatePartitionedTable:
    """Return the region-product rollup table bucketed by region, creating it if needed.

    Bucket pruning lets a filter on one region skip the other buckets' files without partitioning by region.
    """
    bucket_clause = f"CLUSTERED BY (region) INTO {num_buckets:d} BUCKETS"
    return warehouse.dated_table(
        "sales_by_region_product_bucketed", SALES_BY_REGION_PRODUCT, bucket_clause
    )


def compute_region_totals(rollup_df: DataFrame) -> DataFrame:
    """Return row, date and product counts, revenue and units per region from a region-product rollup."""

    def group_by_region_and(column: str) -> GroupedData:
        # Wrap the key in a struct: grouping directly by the bucket column makes Spark read each bucket in one task.
        return rollup_df.groupBy(struct("region", column).alias("key"))

    products_df = group_by_region_and("product_name").agg(
        count("*").alias("table_rows"),
        lit(1).alias("products"),
        *sum_columns("total_revenue", "total_units"),
    )
    dates_df = group_by_region_and("txn_date").agg(lit(1).alias("loaded_dates"))
    return (
        union_all([products_df, dates_df])
        .groupBy("key.region")
        .agg(
            *sum_columns(
                "table_rows", "loaded_dates", "products", "total_revenue", "total_units"
            )
        )
        .withColumn("total_revenue", as_double("total_revenue"))
    )


def compare_date_totals_by_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and latest date's totals for the partitioned region table and an unpartitioned copy."""
    warehouse = Warehouse.scratch(spark)
    latest_date = max_date_or_today(
        load_rollups_from_fact(read_history(spark, data_dir), warehouse.by_region)
    )
    layouts = {
        "partitioned": warehouse.by_region.read(),
        "flat": create_unpartitioned_copy(warehouse),
    }
    table_stats = [count("*").alias("table_rows"), F.max("txn_date").alias("txn_date")]
    metrics_df = union_all(
        agg_df.withColumn("layout", lit(layout))
        for layout, table_df in layouts.items()
        for agg_df in (
            table_df.agg(*table_stats),
            compute_date_totals(table_df, latest_date),
        )
    )
    return (
        metrics_df.groupBy("layout")
        .agg(
            *sum_columns("table_rows"),
            F.max("txn_date").alias("txn_date"),
            *sum_columns(*MEASURES),
        )
        .withColumn("total_revenue", as_double("total_revenue"))
    )


def bucketed_region_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into a rollup table bucketed by region, and return its totals per region."""
    table = get_or_create_bucketed_rollup(Warehouse.scratch(spark))
    load_rollups_from_fact(read_history(spark, data_dir), table)
    return compute_region_totals(table.read())
