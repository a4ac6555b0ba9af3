"""Revenue over time by region, product and channel.

Unless stated otherwise, reports use the run date, as the warehouse does, and do not deduplicate rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    sequence,
    shiftright,
    trunc,
    when,
)

from daybook.channels import CHANNELS
from daybook.functions.dates import month_number, month_start
from daybook.functions.hashes import bit_mask
from daybook.functions.money import as_double, safe_divide, sale_value, sum_or_zero
from daybook.operators.ranking import top_rows
from daybook.operators.rollups import MEASURES, measures, sum_columns
from daybook.operators.versions import current_sales
from daybook.runtime import core_count, estimated_bytes, union_all
from daybook.sources.tables import read_history

# Inclusive (start, end) day offsets of each rolling sum, relative to the current row.
_ROLLING_WINDOWS = {"revenue": (0, 0), "revenue_7d": (-6, 0), "previous_7d": (-13, -7)}

_DIMENSIONS = ("region", "product_name", "source_channel")
_CUBE_KEY = ("month_start", *_DIMENSIONS)
# A block holds at most 1,024 customer bitmap words per region and channel.
_BLOCK_BITS = 10
# Measured in stored bytes. Sales take about 100x more memory once decompressed and expanded into subtotals.
CUBE_BYTES_PER_TASK = 1024**2


def rolling_revenue(fact_df: DataFrame) -> DataFrame:
    """Compute daily, trailing 7-day and previous 7-day revenue for each region and calendar day."""
    start_date, end_date = fact_df.agg(F.min("run_date"), F.max("run_date")).first()
    date_range = sequence(lit(start_date).cast("date"), lit(end_date).cast("date"))
    date_spine_df = (
        fact_df.select("region").distinct().withColumn("txn_date", explode(date_range))
    )
    daily_df = fact_df.groupBy("region", col("run_date").alias("txn_date")).agg(
        F.sum(sale_value()).alias("revenue")
    )
    region_window = Window.partitionBy("region").orderBy("txn_date")
    rolling_sums = {
        name: coalesce(
            F.sum("revenue").over(region_window.rowsBetween(*bounds)), lit(0)
        )
        for name, bounds in _ROLLING_WINDOWS.items()
    }
    growth = _growth_rate("revenue_7d", "previous_7d").alias("growth")
    return (
        date_spine_df.join(daily_df, ["region", "txn_date"], "left")
        .withColumns(rolling_sums)
        .select("region", "txn_date", *map(as_double, rolling_sums), growth)
    )


def monthly_growth(fact_df: DataFrame) -> DataFrame:
    """Compute monthly revenue per product, with month-over-month and year-over-year growth."""
    product_window = Window.partitionBy("product_name").orderBy("month_number")

    def revenue_months_ago(count: int) -> Column:
        return F.max("revenue").over(product_window.rangeBetween(-count, -count))

    return (
        fact_df.groupBy("product_name", month_start())
        .agg(
            sum_or_zero(sale_value()).alias("revenue"),
            sum_or_zero("quantity").alias("units"),
        )
        .withColumn("month_number", month_number("month_start"))
        .withColumns(
            {
                "previous_month": revenue_months_ago(1),
                "previous_year": revenue_months_ago(12),
            }
        )
        .select(
            "product_name",
            "month_start",
            as_double("revenue"),
            "units",
            as_double("previous_month"),
            as_double("previous_year"),
            _growth_rate("revenue", "previous_month").alias("month_growth"),
            _growth_rate("revenue", "previous_year").alias("year_growth"),
        )
    )


def monthly_cube(fact_df: DataFrame) -> DataFrame:
    """Build a monthly cube of totals and exact distinct customer counts over region, product and channel.

    Rolled-up dimensions are null. Measures and customers are pre-aggregated before being expanded into
    grouping sets, so a scan task holds at most one entry per sale.
    """
    sales_df = fact_df.select("*", month_start())
    totals_df = _with_subtotals(
        sales_df.groupBy(*_CUBE_KEY).agg(*measures()), *_DIMENSIONS
    )
    return (
        union_all([totals_df, _customer_counts(sales_df)])
        .groupBy(*_CUBE_KEY)
        .agg(*sum_columns(*MEASURES), sum_or_zero("customers").alias("customers"))
        .withColumn("total_revenue", as_double("total_revenue"))
    )


def _customer_counts(sales_df: DataFrame) -> DataFrame:
    """Return partial counts that sum to the distinct ``customers`` of each cube cell and subtotal.

    Customers are encoded as bitmaps with 64 consecutive IDs per word. Words are repartitioned by month, product
    and ID block, and region and channel subtotals are computed within each partition. Merging words before the
    repartition bounds the size of a block regardless of product or customer skew.
    """
    bitmaps_df = sales_df.withColumns(
        {"word": shiftright("customer_id", 6), "bits": bit_mask(col("customer_id"))}
    )
    merged_bits = bit_or("bits").alias("bits")
    by_product_df = bitmaps_df.groupBy(*_CUBE_KEY, "word").agg(merged_bits)
    all_products_df = by_product_df.groupBy(
        "month_start", "region", "source_channel", "word"
    ).agg(merged_bits)
    block_dfs = [
        by_product_df.withColumn("block", shiftright("word", _BLOCK_BITS)),
        # The few all-product cells contain every customer in a month, so partition them by word to avoid skew.
        all_products_df.withColumns(
            {"any_product_name": lit(True), "block": col("word")}
        ),
    ]
    partitioned_df = union_all(block_dfs).repartition(
        _cube_partition_count(sales_df), "month_start", "product_name", "block"
    )
    expanded_df = _with_subtotals(partitioned_df, "region", "source_channel")
    return expanded_df.groupBy(*expanded_df.drop("bits").columns).agg(
        bit_count(merged_bits).alias("customers")
    )


def _with_subtotals(rows: DataFrame, *dimensions: str) -> DataFrame:
    """Replicate ``rows`` per subset of ``dimensions``. Excluded dimensions are null and flagged in ``any_<name>``.

    Unlike native grouping sets, this preserves Spark's knowledge of the input partitioning.
    """
    for name in dimensions:
        rows = rows.withColumn(f"any_{name}", explode(lit([False, True])))
        rows = rows.withColumn(name, when(~col(f"any_{name}"), col(name)))
    return rows


def _cube_partition_count(sales_df: DataFrame) -> int:
    """Return the partition count for subtotals, since AQE would size partitions before the rows are expanded.

    Spark can greatly overestimate the size of unmaterialized data, so the count is capped at the session's
    shuffle partition count times the number of grouping sets.
    """
    spark = sales_df.sparkSession
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions")) * 2 ** len(
        _DIMENSIONS
    )
    return max(
        core_count(spark),
        min(estimated_bytes(sales_df) // CUBE_BYTES_PER_TASK + 1, max_partitions),
    )


def regional_top_products(fact_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue per month and region, with their share of its total."""
    group_keys = ["month_start", "region"]
    revenue_df = fact_df.groupBy(month_start(), "region", "product_name").agg(
        F.sum(sale_value()).alias("revenue")
    )
    totals_df = revenue_df.groupBy(*group_keys).agg(F.sum("revenue").alias("total"))
    top_df = top_rows(
        revenue_df,
        group_keys,
        [desc_nulls_last("revenue"), "product_name"],
        count,
        "revenue_rank",
    )
    return top_df.join(totals_df, group_keys).select(
        *group_keys,
        "product_name",
        as_double("revenue"),
        col("revenue_rank").cast("long"),
        safe_divide("revenue", "total").alias("revenue_share"),
    )


def weekly_channel_sales(fact_df: DataFrame) -> DataFrame:
    """Pivot sales by channel for each region and transaction week, using the latest version of each sale."""
    channel_filters = {
        channel.name: col("source_channel") == channel.name for channel in CHANNELS
    }
    revenues = {
        f"{name}_revenue": sum_or_zero(when(condition, sale_value()))
        for name, condition in channel_filters.items()
    }
    return (
        current_sales(fact_df)
        .filter(isnotnull("txn_date") & col("source_channel").isin(*channel_filters))
        .groupBy(trunc("txn_date", "week").alias("week_start"), "region")
        .agg(
            *(
                count_if(condition).alias(f"{name}_sales")
                for name, condition in channel_filters.items()
            ),
            *(revenue.cast("double").alias(name) for name, revenue in revenues.items()),
            safe_divide(revenues["csv_revenue"], sum(revenues.values())).alias(
                "csv_share"
            ),
        )
    )


def _growth_rate(current_col: str, previous_col: str) -> Column:
    return safe_divide(col(current_col) - col(previous_col), previous_col)


def region_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report historical daily revenue per region, with rolling 7-day totals and week-over-week growth."""
    return rolling_revenue(read_history(spark, data_dir))


def product_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report historical monthly revenue per product, with month-over-month and year-over-year growth."""
    return monthly_growth(read_history(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report historical monthly metrics by region, product and channel, with all subtotals."""
    return monthly_cube(read_history(spark, data_dir))


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by revenue for each month and region in the sales history."""
    return regional_top_products(read_history(spark, data_dir))


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report historical weekly sales by region and channel. The warehouse tables have no channel breakdown."""
    return weekly_channel_sales(read_history(spark, data_dir))
