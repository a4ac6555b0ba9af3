"""Standard analyst reports over the warehouse tables.

The first group of functions takes a loaded warehouse and an as-of date, and reads only the
partitions in range. The second loads the history from a data directory first and uses its latest
run date as the as-of date.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, month

from daybook.days import max_date_or_today, parse_run_date
from daybook.functions.money import as_double
from daybook.operators.ranking import number_rows, top_rows
from daybook.sources.tables import read_history
from daybook.warehouse.tables import Warehouse, load_rollups_from_fact

# Example ad hoc analyst query that uses both tables and a named parameter.
MONTHLY_REGION_REVIEW = """
WITH months AS (
    SELECT trunc(txn_date, 'month') AS month_start, region,
           sum(total_revenue) AS revenue, sum(total_transactions) AS transactions
    FROM sales_by_region WHERE txn_date <= :as_of GROUP BY ALL
), assortments AS (
    SELECT trunc(txn_date, 'month') AS month_start, region, count(DISTINCT product_name) AS products
    FROM sales_by_region_product WHERE txn_date <= :as_of GROUP BY ALL
)
SELECT month_start, region, double(revenue) AS revenue, transactions, products,
       double(revenue) / transactions AS revenue_per_sale
FROM months JOIN assortments USING (month_start, region)
"""


def get_recent_region_revenue(
    warehouse: Warehouse, as_of: date | str, lookback_days: int = 7
) -> DataFrame:
    """Rank regions by revenue from ``lookback_days`` days before ``as_of`` through ``as_of``, inclusive."""
    end_date = parse_run_date(as_of)
    revenue_df = (
        warehouse.by_region.read()
        .filter(col("txn_date").between(end_date - timedelta(lookback_days), end_date))
        .groupBy("region")
        .agg(F.sum("total_revenue").alias("revenue"))
    )
    ranked_df = number_rows(
        revenue_df, [], [desc_nulls_last("revenue"), "region"], "revenue_rank"
    )
    return ranked_df.withColumn("revenue", as_double("revenue"))


def get_top_products_month_to_date(
    warehouse: Warehouse, as_of: date | str, top_n: int = 10
) -> DataFrame:
    """Return the top products by revenue from the first of the month through ``as_of``."""
    end_date = parse_run_date(as_of)
    in_month_to_date = col("txn_date").between(end_date.replace(day=1), end_date)
    return _get_top_products(
        warehouse.by_region_product.read().filter(in_month_to_date), top_n
    )


def get_top_products_for_calendar_month(
    warehouse: Warehouse, as_of: date | str, top_n: int = 10
) -> DataFrame:
    """Return the top products by revenue in the calendar month of ``as_of``, across all years."""
    in_calendar_month = month("txn_date") == parse_run_date(as_of).month
    return _get_top_products(
        warehouse.by_region_product.read().filter(in_calendar_month), top_n
    )


def _get_top_products(rollup_df: DataFrame, top_n: int) -> DataFrame:
    totals_df = rollup_df.groupBy("product_name").agg(
        F.sum("total_revenue").alias("revenue"), F.sum("total_units").alias("units")
    )
    top_df = top_rows(
        totals_df,
        [],
        [desc_nulls_last("revenue"), "product_name"],
        top_n,
        "revenue_rank",
    )
    return top_df.select(
        "product_name", as_double("revenue"), "units", col("revenue_rank").cast("long")
    )


def region_revenue_last_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by region for the latest run date and the seven days before it."""
    warehouse = Warehouse.scratch(spark)
    loaded_dates = load_rollups_from_fact(
        read_history(spark, data_dir), warehouse.by_region
    )
    return get_recent_region_revenue(warehouse, as_of=max_date_or_today(loaded_dates))


def top_products_this_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in the latest run's month, with units sold."""
    warehouse = Warehouse.scratch(spark)
    loaded_dates = load_rollups_from_fact(
        read_history(spark, data_dir), warehouse.by_region_product
    )
    return get_top_products_month_to_date(
        warehouse, as_of=max_date_or_today(loaded_dates)
    )


def top_products_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in the latest run's calendar month, across all loaded years."""
    warehouse = Warehouse.scratch(spark)
    loaded_dates = load_rollups_from_fact(
        read_history(spark, data_dir), warehouse.by_region_product
    )
    top_df = get_top_products_for_calendar_month(
        warehouse, as_of=max_date_or_today(loaded_dates)
    )
    return top_df.select(
        "product_name", col("revenue").alias("monthly_revenue"), "revenue_rank"
    )


def run_analyst_sql(
    spark: SparkSession, data_dir: str, query: str = MONTHLY_REGION_REVIEW
) -> DataFrame:
    """Run ad hoc SQL against both tables, with the latest run date bound to ``:as_of``."""
    warehouse = Warehouse.scratch(spark)
    loaded_dates = load_rollups_from_fact(
        read_history(spark, data_dir), *warehouse.tables
    )
    return warehouse.sql(query, as_of=max_date_or_today(loaded_dates))
