"""Customer value and retention reports. Sales are deduplicated to their latest delivered version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, isnotnull

from daybook.functions.dates import month_number, month_start
from daybook.functions.money import as_double, safe_divide, sale_value, sum_or_zero
from daybook.operators.ranking import running_total
from daybook.operators.versions import current_sales
from daybook.sources.tables import read_history


def rank_customers(fact_df: DataFrame) -> DataFrame:
    """Rank customers by revenue and compute the cumulative share of total revenue."""
    customers_df = (
        current_sales(fact_df)
        .filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("sale_count"),
            count_distinct("source_channel").cast("int").alias("channels"),
            F.min("txn_date").alias("first_sale"),
            F.max("txn_date").alias("last_sale"),
            sum_or_zero(sale_value()).alias("revenue"),
        )
    )
    ranked_df = running_total(
        customers_df, [], [desc("revenue"), "customer_id"], col("revenue")
    )
    return ranked_df.withColumn("revenue", as_double("revenue")).select(
        *customers_df.columns,
        col("position").alias("revenue_rank"),
        safe_divide("running", "total").alias("cumulative_share"),
    )


def cohort_retention(fact_df: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    active_months_df = (
        current_sales(fact_df)
        .select("customer_id", month_start("txn_date"))
        .dropna()
        .distinct()
    )
    months_since = month_number("month_start") - month_number("cohort_month")
    # Every customer is active in their cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months_df.withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
    )


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers in the sales history by revenue across both channels."""
    return rank_customers(read_history(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each monthly cohort of new customers in the sales history."""
    return cohort_retention(read_history(spark, data_dir))
