"""Daily rollups. Their ``txn_date`` is the run date unless another date column is specified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc_nulls_last

from daybook.functions.money import as_double, sale_value

MEASURES = ("total_revenue", "total_units", "total_transactions")


def measures() -> list[Column]:
    """Return the revenue, unit and transaction aggregates. A fact row without a price still counts as a sale."""
    return [
        F.sum(sale_value()).alias("total_revenue"),
        F.sum("quantity").alias("total_units"),
        count("*").alias("total_transactions"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def daily_totals(
    fact: DataFrame, *dimensions: str, dated_by: str = "run_date"
) -> DataFrame:
    """Aggregate the three measures by date and ``dimensions``."""
    return fact.groupBy(col(dated_by).alias("txn_date"), *dimensions).agg(*measures())


def roll_up(totals: DataFrame, *dimensions: str) -> DataFrame:
    """Re-aggregate daily totals to fewer ``dimensions``, avoiding another scan of the fact table."""
    return totals.groupBy("txn_date", *dimensions).agg(*sum_columns(*MEASURES))


def revenue_order() -> list[Column]:
    """Return the product sort order: revenue descending, with ties broken by name."""
    return [desc_nulls_last("total_revenue"), asc("product_name")]


def as_report(rollup: DataFrame) -> DataFrame:
    """Format a stored rollup for display, with the date first and revenue as a double."""
    other_cols = [name for name in rollup.columns if name != "txn_date"]
    return rollup.withColumn("total_revenue", as_double("total_revenue")).select(
        "txn_date", *other_cols
    )
