"""Approximate quantiles and heavy hitters in bounded memory, without sorting or shuffling input rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    isnotnull,
    lit,
    percentile_approx,
)

from daybook.functions.dates import month_start
from daybook.functions.money import sale_value
from daybook.runtime import union_all
from daybook.sources.tables import read_history, read_table

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error within each group is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def compute_value_quantiles(fact_df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 sale values per month and region, without interpolation."""
    quantiles = percentile_approx("value", list(_QUANTILES.values()), _RANK_ACCURACY)
    return (
        fact_df.dropna(subset=["quantity", "unit_price"])
        .withColumn("value", sale_value().cast("double"))
        .groupBy(month_start(), "region")
        .agg(
            count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find values that account for at least ``min_share`` of the non-null entries in ``column``.

    A Misra-Gries summary yields at most ``2 / min_share`` candidates with no false negatives. A
    second pass computes exact counts for the candidates and removes false positives.
    """
    values_df = df.select(col(column).alias("value")).dropna()
    summary_df = values_df.stat.freqItems(["value"], min_share / 2)
    candidates_df = summary_df.select(explode("value_freqItems").alias("candidate"))
    # Non-candidates are grouped under a null key, so the same pass also gives the total count.
    return (
        values_df.join(
            broadcast(candidates_df), col("value") == col("candidate"), "left"
        )
        .groupBy(
            lit(column).alias("column_name"),
            col("candidate").cast("string").alias("key_value"),
        )
        .agg(count("*").alias("estimated_rows"))
        .withColumn(
            "counted_rows",
            F.sum("estimated_rows").over(Window.partitionBy("column_name")),
        )
        .filter(
            isnotnull("key_value")
            & (col("estimated_rows") / col("counted_rows") >= min_share)
        )
    )


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale value quantiles per month and region from the transaction history."""
    return compute_value_quantiles(read_history(spark, data_dir))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find hot keys, such as placeholder IDs, among imported order IDs, customers and products."""
    orders_df = read_table(spark, data_dir, "raw_sales")
    columns = ("order_id", "customer_id", "product_name")
    return union_all(
        find_frequent_values(orders_df, column, min_share) for column in columns
    )
