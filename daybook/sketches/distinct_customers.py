"""Approximate distinct customer counts for any date range, from daily HyperLogLog sketches per region."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
)

from daybook.days import date_range, collect_distinct_dates
from daybook.runtime import scratch_folder
from daybook.schemas import BINARY, DATE, STRING, build_schema
from daybook.sources.tables import read_history
from daybook.storage.dated import DatePartitionedFolder

# 2**14 registers take at most 16 KB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


class CustomerSketches:
    """Stored HyperLogLog sketches. Unlike distinct counts, sketches can be merged across days."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = DatePartitionedFolder(
            spark, path, build_schema(run_date=DATE, region=STRING, sketch=BINARY)
        )

    def summarize(self, fact_df: DataFrame, dates: Collection[date]) -> None:
        """Build a sketch per run date and region, overwriting the partitions for ``dates``."""
        sketch = hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("sketch")
        self.folder.replace(fact_df.groupBy("run_date", "region").agg(sketch), dates)

    def between(self, start_date: date | str, end_date: date | str) -> DataFrame:
        """Estimate distinct ``customers`` per region from ``start_date`` to ``end_date``."""
        estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("customers")
        return (
            self.folder.read(date_range(start_date, end_date))
            .groupBy("region")
            .agg(estimate)
        )

    def rolling(self, window_days: int = 30) -> DataFrame:
        """Estimate distinct customers per region for each date and its trailing ``window_days`` window."""
        date_window = Window.partitionBy("region").orderBy(unix_date("run_date"))
        merged_sketch = hll_union_agg("sketch").over(
            date_window.rangeBetween(1 - window_days, 0)
        )
        return self.folder.read().select(
            "run_date",
            "region",
            hll_sketch_estimate("sketch").alias("day_customers"),
            hll_sketch_estimate(merged_sketch).alias("rolling_customers"),
        )


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sketches and use them to estimate daily and rolling 30-day distinct customers per region."""
    history_df = read_history(spark, data_dir)
    sketches = CustomerSketches(spark, scratch_folder(spark, "customer_sketches"))
    sketches.summarize(history_df, collect_distinct_dates(history_df))
    return sketches.rolling()
