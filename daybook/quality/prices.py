"""Detect price outliers and impute missing prices using per-product medians."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, when

from daybook.operators.ranking import middle_values
from daybook.operators.skew import salted_join
from daybook.runtime import materialize
from daybook.sources.tables import read_history

_SALE_COLUMNS = ("txn_id", "source_channel", "run_date", "product_name")
_PRODUCT_DAY_KEY = ["product_name", "run_date"]
_PRICE_KEY = ["product_name", "price_date"]


def find_price_outliers(fact_df: DataFrame, factor: int = 3) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below the product's median positive price."""
    price = col("unit_price")
    median_bounds_df = middle_values(
        fact_df.filter(price > 0), ["product_name"], "unit_price"
    )
    # Compare against twice the median to keep the decimal arithmetic exact.
    twice_median = col("lower_middle") + col("upper_middle")
    return (
        salted_join(
            fact_df.select(*_SALE_COLUMNS, price), median_bounds_df, ["product_name"]
        )
        .filter(
            (price * 2 > twice_median * factor) | (price * 2 * factor < twice_median)
        )
        .select(
            *_SALE_COLUMNS,
            price,
            (twice_median / 2).cast("double").alias("median_price")
        )
    )


def impute_missing_prices(fact_df: DataFrame) -> DataFrame:
    """Impute null prices with the product's lower median on its latest priced run date as of the sale.

    The price date is forward-filled over one row per product and date, so window partitions are bounded
    by the number of dates even for high-volume products. Medians are computed only for the required dates.
    """
    is_priced = col("unit_price") > 0
    is_unpriced = isnull("unit_price")
    product_window = Window.partitionBy("product_name").orderBy("run_date")
    price_dates_df = materialize(
        fact_df.groupBy(*_PRODUCT_DAY_KEY)
        .agg(bool_or(is_priced).alias("priced"), bool_or(is_unpriced).alias("unpriced"))
        .withColumn(
            "price_date",
            F.max(when(col("priced"), col("run_date"))).over(product_window),
        )
        .filter("unpriced")
        .select(*_PRODUCT_DAY_KEY, "price_date"),
        "price_dates",
    )
    prices_df = fact_df.filter(is_priced).withColumnRenamed("run_date", "price_date")
    matched_df = salted_join(
        prices_df,
        price_dates_df.select(*_PRICE_KEY).distinct(),
        _PRICE_KEY,
        "left_semi",
    )
    medians_df = middle_values(matched_df, _PRICE_KEY, "unit_price").withColumnRenamed(
        "lower_middle", "filled_price"
    )
    price_lookup_df = price_dates_df.join(medians_df, _PRICE_KEY, "left")
    estimated_revenue = (col("quantity") * col("filled_price")).cast("double")
    return salted_join(
        fact_df.filter(is_unpriced), price_lookup_df, _PRODUCT_DAY_KEY
    ).select(
        *_SALE_COLUMNS,
        "price_date",
        "filled_price",
        estimated_revenue.alias("estimated_revenue")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price outliers in the sales history, such as those caused by a misplaced decimal point."""
    return find_price_outliers(read_history(spark, data_dir))


def fill_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report historical sales with a missing price and their estimated revenue."""
    return impute_missing_prices(read_history(spark, data_dir))
