"""Daily revenue forecasting by region."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    datediff,
    explode,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
    when,
)

from daybook.days import collect_distinct_dates, date_filter
from daybook.functions.money import sale_value, sum_or_zero
from daybook.models.evaluation import report
from daybook.runtime import materialize, scratch_folder, small_frame, write_table
from daybook.schemas import DATE, DOUBLE, INT, STRING, build_schema
from daybook.sources.tables import read_history

TEST_DAYS = 28
HALF_LIFE_DAYS = 21
BASELINE_DAYS = 56

_PARAMETERS_SCHEMA = build_schema(
    region=STRING, weekday=INT, forecast=DOUBLE, baseline=DOUBLE
)


class RevenueForecast:
    """A persisted model that averages two estimators with complementary errors.

    One is the region's weekday mean: unbiased, but sensitive to a single duplicate load or mistyped price.
    The other is the region's median level times a weekday factor fitted across all regions: robust, but it
    ignores regional seasonality. The mean and level both use every earlier day, weighted by recency.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def fit(self, fact: DataFrame, cutoff_date: date) -> None:
        """Fit the model on rows with a run date before ``cutoff_date``."""
        fact = fact.filter(col("run_date") < cutoff_date)
        daily = materialize(_daily_revenue(fact), "daily_revenue")
        weekday_factors = (
            daily.groupBy("run_date")
            .agg(F.sum("revenue").cast("double").alias("revenue"))
            .groupBy(weekday("run_date").alias("weekday"))
            .agg(median("revenue").alias("factor"))
        )
        regions = daily.select("region").distinct()
        dates = collect_distinct_dates(daily)
        revenue = coalesce("revenue", lit(0)).cast("double")
        weight = F.pow(
            0.5,
            datediff(lit(max(dates, default=cutoff_date)), "run_date") / HALF_LIFE_DAYS,
        )
        # One row per region and run date, so each window partition is bounded by the number of dates.
        series = (
            regions.withColumn("run_date", explode(lit(dates).cast("array<date>")))
            .join(daily, ["region", "run_date"], "left")
            .withColumns(
                {"weekday": weekday("run_date"), "revenue": revenue, "weight": weight}
            )
            .join(broadcast(weekday_factors), "weekday")
        )
        parameters = (
            regions.withColumn("weekday", explode(sequence(lit(0), lit(6))))
            .join(_median_levels(series), "region", "left")
            .join(_weekday_means(series, cutoff_date), ["region", "weekday"], "left")
            .fillna(0.0)
            .withColumn("forecast", (col("level") * col("factor") + col("mean")) / 2)
        )
        write_table(parameters, f"{self.path}/parameters")

    def predict(self, dates: list[date]) -> DataFrame:
        """Return the ``forecast`` and unweighted ``baseline`` mean for each known region on each date."""
        dates_df = small_frame(
            self.spark,
            [(d, d.weekday()) for d in dates],
            build_schema(run_date=DATE, weekday=INT),
        )
        parameters = self.spark.read.schema(_PARAMETERS_SCHEMA).parquet(
            f"{self.path}/parameters"
        )
        return parameters.join(broadcast(dates_df), "weekday").drop("weekday")


def _median_levels(series: DataFrame) -> DataFrame:
    """Return each region's weighted median revenue, deseasonalized by the weekday factor."""
    level_window = Window.partitionBy("region").orderBy("level", "run_date")
    full_window = level_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        series.withColumn("level", try_divide("revenue", "factor"))
        .dropna(subset="level")
        .withColumn(
            "is_upper_half",
            2 * F.sum("weight").over(level_window) >= F.sum("weight").over(full_window),
        )
        .filter("is_upper_half")
        .groupBy("region")
        .agg(F.min("level").alias("level"))
    )


def _weekday_means(series: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the weighted ``mean`` and the ``baseline`` mean, summed in date order for deterministic results."""
    date_window = Window.partitionBy("region", "weekday").orderBy("run_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weighted_sum = F.sum(col("weight") * col("revenue")).over(full_window)
    recent_revenue = when(
        col("run_date") >= cutoff_date - timedelta(BASELINE_DAYS), col("revenue")
    )
    return series.select(
        *("region", "weekday", "factor"),
        try_divide(weighted_sum, F.sum("weight").over(full_window)).alias("mean"),
        avg(recent_revenue).over(full_window).alias("baseline"),
    ).distinct()


def _daily_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy("region", "run_date").agg(
        sum_or_zero(sale_value()).alias("revenue")
    )


def region_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all but the last four weeks, and return forecasts and actuals for that holdout period."""
    history = read_history(spark, data_dir)
    dates = collect_distinct_dates(history)
    cutoff_date = max(dates, default=date.today()) - timedelta(TEST_DAYS - 1)
    test_dates = [day for day in dates if day >= cutoff_date]
    model = RevenueForecast(spark, scratch_folder(spark, "revenue_forecast"))
    model.fit(history, cutoff_date)

    test_revenue = _daily_revenue(history.filter(date_filter(test_dates)))
    backtest = model.predict(test_dates).join(
        test_revenue, ["region", "run_date"], "left"
    )
    actual = coalesce("revenue", lit(0)).cast("double")
    backtest = write_table(
        backtest.withColumn("actual", actual), f"{model.path}/test_forecasts"
    )
    errors = (
        F.sum(F.abs(col(name) - col("actual"))) for name in ("forecast", "baseline")
    )
    report(spark, model.path, absolute_error=backtest.agg(*errors).first())
    return backtest.select("region", "run_date", "actual", "forecast")
