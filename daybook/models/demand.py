"""Per-product demand models: exponential smoothing and price elasticity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    lit,
    log,
    regr_intercept,
    regr_slope,
    size,
    sort_array,
    struct,
    when,
)

from daybook.days import collect_distinct_dates, build_run_calendar
from daybook.functions.money import safe_divide, sum_or_zero
from daybook.operators.versions import current_sales
from daybook.sources.tables import read_history

# Fitted values this close to zero are rounding noise.
_EPSILON = 1e-9


def smoothed_demand(fact: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Return each product's exponentially smoothed daily units and one-step-ahead mean absolute error.

    The series has a step for every loaded date since the product first appeared. Only dates with sales
    are stored; across the gaps between them the level decays geometrically, computed in closed form.
    """
    dates = collect_distinct_dates(fact)

    def make_state(step: Column, level: Column, error_sum: Column) -> Column:
        return struct(
            step.alias("step"), level.alias("level"), error_sum.alias("errors")
        )

    def decay_until(state: Column, step: Column) -> tuple[Column, Column]:
        level = state["level"] * F.pow(1 - alpha, step - state["step"] - 1)
        return level, state["errors"] + F.abs(state["level"] - level) / alpha

    def update_state(state: Column, sale: Column) -> Column:
        level, error_sum = decay_until(state, sale["step"])
        smoothed = alpha * sale["units"] + (1 - alpha) * level
        return make_state(
            sale["step"], smoothed, error_sum + F.abs(sale["units"] - level)
        )

    first_sale = col("sales")[0]
    initial_state = make_state(first_sale["step"], first_sale["units"], lit(0.0))
    level, error_sum = decay_until(col("last"), lit(len(dates)))
    step_count = (len(dates) - first_sale["step"]).cast("long")
    return (
        fact.groupBy("product_name", "run_date")
        .agg(sum_or_zero("quantity").cast("double").alias("units"))
        .join(build_run_calendar(fact.sparkSession, dates), "run_date")
        .groupBy("product_name")
        .agg(sort_array(collect_list(struct("step", "units"))).alias("sales"))
        .withColumn(
            "last",
            aggregate(F.slice("sales", 2, size("sales")), initial_state, update_state),
        )
        .select(
            "product_name",
            step_count.alias("step_count"),
            level.alias("demand_level"),
            safe_divide(error_sum, step_count - 1).alias("mean_error"),
        )
    )


def elasticities(fact: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price for each product whose price varies."""
    log_quantity = log("quantity")
    log_price = log("unit_price")

    def snap_to_zero(value: Column) -> Column:
        return when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)

    return (
        current_sales(fact)
        .filter("quantity > 0 AND unit_price > 0")
        .groupBy("product_name")
        .agg(
            count("*").alias("sale_count"),
            snap_to_zero(regr_slope(log_quantity, log_price)).alias("elasticity"),
            snap_to_zero(regr_intercept(log_quantity, log_price)).alias("intercept"),
            (F.min("unit_price") < F.max("unit_price")).alias("price_varies"),
        )
        .filter("price_varies")
        .drop("price_varies")
    )


def smoothed_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current daily demand, smoothed over all loaded dates in the sales history."""
    return smoothed_demand(read_history(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each product in the sales history."""
    return elasticities(read_history(spark, data_dir))
