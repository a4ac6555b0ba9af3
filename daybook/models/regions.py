"""Predict the region of orders that were quarantined without one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from daybook.channels import ORDERS
from daybook.days import latest_run_date
from daybook.functions.money import safe_divide
from daybook.models.evaluation import report
from daybook.operators.screening import is_missing
from daybook.operators.skew import salted_join
from daybook.runtime import materialize, scratch_folder, small_frame, write_table
from daybook.schemas import DOUBLE, LONG, STRING, build_schema
from daybook.sources.tables import read_table

_PREDICTION_SCHEMA = build_schema(
    predicted_region=STRING, confidence=DOUBLE, usual_region=STRING
)
# Clamp loyalty away from 0 and 1, where either the customer's history or the prior would be ignored.
_LOYALTY_BOUNDS = (0.05, 0.99)


class RegionModel:
    """A persisted Dirichlet-multinomial model of each customer's order regions.

    Each customer's region counts are smoothed with the overall shares as a prior. The prior's weight is estimated
    from loyalty: how much more often two orders from the same customer share a region than expected by chance.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def fit(self, orders: DataFrame) -> None:
        """Fit the model on the ``orders`` that have a region."""
        labelled = orders.filter(~is_missing(ORDERS, "region"))
        counts = materialize(
            labelled.groupBy("customer_id", "region").count(), "region_counts"
        )
        total_rows = counts.agg(F.sum("count")).scalar()
        shares = counts.groupBy("region").agg(F.sum("count").alias("rows"))
        shares = shares.select("region", safe_divide("rows", total_rows).alias("share"))
        top_region, top_share, chance_agreement = shares.agg(
            _top_region_by(col("share")), F.max("share"), F.sum(col("share") ** 2)
        ).first()
        fallback = small_frame(
            self.spark, [(top_region, top_share, top_region)], _PREDICTION_SCHEMA
        )
        write_table(fallback, f"{self.path}/strangers")

        customer_counts = counts.filter(isnotnull("customer_id"))
        prior_weight = _prior_weight(customer_counts, chance_agreement or 0.0)
        smoothed_count = col("count") + prior_weight * col("share")
        # The most common region is a candidate even if the customer has never ordered there.
        fallback_count = lit(prior_weight * (top_share or 0.0))
        use_customer_region = F.max(smoothed_count) >= fallback_count
        confidence = greatest(F.max(smoothed_count), fallback_count) / (
            F.sum("count") + prior_weight
        )
        by_customer = salted_join(customer_counts, shares, ["region"]).groupBy(
            "customer_id"
        )
        predictions = by_customer.agg(
            when(use_customer_region, _top_region_by(smoothed_count))
            .otherwise(top_region)
            .alias("predicted_region"),
            confidence.alias("confidence"),
            _top_region_by(col("count")).alias("usual_region"),
        )
        write_table(predictions, f"{self.path}/customers")

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_region``, ``confidence`` and the baseline prediction ``usual_region``."""
        reader = self.spark.read.schema(
            build_schema(_PREDICTION_SCHEMA, customer_id=LONG)
        )
        fallback = reader.parquet(f"{self.path}/strangers").first()
        joined = salted_join(
            orders, reader.parquet(f"{self.path}/customers"), ["customer_id"], "left"
        )
        prediction_cols = (
            coalesce(name, lit(fallback[name])).alias(name)
            for name in _PREDICTION_SCHEMA.names
        )
        return joined.select(*orders.columns, *prediction_cols)


def _top_region_by(score: Column) -> Column:
    return F.min(struct(-score, "region"))["region"]


def _prior_weight(counts: DataFrame, chance_agreement: float) -> float:
    """Estimate the weight of the prior, as a pseudo-count of orders, by the method of moments."""
    row_count = col("count").cast("double")
    agreement = try_divide(
        F.sum(row_count * (row_count - 1)), F.sum(row_count) * (F.sum(row_count) - 1)
    )
    per_customer = counts.groupBy("customer_id").agg(agreement.alias("agreement"))
    observed = per_customer.agg(avg("agreement")).first()[0]
    lower, upper = _LOYALTY_BOUNDS
    loyalty = (
        upper
        if observed is None or chance_agreement >= 1
        else (observed - chance_agreement) / (1 - chance_agreement)
    )
    return round(1 / min(max(loyalty, lower), upper) - 1, 6)


def missing_region_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a region for every order without one, and for the latest import as a test set."""
    orders = read_table(spark, data_dir, "raw_sales").select(
        "run_date", "order_id", "customer_id", "region"
    )
    is_test = col("run_date") == latest_run_date(orders)
    has_region = ~is_missing(ORDERS, "region")
    model = RegionModel(spark, scratch_folder(spark, "region_model"))
    model.fit(orders.filter(~is_test))
    predictions = write_table(
        model.predict(orders.filter(is_test | ~has_region)), f"{model.path}/suggestions"
    )
    hits = (
        (col(name) == col("region")).cast("int")
        for name in ("predicted_region", "usual_region")
    )
    report(
        spark,
        model.path,
        accuracy=predictions.filter(has_region).agg(*map(avg, hits)).first(),
    )
    return predictions.drop("usual_region")
