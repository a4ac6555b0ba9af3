"""Anomaly scoring for data entry errors that the fixed validation rules miss."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    datediff,
    greatest,
    lit,
    log,
    log2,
    map_from_arrays,
    signum,
    try_element_at,
    when,
)

from daybook.operators.ranking import middle_values
from daybook.operators.skew import salted_join
from daybook.runtime import scratch_folder, write_table
from daybook.schemas import INT, LONG, PRICE, STRING, build_schema
from daybook.sources.tables import read_history

# A feature is reported as the cause only if its bin is at least about 20 times rarer than the most frequent bin.
SURPRISAL_THRESHOLD = 3.0
_NO_VALUE, _NOT_POSITIVE = -1000, -999
_MEDIAN_PRICES_SCHEMA = build_schema(product_name=STRING, usual_price=PRICE)
_HISTOGRAMS_SCHEMA = build_schema(aspect=STRING, bin=INT, count=LONG)


def _feature_bins() -> dict[str, Column]:
    """Return each feature's bin expression. Bins are log-scaled, so there are a few hundred at most."""

    def signed_log_bin(value: Column) -> Column:
        return signum(value) * ceil(log2(F.abs(value.cast("double")) + 1))

    price = col("unit_price").cast("double")
    price_bin = F.round(2 * log2(price / coalesce("usual_price", price)))
    bins = {
        "price": when(price <= 0, _NOT_POSITIVE).otherwise(price_bin),
        "quantity": signed_log_bin(col("quantity")),
        "date": signed_log_bin(datediff("run_date", "txn_date")),
    }
    return {
        feature: coalesce(value.cast("int"), lit(_NO_VALUE))
        for feature, value in bins.items()
    }


class AnomalyModel:
    """Persisted histograms of normal sales (Goldstein and Dengel's histogram-based outlier score).

    The features are the price relative to the product's median, the quantity, and the days from sale
    to run. A feature's surprisal is the log ratio of the largest bin count to the count of the row's bin.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def fit(self, fact: DataFrame) -> None:
        """Fit the model on ``fact``, which may contain anomalies as long as they are rare."""
        medians = middle_values(
            fact.filter("unit_price > 0"), ["product_name"], "unit_price"
        )
        write_table(
            medians.selectExpr("product_name", "lower_middle AS usual_price"),
            f"{self.path}/prices",
        )
        binned = self._binned(fact).unpivot([], list(_feature_bins()), "aspect", "bin")
        write_table(binned.groupBy("aspect", "bin").count(), f"{self.path}/histograms")

    def score(self, fact: DataFrame) -> DataFrame:
        """Add the total surprisal as ``anomaly_score`` and the top contributing feature as ``main_cause``."""
        histograms = (
            self.spark.read.schema(_HISTOGRAMS_SCHEMA)
            .parquet(f"{self.path}/histograms")
            .collect()
        )

        def compute_surprisal(feature: str) -> Column:
            counts = {_NO_VALUE: 0} | {
                bin_id: count for name, bin_id, count in histograms if name == feature
            }
            count_map = map_from_arrays(lit(list(counts)), lit(list(counts.values())))
            bin_count = coalesce(try_element_at(count_map, col(feature)), lit(0))
            return log((max(counts.values()) + 1.0) / (bin_count + 1.0))

        surprisals = {
            f"{feature}_surprise": compute_surprisal(feature)
            for feature in _feature_bins()
        }
        cause_cutoff = greatest(*surprisals, lit(SURPRISAL_THRESHOLD))
        causes = (
            when(col(f"{feature}_surprise") == cause_cutoff, feature)
            for feature in _feature_bins()
        )
        return (
            self._binned(fact)
            .withColumns(surprisals)
            .select(
                *fact.columns,
                sum(map(col, surprisals)).alias("anomaly_score"),
                coalesce(*causes).alias("main_cause"),
            )
        )

    def _binned(self, fact: DataFrame) -> DataFrame:
        prices = self.spark.read.schema(_MEDIAN_PRICES_SCHEMA).parquet(
            f"{self.path}/prices"
        )
        return salted_join(fact, prices, ["product_name"], "left").withColumns(
            _feature_bins()
        )


def sale_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an anomaly model on the sales history and score each of its rows."""
    history = read_history(spark, data_dir).drop(
        "customer_id", "region", "was_negative_qty"
    )
    model = AnomalyModel(spark, scratch_folder(spark, "anomaly_model"))
    model.fit(history)
    return model.score(history)
