"""Predict each customer's probability of a repeat purchase within 30 days."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    var_pop,
    when,
)

from daybook.days import latest_run_date
from daybook.models.evaluation import ConvergenceError, report
from daybook.runtime import (
    run_concurrently,
    materialize,
    scratch_folder,
    small_frame,
    write_table,
)
from daybook.schemas import DOUBLE, STRING, build_schema
from daybook.sources.tables import read_history

HORIZON_DAYS = 30
MAX_STEPS = 500
_LOOKBACK_DAYS = (30, 90, 180)
_INTERCEPT = "intercept"
_WEIGHTS_SCHEMA = build_schema(feature=STRING, weight=DOUBLE)


def customer_snapshots(fact: DataFrame, dates: list[date]) -> DataFrame:
    """Build point-in-time features and the ``came_back`` label for each customer and ``as_of`` date."""
    age_days = datediff("as_of", "run_date")
    days_since_visit = when(age_days >= 0, age_days)
    return (
        fact.select("customer_id", "run_date")
        .dropna()
        .distinct()
        .withColumn("as_of", explode(lit(dates)))
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(days_since_visit).alias("recency_days"),
            F.max(days_since_visit).alias("tenure_days"),
            count(days_since_visit).alias("visits"),
            *(
                count_if(days_since_visit < days).alias(f"visits_{days}d")
                for days in _LOOKBACK_DAYS
            ),
            bool_or(age_days.between(-HORIZON_DAYS, -1)).alias("came_back"),
        )
        .filter("visits > 0")
    )


def _features() -> dict[str, Column]:
    count_cols = [
        "recency_days",
        "tenure_days",
        "visits",
        *(f"visits_{days}d" for days in _LOOKBACK_DAYS),
    ]
    active_days = col("tenure_days") - col("recency_days") + HORIZON_DAYS
    # Expected number of visits since the last one, at the customer's historical visit rate.
    overdue = col("recency_days") * col("visits") / active_days
    return {f"log_{name}": log1p(name) for name in count_cols} | {
        "log_overdue": log1p(overdue)
    }


@dataclass(frozen=True)
class RepeatPurchaseModel:
    """A logistic regression on customer snapshots."""

    weights: dict[str, float]

    @classmethod
    def fit(cls, snapshots: DataFrame) -> "RepeatPurchaseModel":
        """Fit on ``snapshots``, falling back to a recency-only model unless both classes are present."""
        if snapshots.select("came_back").distinct().count() < 2:
            return cls({_INTERCEPT: 1.0, "log_recency_days": -0.5})
        features = _features()
        train_df = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(
            snapshots.withColumns(
                {**features, "label": col("came_back").cast("double")}
            )
        )
        model = LogisticRegression(regParam=0.002, maxIter=MAX_STEPS, tol=1e-7).fit(
            train_df
        )
        if model.summary.totalIterations >= MAX_STEPS:
            raise ConvergenceError(f"the weights still change after {MAX_STEPS} steps")
        weights = zip(
            [_INTERCEPT, *features], [model.intercept, *model.coefficients], strict=True
        )
        # Round the weights because their last digits depend on task completion order.
        return cls({name: round(float(weight), 4) for name, weight in weights})

    def probability(self) -> Column:
        """Return a column expression for a snapshot's repeat purchase probability."""
        values = {_INTERCEPT: lit(1.0), **_features()}
        logit = sum(
            values[name] * weight for name, weight in sorted(self.weights.items())
        )
        return 1 / (1 + exp(-logit))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``."""
        write_table(
            small_frame(spark, list(self.weights.items()), _WEIGHTS_SCHEMA).coalesce(1),
            f"{path}/weights",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RepeatPurchaseModel":
        """Load the model from ``path``."""
        return cls(
            dict(
                spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{path}/weights").collect()
            )
        )


def _evaluate(scored: DataFrame, path: str) -> None:
    """Report ROC AUC against a recency-only baseline, and mean squared error against a constant baseline."""
    label = col("came_back").cast("double")

    def area_under_roc(score: Column) -> float:
        scores_and_labels = scored.select(
            score.cast("double").alias("rawPrediction"), label.alias("label")
        )
        return BinaryClassificationEvaluator().evaluate(scores_and_labels)

    mse_df = scored.agg(avg((col("probability") - label) ** 2), var_pop(label))
    *auc_scores, mse_scores = run_concurrently(
        [
            lambda: area_under_roc(col("probability")),
            lambda: area_under_roc(-col("recency_days")),
            mse_df.first,
        ]
    )
    report(
        scored.sparkSession,
        path,
        area_under_roc=auc_scores,
        mean_squared_error=mse_scores,
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, training_horizons: int = 2
) -> DataFrame:
    """Fit on data up to 30 days before the latest run, and return probabilities with the actual outcomes.

    The training set has a snapshot of every customer at the start of each of the ``training_horizons``
    30-day periods before that cutoff. Features cover the full history up to the snapshot date.
    """
    history = read_history(spark, data_dir)
    cutoff = latest_run_date(history) - timedelta(HORIZON_DAYS)
    dates = [
        cutoff - timedelta(HORIZON_DAYS * offset)
        for offset in range(training_horizons + 1)
    ]
    snapshots = materialize(customer_snapshots(history, dates), "snapshots")
    model = RepeatPurchaseModel.fit(snapshots.filter(col("as_of") < cutoff))
    path = scratch_folder(spark, "repeat_purchase")
    model.save(spark, path)
    scored = snapshots.filter(col("as_of") == cutoff).select(
        "customer_id",
        "recency_days",
        "came_back",
        model.probability().alias("probability"),
    )
    _evaluate(scored, path)
    return scored
