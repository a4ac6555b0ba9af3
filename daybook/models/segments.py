"""Customer segmentation by recency, frequency and revenue (RFM).

K-means is implemented with plain aggregations because MLlib's version neither accepts initial
clusters nor gives results independent of partitioning. Initialising from revenue quantiles also
guarantees clusters at least as compact as that common baseline.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    datediff,
    expr,
    greatest,
    isnotnull,
    lit,
    log1p,
    sqrt,
    stddev_pop,
)
from pyspark.sql.types import ArrayType

from daybook.days import latest_run_date
from daybook.functions.money import sale_value, sum_or_zero
from daybook.models.evaluation import ConvergenceError
from daybook.operators.ranking import number_rows
from daybook.runtime import materialize, scratch_folder, small_frame, write_table
from daybook.schemas import DOUBLE, build_schema
from daybook.sources.tables import read_history

FEATURES = ("recency_days", "frequency", "revenue")
_SCALED_FEATURES = tuple(f"scaled_{name}" for name in FEATURES)
MAX_STEPS = 1000
# Fitting stops when no centroid moves by more than this many standard deviations.
TOLERANCE = 1e-5
# Round means to this many decimal places so that summation order cannot change segment assignments.
_DECIMALS = 10

Point = list[float]
_POINT_TYPE = ArrayType(DOUBLE)
_MODEL_SCHEMA = build_schema(
    means=_POINT_TYPE, scales=_POINT_TYPE, centres=ArrayType(_POINT_TYPE)
)


def customer_profiles(fact: DataFrame) -> DataFrame:
    """Compute each customer's recency (days since their last run date), frequency (row count) and revenue."""
    return (
        fact.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            datediff(lit(latest_run_date(fact)), F.max("run_date")).alias(
                "recency_days"
            ),
            count("*").alias("frequency"),
            sum_or_zero(sale_value()).cast("double").alias("revenue"),
        )
    )


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters for the log-transformed ``FEATURES``, and the segment centroids in the scaled space."""

    means: Point
    scales: Point
    centres: list[Point]

    @classmethod
    def fit(cls, profiles: DataFrame, num_segments: int = 5) -> "SegmentModel":
        """Fit the scaling parameters and centroids on customer ``profiles``. May raise ``ConvergenceError``."""
        num_customers, means, stddevs = profiles.agg(
            count("*"),
            _aggregate_features(avg, _log_features()),
            _aggregate_features(stddev_pop, _log_features()),
        ).first()
        scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]
        model = cls([mean or 0.0 for mean in means], scales, [[0.0] * len(FEATURES)])
        if not num_customers:
            return model
        points = model._scaled(profiles)
        by_revenue = number_rows(points, [], ["revenue", "customer_id"], "place")
        quantiles = by_revenue.groupBy(
            expr(f"(place - 1) * {num_segments} DIV {num_customers}")
        )
        initial_centres = [
            centre
            for _, centre in sorted(
                quantiles.agg(_aggregate_features(avg, _SCALED_FEATURES)).collect()
            )
        ]
        return replace(model, centres=_settle(points, initial_centres, num_segments))

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the index of the nearest centroid as ``segment``."""
        return self._scaled(profiles).select(
            *profiles.columns, _nearest_centroid(self.centres).alias("segment")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path`` so that new customers can be assigned later."""
        write_table(
            small_frame(
                spark, [(self.means, self.scales, self.centres)], _MODEL_SCHEMA
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load the model from ``path``."""
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())

    def _scaled(self, profiles: DataFrame) -> DataFrame:
        scaling = zip(
            _SCALED_FEATURES, _log_features(), self.means, self.scales, strict=True
        )
        return profiles.withColumns(
            {name: (value - mean) * scale for name, value, mean, scale in scaling}
        )


def _settle(points: DataFrame, centres: list[Point], num_segments: int) -> list[Point]:
    """Run k-means iterations until the centroids converge.

    An empty cluster is reinitialised at the point farthest from its nearest centroid.
    """
    for _ in range(MAX_STEPS):
        clusters = points.groupBy(_nearest_centroid(centres))
        means = [
            mean
            for _, mean in sorted(
                clusters.agg(_aggregate_features(avg, _SCALED_FEATURES)).collect()
            )
        ]
        if len(means) < num_segments:
            means += _farthest_point(points, means)
        if (
            len(means) == len(centres)
            and max(map(math.dist, means, centres)) <= TOLERANCE
        ):
            return means
        centres = means
    raise ConvergenceError(f"the centres still move after {MAX_STEPS} steps")


def _farthest_point(points: DataFrame, centres: list[Point]) -> list[Point]:
    """Return the point farthest from its nearest centroid, or ``[]`` if all match a centroid up to rounding."""
    distance = array_min(_squared_distances(centres))
    candidates = points.filter(sqrt(distance) > 10.0 ** (1 - _DECIMALS))
    return [
        list(point)
        for point in candidates.orderBy(distance.desc(), *_SCALED_FEATURES)
        .select(*_SCALED_FEATURES)
        .take(1)
    ]


def _squared_distances(centres: list[Point]) -> Column:
    def build_distance_sql(centre: Point) -> str:
        offsets = (
            f"({name} - ({value!r}D))"
            for name, value in zip(_SCALED_FEATURES, centre, strict=True)
        )
        return " + ".join(f"{offset} * {offset}" for offset in offsets)

    return expr(f"array({', '.join(map(build_distance_sql, centres))})")


def _nearest_centroid(centres: list[Point]) -> Column:
    distances = _squared_distances(centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _log_features() -> list[Column]:
    return [log1p(greatest(name, lit(0))) for name in FEATURES]


def _aggregate_features(
    agg_func: Callable[[Column | str], Column], features: Sequence[Column | str]
) -> Column:
    return array(*(F.round(agg_func(feature), _DECIMALS) for feature in features))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a five-segment model, and return every customer's profile and segment."""
    profiles = materialize(customer_profiles(read_history(spark, data_dir)), "profiles")
    model = SegmentModel.fit(profiles)
    model.save(spark, scratch_folder(spark, "segment_model"))
    return model.assign(profiles)
