"""Logging and persistence of evaluation metrics for a model and its naive baseline."""

import logging

from pyspark.sql import SparkSession

from daybook.runtime import small_frame, write_table
from daybook.schemas import DOUBLE, STRING, build_schema

log = logging.getLogger(__name__)

_METRICS_SCHEMA = build_schema(measure=STRING, model=DOUBLE, baseline=DOUBLE)


class ConvergenceError(ArithmeticError):
    """Raised when a fit reaches its iteration limit without converging, leaving no reliable model."""


def report(
    spark: SparkSession, model_path: str, **metrics: tuple[float | None, float | None]
) -> None:
    """Log each metric's (model, baseline) values and write them to ``<model_path>/evaluation``."""
    records = [
        (name, *(None if value is None else float(value) for value in values))
        for name, values in metrics.items()
    ]
    for record in records:
        log.info("%s: %s is %s, against the baseline's %s", model_path, *record)
    write_table(
        small_frame(spark, records, _METRICS_SCHEMA).coalesce(1),
        f"{model_path}/evaluation",
    )
