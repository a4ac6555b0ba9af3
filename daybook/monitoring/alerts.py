"""Append-only alert log for permanently failed tasks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    format_string,
    isnull,
    lit,
)

from daybook.operators.skew import salted_join
from daybook.sources.tables import read_table
from daybook.storage.lake import Lake

_RUN_KEY = ["dag_id", "run_id"]
_ATTEMPT_KEY = [*_RUN_KEY, "task_id", "try_number"]
# Monitoring tools match on this message format.
_MESSAGE_TEMPLATE = "ALERT: DAG=%s TASK=%s RUN_ID=%s STATE=FAILED TRY=%d"


def alert_message() -> Column:
    """Format the alert message for a failed attempt."""
    return format_string(_MESSAGE_TEMPLATE, "dag_id", "task_id", "run_id", "try_number")


def append_alerts(lake: Lake, attempts: DataFrame) -> None:
    """Append an alert for each failed attempt without one, including the run's count of unstarted tasks."""
    never_started = attempts.filter(isnull("state")).groupBy(*_RUN_KEY)
    blocked_counts = never_started.agg(count_distinct("task_id").alias("blocked_tasks"))
    new_failures = attempts.filter(col("state") == "failed").join(
        lake.alerts.read(), _ATTEMPT_KEY, "left_anti"
    )
    alert_cols = {
        "alert_at": coalesce("end_date", "start_date"),
        "blocked_tasks": coalesce("blocked_tasks", lit(0)),
        "message": alert_message(),
    }
    lake.alerts.append(
        salted_join(new_failures, blocked_counts, _RUN_KEY, "left").withColumns(
            alert_cols
        )
    )


def failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts from the scheduler's attempt log and return the alert table."""
    lake = Lake.scratch(spark)
    append_alerts(lake, read_table(spark, data_dir, "task_attempts"))
    return lake.alerts.read()
