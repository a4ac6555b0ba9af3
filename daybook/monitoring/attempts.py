"""Reports on unfinished runs, retries and run durations from the scheduler's task attempt log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    count,
    count_if,
    element_at,
    isnotnull,
    lit,
    max_by,
    size,
    struct,
    unix_micros,
    when,
)

from daybook.functions.money import sum_or_zero
from daybook.operators.ranking import middle_values
from daybook.operators.skew import salted_join
from daybook.sources.tables import read_table

# Scheduler task IDs of the daily job, in execution order.
SCHEDULED_TASKS = (
    "ingest_mysql",
    "ingest_csv",
    "validate",
    "transform",
    "aggregate",
    "load_to_hive",
)
_RUN_KEY = ("dag_id", "run_id")


def unfinished_runs(
    attempts: DataFrame, tasks: Sequence[str] = SCHEDULED_TASKS
) -> DataFrame:
    """Return each unfinished run's resume task, and whether another run completed for the same DAG and date."""
    task_indices = range(len(tasks))
    attempt = struct("try_number", "state")
    last_attempts = array(
        *(F.max(when(col("task_id") == task, attempt)) for task in tasks)
    )
    success_flags = array(
        *(col("last")[i]["state"].eqNullSafe("success") for i in task_indices)
    )
    runs = (
        attempts.groupBy(*_RUN_KEY)
        .agg(F.min("run_date").alias("run_date"), last_attempts.alias("last"))
        .withColumn("first_undone", array_position(success_flags, False).cast("int"))
        .withColumn("tasks_done", size(array_remove(success_flags, False)))
    )
    resume_position = col("first_undone")
    finished = runs.filter(resume_position == 0).select(
        "dag_id", "run_date", lit(True).alias("redone")
    )
    unfinished = runs.filter(resume_position > 0)
    last_attempt = element_at("last", resume_position)
    return salted_join(
        unfinished, finished.distinct(), ["dag_id", "run_date"], "left"
    ).select(
        *_RUN_KEY,
        "run_date",
        element_at(lit(list(tasks)), resume_position).alias("resume_task"),
        last_attempt["state"].alias("last_state"),
        last_attempt["try_number"].alias("last_try"),
        "tasks_done",
        isnotnull("redone").alias("redone"),
    )


def retries_per_task(attempts: DataFrame) -> DataFrame:
    """Count each task's retried, recovered and failed executions, and sum the time lost to failed attempts."""
    duration_micros = unix_micros("end_date") - unix_micros("start_date")
    lost_micros = when(
        col("state").isin("up_for_retry", "failed") & (duration_micros >= 0),
        duration_micros,
    )
    executions = (
        attempts.filter(isnotnull("start_date"))
        .groupBy(*_RUN_KEY, "task_id")
        .agg(
            count("*").alias("attempts"),
            max_by(col("state") == "success", "try_number").alias("succeeded"),
            max_by(col("state") == "failed", "try_number").alias("failed"),
            F.sum(lost_micros.cast("decimal(20,0)")).alias("lost_micros"),
        )
    )
    was_retried = col("attempts") > 1
    return executions.groupBy("task_id").agg(
        F.sum("attempts").alias("attempts"),
        count("*").alias("executions"),
        count_if(was_retried).alias("retried"),
        count_if(was_retried & col("succeeded")).alias("recovered"),
        count_if("failed").alias("failed"),
        (sum_or_zero("lost_micros").cast("double") / 1e6).alias("lost_seconds"),
    )


def time_to_load(
    attempts: DataFrame, last_task: str = SCHEDULED_TASKS[-1]
) -> DataFrame:
    """Count loaded runs per run date, with their median and maximum duration from first task start to load."""
    load_succeeded = (col("task_id") == last_task) & (col("state") == "success")
    duration_micros = unix_micros(
        F.min(when(load_succeeded, col("end_date")))
    ) - unix_micros(F.min("start_date"))
    runs = attempts.groupBy(*_RUN_KEY).agg(
        F.min("run_date").alias("run_date"), (duration_micros / 1e6).alias("seconds")
    )
    loaded_runs = runs.filter(col("seconds") >= 0)
    daily_stats = loaded_runs.groupBy("run_date").agg(
        count("*").alias("loaded_runs"), F.max("seconds").alias("longest_seconds")
    )
    median = (col("lower_middle") + col("upper_middle")) / 2
    return daily_stats.join(
        middle_values(loaded_runs, ["run_date"], "seconds"), "run_date"
    ).select(
        "run_date", "loaded_runs", median.alias("median_seconds"), "longest_seconds"
    )


def restart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the task to resume from for each unfinished run in the attempt log."""
    return unfinished_runs(read_table(spark, data_dir, "task_attempts"))


def task_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the retries and failures in the attempt log by task."""
    return retries_per_task(read_table(spark, data_dir, "task_attempts"))


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-to-end run durations per date in the attempt log, including retries and retry delays."""
    return time_to_load(read_table(spark, data_dir, "task_attempts"))
