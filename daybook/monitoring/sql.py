"""DuckDB reference queries for testing the monitoring jobs."""

from daybook.monitoring.attempts import SCHEDULED_TASKS

ALERTS_SQL = """
SELECT dag_id, run_id, run_date, task_id, try_number, coalesce(end_date, start_date) AS alert_at,
       count(DISTINCT task_id) FILTER (state IS NULL) OVER (PARTITION BY dag_id, run_id) AS blocked_tasks,
       'ALERT: DAG=' || dag_id || ' TASK=' || task_id || ' RUN_ID=' || run_id
           || ' STATE=FAILED TRY=' || try_number AS message
FROM task_attempts QUALIFY state = 'failed'
"""

UNFINISHED_RUNS_SQL = f"""
WITH plan AS (
    SELECT dag_id, run_id, min(run_date) AS run_date, unnest({list(SCHEDULED_TASKS)}) AS task_id,
           unnest(range({len(SCHEDULED_TASKS)})) AS place
    FROM task_attempts GROUP BY dag_id, run_id
), last_attempts AS (
    SELECT * EXCLUDE run_date FROM task_attempts
    QUALIFY try_number = max(try_number) OVER (PARTITION BY dag_id, run_id, task_id)
), tasks AS (
    SELECT *, count(*) FILTER (state = 'success') OVER (PARTITION BY dag_id, run_id) AS tasks_done
    FROM plan LEFT JOIN last_attempts USING (dag_id, run_id, task_id)
), judged AS (
    SELECT *, bool_or(tasks_done = {len(SCHEDULED_TASKS)}) OVER (PARTITION BY dag_id, run_date) AS redone
    FROM tasks
)
SELECT dag_id, run_id, run_date, task_id AS resume_task, state AS last_state, try_number AS last_try,
       tasks_done::INTEGER AS tasks_done, redone
FROM judged WHERE state IS DISTINCT FROM 'success'
QUALIFY place = min(place) OVER (PARTITION BY dag_id, run_id)
"""

RETRIES_SQL = """
WITH executions AS (
    SELECT task_id, count(*) AS tries, last(state ORDER BY try_number) AS final_state,
           sum(epoch_us(end_date) - epoch_us(start_date))
               FILTER (state IN ('up_for_retry', 'failed') AND end_date >= start_date) AS lost
    FROM task_attempts WHERE start_date IS NOT NULL GROUP BY dag_id, run_id, task_id
)
SELECT task_id, sum(tries)::BIGINT AS attempts, count(*) AS executions,
       count(*) FILTER (tries > 1) AS retried,
       count(*) FILTER (tries > 1 AND final_state = 'success') AS recovered,
       count(*) FILTER (final_state = 'failed') AS failed,
       coalesce(sum(lost), 0) / 1e6 AS lost_seconds
FROM executions GROUP BY task_id
"""

TIME_TO_LOAD_SQL = """
WITH runs AS (
    SELECT min(run_date) AS run_date,
           min(end_date) FILTER (task_id = 'load_to_hive' AND state = 'success') AS loaded_at,
           (epoch_us(loaded_at) - epoch_us(min(start_date))) / 1e6 AS seconds
    FROM task_attempts GROUP BY dag_id, run_id
)
SELECT run_date, count(*) AS loaded_runs, median(seconds) AS median_seconds, max(seconds) AS longest_seconds
FROM runs WHERE seconds >= 0 GROUP BY run_date
"""

LOAD_GAPS_SQL = """
WITH days AS (
    SELECT source_channel, unnest(generate_series(
               (SELECT min(run_date) FROM txn_history), (SELECT max(run_date) FROM txn_history),
               INTERVAL 1 DAY
           ))::DATE AS run_date
    FROM (SELECT DISTINCT source_channel FROM txn_history)
), missing AS (
    SELECT *, run_date NOT IN (SELECT run_date FROM txn_history) AS nothing_loaded,
           run_date - (row_number() OVER (PARTITION BY source_channel ORDER BY run_date))::INTEGER AS gap
    FROM days ANTI JOIN txn_history USING (source_channel, run_date)
)
SELECT source_channel, min(run_date) AS gap_start, max(run_date) AS gap_end,
       count(*)::INTEGER AS gap_days, (count(*) FILTER (nothing_loaded))::INTEGER AS days_without_any_load
FROM missing GROUP BY source_channel, gap
"""

LOAD_VOLUMES_SQL = """
WITH loads AS (SELECT run_date, source_channel, count(*) AS row_count FROM txn_history GROUP BY ALL)
SELECT loads.*, count(earlier.row_count)::INTEGER AS weeks_seen, median(earlier.row_count) AS usual_rows,
       CASE WHEN weeks_seen < 3 THEN 'unknown'
            WHEN loads.row_count > 1.5 * usual_rows THEN 'high'
            WHEN loads.row_count < 0.5 * usual_rows THEN 'low' ELSE 'normal' END AS verdict
FROM loads LEFT JOIN loads earlier
  ON earlier.source_channel = loads.source_channel
 AND loads.run_date - earlier.run_date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY loads.run_date, loads.source_channel, loads.row_count
"""
