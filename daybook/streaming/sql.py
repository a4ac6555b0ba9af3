"""DuckDB reference queries over full tables, used by tests to verify the streaming jobs' final output."""

from daybook.functions.sql import DROP_INCOMPLETE, REGION_MISSING, SALE_VALUE, utc_day
from daybook.plans.sql import DAILY_STAGE_CTES

ROUTED_DROP_ROWS_SQL = f"""
SELECT *, if({DROP_INCOMPLETE}, 'quarantine', 'accepted') AS destination,
       if(destination = 'quarantine', 'null_required_field', NULL) AS reject_reason
FROM csv_drop
"""

DISTINCT_ORDERS_SQL = "SELECT DISTINCT * EXCLUDE run_date FROM raw_sales"

LATEST_ORDERS_SQL = """
SELECT *, count(*) OVER (PARTITION BY order_id) AS rows_seen
FROM raw_sales WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY run_date DESC, created_at DESC NULLS LAST, customer_id DESC NULLS LAST,
             product_name DESC NULLS LAST, region DESC NULLS LAST, quantity DESC NULLS LAST,
             unit_price DESC NULLS LAST, order_date DESC NULLS LAST
)
"""

REGION_ROLLUP_SQL = f"""
SELECT run_date AS txn_date, region, sum({SALE_VALUE})::DOUBLE AS total_revenue,
       sum(quantity)::BIGINT AS total_units, count(*) AS total_transactions
FROM txn_history GROUP BY run_date, region
"""

QUALITY_GATE_STATUS_SQL = f"""
WITH {DAILY_STAGE_CTES}
SELECT run_date, count(*) AS total_rows, count(*) FILTER (incomplete) AS incomplete_rows,
       count(*) FILTER (is_rejected AND NOT incomplete) AS duplicated_ids, reject_pct, passed
FROM judged JOIN verdicts USING (run_date) GROUP BY run_date, reject_pct, passed
"""

HOURLY_REVENUE_SQL = f"""
WITH counted AS (
    SELECT DISTINCT * EXCLUDE run_date FROM raw_sales
    WHERE run_date <= {utc_day("created_at")} + 2 AND NOT {REGION_MISSING}
)
SELECT to_timestamp(epoch(date_trunc('hour', make_timestamp(epoch_us(created_at))))) AS hour_start,
       region, count(*) AS order_rows,
       sum(abs(quantity::DECIMAL(20, 0)) * unit_price)::DOUBLE AS revenue
FROM counted GROUP BY hour_start, region
"""
