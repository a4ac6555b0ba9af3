"""DuckDB reference queries that the tests compare the history jobs against."""

from daybook.functions.sql import CURRENT_SALES, MONTH_START, SALE_VALUE
from daybook.plans.sql import DAILY_STAGE_CTES

_PARTITION_BY_SALE = "PARTITION BY txn_id, source_channel"
_VALUE_COLUMNS = "customer_id, product_name, region, quantity, unit_price, txn_date, was_negative_qty"

LATEST_DELIVERIES_SQL = f"""
SELECT *, min(run_date) OVER ({_PARTITION_BY_SALE}) AS first_run_date, count(*) OVER ({_PARTITION_BY_SALE}) AS deliveries
FROM txn_history QUALIFY run_date = max(run_date) OVER ({_PARTITION_BY_SALE})
"""

MERGED_SALES_SQL = f"""
WITH {DAILY_STAGE_CTES},
pooled AS (
    SELECT *, true AS incoming FROM fact UNION ALL BY NAME SELECT *, false AS incoming FROM txn_history
)
SELECT * EXCLUDE incoming,
       CASE WHEN NOT incoming THEN 'kept'
            WHEN bool_and(incoming) OVER ({_PARTITION_BY_SALE}) THEN 'inserted' ELSE 'updated' END AS outcome
FROM pooled QUALIFY row_number() OVER ({_PARTITION_BY_SALE} ORDER BY run_date DESC, incoming DESC) = 1
"""

TOTALS_BY_SALE_DATE_SQL = f"""
WITH {CURRENT_SALES}
SELECT txn_date, region, sum({SALE_VALUE})::DOUBLE AS total_revenue,
       sum(quantity)::BIGINT AS total_units, count(*) AS total_transactions
FROM current_sales WHERE txn_date IS NOT NULL GROUP BY txn_date, region
"""

SALE_VERSIONS_SQL = f"""
WITH starts AS (
    SELECT * FROM txn_history
    QUALIFY ({_VALUE_COLUMNS}) IS DISTINCT FROM lag(({_VALUE_COLUMNS})) OVER ({_PARTITION_BY_SALE} ORDER BY run_date)
)
SELECT txn_id, source_channel, (row_number() OVER sale)::INTEGER AS version_no, {_VALUE_COLUMNS},
       run_date AS valid_from, lead(run_date) OVER sale AS valid_to
FROM starts WINDOW sale AS ({_PARTITION_BY_SALE} ORDER BY run_date)
"""

SUPERSEDED_ROWS_SQL = f"""
SELECT {MONTH_START} AS month_start, source_channel, count(*) AS loaded_rows,
       count(*) FILTER (superseded) AS superseded_rows,
       coalesce(sum({SALE_VALUE}), 0)::DOUBLE AS loaded_revenue,
       coalesce(sum({SALE_VALUE}) FILTER (superseded), 0)::DOUBLE AS superseded_revenue
FROM (SELECT *, run_date < max(run_date) OVER ({_PARTITION_BY_SALE}) AS superseded FROM txn_history)
GROUP BY month_start, source_channel
"""

ARRIVAL_LAGS_SQL = f"""
WITH lags AS (
    SELECT source_channel, (run_date - txn_date)::INTEGER AS lag_days, count(*) AS sale_count,
           coalesce(sum({SALE_VALUE}), 0)::DOUBLE AS revenue
    FROM (SELECT * FROM txn_history QUALIFY run_date = min(run_date) OVER ({_PARTITION_BY_SALE}))
    WHERE txn_date IS NOT NULL GROUP BY source_channel, lag_days
)
SELECT *, sum(sale_count) OVER (PARTITION BY source_channel ORDER BY lag_days)
          / sum(sale_count) OVER (PARTITION BY source_channel) AS cumulative_share
FROM lags
"""

ORDER_CHANGES_SQL = """
WITH states AS (
    SELECT run_date, order_id,
           list_sort(list(DISTINCT
               (customer_id, product_name, region, quantity, unit_price, order_date, created_at)
           )) AS state
    FROM raw_sales WHERE order_id IS NOT NULL GROUP BY run_date, order_id
), imports AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_date
    FROM raw_sales GROUP BY run_date QUALIFY previous_date IS NOT NULL
), later AS (
    SELECT run_date, previous_date, order_id, state FROM imports JOIN states USING (run_date)
), earlier AS (
    SELECT imports.run_date, previous_date, order_id, state
    FROM imports JOIN states ON states.run_date = previous_date
)
SELECT run_date, order_id, previous_date,
       CASE WHEN earlier.state IS NULL THEN 'inserted'
            WHEN later.state IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
       coalesce(len(earlier.state), 0) AS versions_before,
       coalesce(len(later.state), 0) AS versions_after
FROM earlier FULL JOIN later USING (run_date, previous_date, order_id)
WHERE earlier.state IS DISTINCT FROM later.state
"""

INCREMENTAL_FETCHES_SQL = """
WITH marks AS (
    SELECT run_date,
           max(max(created_at)) OVER (ORDER BY run_date ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
               AS mark
    FROM raw_sales GROUP BY run_date
), flagged AS (
    SELECT *, mark IS NULL OR coalesce(created_at > mark, false) AS fetched,
           run_date = min(run_date) OVER (PARTITION BY order_id) AS is_new
    FROM raw_sales JOIN marks USING (run_date)
)
SELECT run_date, mark, count(*) AS source_rows, count(*) FILTER (fetched) AS fetched_rows,
       count(DISTINCT order_id) FILTER (is_new) AS new_orders,
       new_orders - count(DISTINCT order_id) FILTER (is_new AND fetched) AS missed_orders
FROM flagged GROUP BY run_date, mark
"""
