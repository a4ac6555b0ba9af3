"""DuckDB reference queries that compute the daily job's expected results for tests."""

from daybook.functions.sql import (
    DROP_CUSTOMER,
    DROP_DATE,
    DROP_INCOMPLETE,
    DROP_PRICE,
    DROP_QUANTITY,
    ORDER_DATE,
    ORDER_INCOMPLETE,
    SALE_VALUE,
)
from daybook.sources.sql import DROP_ROWS_SQL, IMPORT_ROWS_SQL


def _stage_ctes(orders_table: str, drops_table: str) -> str:
    """Build the ``judged``, ``verdicts`` and ``fact`` CTEs from the two landing tables."""
    return f"""landed AS (
    SELECT run_date, 'mysql' AS source_channel, order_id::VARCHAR AS txn_id, customer_id,
           product_name, region, quantity, unit_price, {ORDER_DATE} AS txn_date,
           {ORDER_INCOMPLETE} AS incomplete
    FROM {orders_table}
    UNION ALL
    SELECT run_date, 'csv', txn_id, {DROP_CUSTOMER}, item, region, {DROP_QUANTITY}, {DROP_PRICE},
           {DROP_DATE}, {DROP_INCOMPLETE}
    FROM {drops_table}
), judged AS (
    SELECT *, count(*) OVER id AS copies, row_number() OVER id AS copy_no,
           NOT incomplete AND copies = 1 AS is_valid,
           incomplete OR (copies > 1 AND copy_no = 1) AS is_rejected
    FROM landed WINDOW id AS (PARTITION BY run_date, source_channel, txn_id, incomplete)
), verdicts AS (
    SELECT run_date,
           count(*) FILTER (source_channel = 'mysql') AS mysql_total,
           count(*) FILTER (source_channel = 'mysql' AND is_valid) AS mysql_valid,
           count(*) FILTER (source_channel = 'mysql' AND is_rejected) AS mysql_rejected,
           count(*) FILTER (source_channel = 'csv') AS csv_total,
           count(*) FILTER (source_channel = 'csv' AND is_valid) AS csv_valid,
           count(*) FILTER (source_channel = 'csv' AND is_rejected) AS csv_rejected,
           count(*) AS total,
           count(*) FILTER (is_valid) AS valid,
           count(*) FILTER (is_rejected) AS rejected,
           (100 * rejected)::DOUBLE / total AS reject_pct,
           20 * rejected <= total AS passed
    FROM judged GROUP BY run_date
), fact AS (
    SELECT txn_id, customer_id, product_name, region, abs(quantity::BIGINT) AS quantity, unit_price,
           txn_date, quantity < 0 AS was_negative_qty, source_channel, run_date
    FROM judged JOIN verdicts USING (run_date) WHERE is_valid AND passed
)"""


DAILY_STAGE_CTES = _stage_ctes("raw_sales", "csv_drop")

_TOTALS_SQL = (
    f"sum({SALE_VALUE})::DOUBLE AS total_revenue, sum(quantity)::BIGINT AS total_units"
)
_LOADED_ROW_COUNTS_SQL = """count(DISTINCT region) AS region_rows,
    count(DISTINCT (region, product_name)) AS region_product_rows"""
_LOADED_CTE = f"""loaded AS (
    SELECT run_date, count(*) AS fact_rows, {_LOADED_ROW_COUNTS_SQL},
           coalesce(sum({SALE_VALUE}), 0)::DOUBLE AS revenue,
           count(*) FILTER (was_negative_qty) AS negatives,
           count(*) FILTER (txn_date IS NULL) AS undated
    FROM fact GROUP BY run_date
)"""

LOADED_REGIONS_SQL = f"""
WITH {DAILY_STAGE_CTES}
SELECT run_date AS txn_date, region, {_TOTALS_SQL}, count(*) AS total_transactions
FROM fact GROUP BY run_date, region
"""

# A malformed line parses to all-null fields, so it counts as one rejected row.
PRODUCTS_LOADED_FROM_TEXT_SQL = f"""
WITH order_rows AS ({IMPORT_ROWS_SQL}),
last_deliveries AS (SELECT file_name, run_date, max(received_at) AS received_at FROM drop_lines GROUP BY ALL),
drop_rows AS (
    SELECT * FROM ({DROP_ROWS_SQL}) JOIN last_deliveries USING (file_name, run_date, received_at)
), {_stage_ctes("order_rows", "drop_rows")}
SELECT run_date AS txn_date, region, product_name, {_TOTALS_SQL}
FROM fact GROUP BY run_date, region, product_name
"""

GATE_VERDICTS_SQL = (
    f"WITH {DAILY_STAGE_CTES} SELECT * EXCLUDE (total, valid, rejected) FROM verdicts"
)


def _valid_rows_sql(table: str, key: str, incomplete_predicate: str) -> str:
    return f"""
WITH {DAILY_STAGE_CTES}
SELECT * FROM {table}
WHERE NOT ({incomplete_predicate}) AND run_date IN (SELECT run_date FROM verdicts WHERE passed)
QUALIFY count(*) OVER (PARTITION BY run_date, {key}) = 1
"""


VALID_ORDERS_SQL = _valid_rows_sql("raw_sales", "order_id", ORDER_INCOMPLETE)

VALID_DROPS_SQL = _valid_rows_sql("csv_drop", "txn_id", DROP_INCOMPLETE)

GATE_ALERTS_SQL = f"""
WITH {DAILY_STAGE_CTES}
SELECT run_date, 'validate' AS task_id, 1 AS try_number, 3::BIGINT AS blocked_tasks, reject_pct
FROM verdicts WHERE NOT passed
"""

UNIFIED_FACT_SQL = f"WITH {DAILY_STAGE_CTES} SELECT * FROM fact"

STACKED_ROLLUPS_SQL = f"""
SELECT 'by_region_product' AS rollup_name, run_date AS txn_date, region, product_name, {_TOTALS_SQL},
       NULL::BIGINT AS total_transactions, NULL::BIGINT AS revenue_rank
FROM txn_history GROUP BY run_date, region, product_name
UNION ALL
SELECT 'by_region', run_date, region, NULL, {_TOTALS_SQL}, count(*), NULL
FROM txn_history GROUP BY run_date, region
UNION ALL
SELECT 'top_products', run_date, NULL, product_name, {_TOTALS_SQL}, NULL,
       row_number() OVER (PARTITION BY run_date ORDER BY sum({SALE_VALUE}) DESC NULLS LAST, product_name)
FROM txn_history GROUP BY run_date, product_name
"""

REGION_PRODUCT_ROLLUP_SQL = f"""
SELECT run_date AS txn_date, region, product_name, {_TOTALS_SQL}
FROM txn_history GROUP BY run_date, region, product_name
"""

WAREHOUSE_SUMMARY_SQL = f"""
SELECT run_date AS txn_date, {_LOADED_ROW_COUNTS_SQL},
       sum({SALE_VALUE})::DOUBLE AS region_revenue, region_revenue AS region_product_revenue,
       sum(quantity)::BIGINT AS total_units, count(*) AS total_transactions
FROM txn_history GROUP BY run_date
"""

SUMMARY_AFTER_RERUNS_SQL = f"""
WITH {DAILY_STAGE_CTES},
held AS (
    SELECT * FROM fact
    UNION ALL BY NAME
    SELECT * FROM txn_history WHERE run_date NOT IN (SELECT run_date FROM verdicts WHERE passed)
), contents AS (
    SELECT run_date AS txn_date, {_LOADED_ROW_COUNTS_SQL},
           sum({SALE_VALUE})::DOUBLE AS total_revenue, count(*) AS total_transactions
    FROM held GROUP BY run_date
)
SELECT unnest([1, 2]) AS attempt, * FROM contents
"""

BACKFILL_OUTCOMES_SQL = f"""
WITH {DAILY_STAGE_CTES}, {_LOADED_CTE},
days AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM verdicts
)
SELECT run_date,
       CASE WHEN passed THEN 'loaded' WHEN NOT passed THEN 'blocked' ELSE 'empty' END AS outcome,
       coalesce(reject_pct, 0) AS reject_pct, coalesce(rejected, 0) AS quarantined_rows,
       coalesce(fact_rows, 0) AS validated_rows, coalesce(fact_rows, 0) AS fact_rows,
       coalesce(region_rows, 0) AS region_rows, coalesce(region_product_rows, 0) AS region_product_rows
FROM days LEFT JOIN verdicts USING (run_date) LEFT JOIN loaded USING (run_date)
"""

STAGE_METRICS_SQL = f"""
WITH {DAILY_STAGE_CTES}, {_LOADED_CTE},
wide AS (
    SELECT run_date,
           mysql_total AS "validate mysql total", csv_total AS "validate csv total",
           mysql_valid AS "validate mysql valid", csv_valid AS "validate csv valid",
           mysql_rejected AS "validate mysql rejected", csv_rejected AS "validate csv rejected",
           total AS "validate all total", rejected AS "validate all rejected",
           reject_pct AS "validate all reject_pct",
           fact_rows AS "transform all rows_before_dedup", fact_rows AS "transform all rows_after_dedup",
           negatives AS "transform all negatives_fixed", undated AS "transform all unparsed_dates",
           fact_rows AS "aggregate all total_transactions", revenue AS "aggregate all total_revenue",
           region_rows AS "load all region_rows", region_product_rows AS "load all region_product_rows"
    FROM verdicts LEFT JOIN loaded USING (run_date)
)
SELECT run_date, split_part(name, ' ', 1) AS stage, split_part(name, ' ', 2) AS channel,
       split_part(name, ' ', 3) AS metric, value::DOUBLE AS value
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE run_date))
"""

RECONCILIATION_SQL = f"""
WITH {DAILY_STAGE_CTES}, {_LOADED_CTE}
SELECT run_date, total AS raw_rows, valid AS valid_rows, rejected AS quarantined_rows,
       total - valid - rejected AS unaccounted_rows, coalesce(fact_rows, 0) AS loaded_transactions,
       valid - loaded_transactions AS blocked_rows,
       coalesce(revenue, 0) AS fact_revenue, coalesce(revenue, 0) AS loaded_revenue
FROM verdicts LEFT JOIN loaded USING (run_date)
"""
