"""DuckDB reference queries that produce the expected results for the quality check tests."""

from daybook.channels import DROPS, ORDERS, Channel
from daybook.functions.sql import (
    DATE_FORMATS,
    DROP_CUSTOMER,
    DROP_DATE,
    DROP_INCOMPLETE,
    DROP_PRICE,
    DROP_QUANTITY,
    MONTH_START,
    ORDER_DATE,
    ORDER_INCOMPLETE,
    REGION_MISSING,
    SALE_VALUE,
    parse_date,
    is_null_marker,
    utc_day,
)
from daybook.plans.sql import DAILY_STAGE_CTES
from daybook.schemas import STRING

_TABLES = {ORDERS: "raw_sales", DROPS: "csv_drop"}
_INCOMPLETE_PREDICATES = {ORDERS: ORDER_INCOMPLETE, DROPS: DROP_INCOMPLETE}


def _deduplicate_sql(channel: Channel) -> str:
    order_by = ", ".join(f"{name} NULLS LAST" for name in channel.seniority)
    return f"""(
    SELECT run_date, * EXCLUDE run_date, count(*) OVER id AS copies
    FROM {_TABLES[channel]} WHERE NOT ({_INCOMPLETE_PREDICATES[channel]})
    WINDOW id AS (PARTITION BY run_date, {channel.key})
    QUALIFY row_number() OVER (id ORDER BY {order_by}) = 1
)"""


def _quarantine_sql(channel: Channel) -> str:
    return f"""
SELECT run_date, * EXCLUDE run_date, 'null_required_field' AS reject_reason
FROM {_TABLES[channel]} WHERE {_INCOMPLETE_PREDICATES[channel]}
UNION ALL
SELECT * EXCLUDE copies, 'duplicate_{channel.key}' FROM {_deduplicate_sql(channel)} WHERE copies > 1
"""


def _duplicate_ids_sql(channel: Channel) -> str:
    return f"""
SELECT run_date, '{channel.name}' AS source_channel, {channel.key}::VARCHAR AS txn_id,
       count(*) AS copies, count(DISTINCT ({", ".join(channel.seniority)})) AS versions
FROM {_TABLES[channel]} WHERE NOT ({_INCOMPLETE_PREDICATES[channel]})
GROUP BY run_date, {channel.key} HAVING copies > 1
"""


def _column_profile_sql(channel: Channel, name: str) -> str:
    string_stats = "NULL AS blank_count, NULL AS marker_count, NULL AS max_length"
    if channel.schema[name].dataType == STRING:
        string_stats = f"""count(*) FILTER (trim({name}, ' ') = ''),
            count(*) FILTER ({is_null_marker(name)}), max(length({name}))::INTEGER"""
    return f"""
SELECT '{channel.name}' AS source_channel, run_date, '{name}' AS column_name, count(*) AS row_count,
       count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count, {string_stats}
FROM {_TABLES[channel]} GROUP BY run_date
"""


ORDER_QUARANTINE_SQL = _quarantine_sql(ORDERS)

DROP_QUARANTINE_SQL = _quarantine_sql(DROPS)

DEDUPLICATED_ORDERS_SQL = f"SELECT * EXCLUDE copies, copies - 1 AS copies_dropped FROM {_deduplicate_sql(ORDERS)}"

DUPLICATE_IDS_SQL = "UNION ALL".join(map(_duplicate_ids_sql, _TABLES))

COLUMN_PROFILES_SQL = "UNION ALL".join(
    _column_profile_sql(channel, name)
    for channel in _TABLES
    for name in channel.source_columns
)

_FORMAT_CASES = " ".join(
    f"WHEN {parse_date('order_date', name)} IS NOT NULL THEN '{name}'"
    for name in DATE_FORMATS
)

ORDER_DATES_SQL = f"""
SELECT run_date, order_id, order_date, CASE {_FORMAT_CASES} END AS date_format, {ORDER_DATE} AS txn_date
FROM raw_sales
"""

TYPED_DROP_VALUES_SQL = f"""
SELECT run_date, txn_id, customer_id, quantity, unit_price, sale_date AS txn_date,
       list_sum([
           (cust_id != '' AND customer_id IS NULL)::INTEGER, (qty != '' AND quantity IS NULL)::INTEGER,
           (price != '' AND unit_price IS NULL)::INTEGER, (txn_date != '' AND sale_date IS NULL)::INTEGER,
           0
       ])::INTEGER AS unreadable_fields
FROM (
    SELECT *, {DROP_CUSTOMER} AS customer_id, {DROP_QUANTITY} AS quantity,
           {DROP_PRICE} AS unit_price, {DROP_DATE} AS sale_date
    FROM csv_drop
)
"""

SWAPPED_DATES_SQL = f"""
SELECT run_date, order_id, order_date, {ORDER_DATE} AS read_date, {utc_day("created_at")} AS likely_date
FROM raw_sales
WHERE order_date IN (strftime(likely_date, '%m/%d/%Y'), strftime(likely_date, '%d-%m-%Y'))
  AND day(likely_date) != month(likely_date)
"""

QUANTITY_REPAIRS_SQL = f"""
SELECT {MONTH_START} AS month_start, source_channel, product_name, count(*) AS row_count,
       count(*) FILTER (was_negative_qty) AS repaired_rows,
       coalesce(sum(quantity) FILTER (was_negative_qty), 0)::BIGINT AS repaired_units,
       coalesce(sum({SALE_VALUE}), 0)::DOUBLE AS revenue,
       coalesce(sum(if(was_negative_qty, -{SALE_VALUE}, {SALE_VALUE})), 0)::DOUBLE AS signed_revenue
FROM txn_history GROUP BY month_start, source_channel, product_name HAVING repaired_rows > 0
"""

POLICY_VERDICTS_SQL = f"""
WITH {DAILY_STAGE_CTES},
counts AS (
    SELECT run_date, count(*) AS total_rows, count(*) FILTER (is_rejected) AS one_per_key,
           count(*) FILTER (incomplete OR copy_no > 1) AS keep_first,
           count(*) FILTER (NOT is_valid) AS all_copies
    FROM judged GROUP BY run_date
)
SELECT run_date, policy, total_rows, rejected_rows,
       (100 * rejected_rows)::DOUBLE / total_rows AS reject_pct, 20 * rejected_rows <= total_rows AS passed
FROM (UNPIVOT counts ON one_per_key, keep_first, all_copies INTO NAME policy VALUE rejected_rows)
"""

REJECT_CAUSES_SQL = f"""
WITH landed AS (
    SELECT run_date, 'mysql' AS source_channel, 'order_id' AS id_name, order_id::VARCHAR AS id,
           CASE WHEN order_id IS NULL THEN 'order_id' WHEN customer_id IS NULL THEN 'customer_id'
                WHEN coalesce(product_name, '') = '' THEN 'product_name'
                WHEN {REGION_MISSING} THEN 'region' END AS missing
    FROM raw_sales
    UNION ALL
    SELECT run_date, 'csv', 'txn_id', txn_id,
           CASE WHEN coalesce(txn_id, '') = '' THEN 'txn_id' WHEN coalesce(cust_id, '') = '' THEN 'cust_id'
                WHEN coalesce(item, '') = '' THEN 'item' WHEN coalesce(region, '') = '' THEN 'region' END
    FROM csv_drop
), rejected AS (
    SELECT run_date, source_channel, 'missing_' || missing AS cause FROM landed WHERE missing IS NOT NULL
    UNION ALL
    SELECT run_date, source_channel, 'duplicate_' || id_name FROM landed WHERE missing IS NULL
    GROUP BY run_date, source_channel, id_name, id HAVING count(*) > 1
)
SELECT run_date, source_channel, cause, count(*) AS rejected_rows,
       (100 * rejected_rows)::DOUBLE / total AS reject_pct
FROM rejected JOIN (SELECT run_date, count(*) AS total FROM landed GROUP BY run_date) USING (run_date)
GROUP BY run_date, source_channel, cause, total
"""

LOST_REVENUE_SQL = f"""
WITH {DAILY_STAGE_CTES},
valued AS (
    SELECT *, abs(quantity::DECIMAL(20, 0)) * unit_price AS value FROM judged JOIN verdicts USING (run_date)
), lost AS (
    SELECT run_date, source_channel, 'incomplete' AS cause, value FROM valued WHERE incomplete
    UNION ALL
    SELECT run_date, source_channel, 'blocked', value FROM valued WHERE is_valid AND NOT passed
    UNION ALL
    SELECT run_date, source_channel, 'duplicated', max(value) FROM valued
    WHERE NOT incomplete AND copies > 1 GROUP BY run_date, source_channel, txn_id
)
SELECT run_date, source_channel, cause, count(*) AS lost_sales,
       coalesce(sum(value), 0)::DOUBLE AS lost_revenue
FROM lost GROUP BY ALL
"""

QUARANTINED_ORDERS_SQL = f"""
WITH days AS (
    SELECT order_id, run_date, count(*) = 1 AND NOT bool_or({ORDER_INCOMPLETE}) AS clean
    FROM raw_sales WHERE order_id IS NOT NULL GROUP BY order_id, run_date
), spells AS (
    SELECT order_id, min(run_date) AS first_quarantined, max(run_date) AS last_quarantined,
           count(*) AS quarantined_runs
    FROM days WHERE NOT clean GROUP BY order_id
), resolved AS (
    SELECT *, (
        SELECT min(run_date) FROM days
        WHERE days.order_id = spells.order_id AND clean AND run_date > last_quarantined
    ) AS resolved_on
    FROM spells
)
SELECT *, (coalesce(resolved_on, (SELECT max(run_date) FROM raw_sales)) - first_quarantined)::INTEGER
          AS days_open
FROM resolved
"""

SEQUENCE_GAPS_SQL = r"""
WITH numbers AS (
    SELECT DISTINCT txn_id[5:14] AS id_day, TRY_CAST(txn_id[16:] AS BIGINT) AS number
    FROM csv_drop WHERE regexp_full_match(txn_id, 'CSV-\d{4}-\d\d-\d\d-\d{1,18}')
)
SELECT id_day, number + 1 AS gap_start,
       lead(number) OVER (PARTITION BY id_day ORDER BY number) - 1 AS gap_end,
       gap_end - number AS missing_count
FROM numbers QUALIFY missing_count > 0
"""

CROSS_CHANNEL_DUPLICATES_SQL = f"""
WITH {DAILY_STAGE_CTES},
purchases AS (
    SELECT customer_id, product_name, region, quantity, unit_price, txn_date,
           count(DISTINCT txn_id) FILTER (source_channel = 'mysql') AS mysql_sales,
           count(DISTINCT txn_id) FILTER (source_channel = 'csv') AS csv_sales
    FROM fact GROUP BY ALL
)
SELECT *, ((least(mysql_sales, csv_sales) * quantity)::DECIMAL(20, 0) * unit_price)::DOUBLE
          AS doubled_revenue
FROM purchases WHERE mysql_sales > 0 AND csv_sales > 0 AND COLUMNS(*) IS NOT NULL
"""

PRICE_OUTLIERS_SQL = """
WITH medians AS (
    SELECT product_name, median(unit_price::DECIMAL(14, 3)) AS median_price
    FROM txn_history WHERE unit_price > 0 GROUP BY product_name
)
SELECT txn_id, source_channel, run_date, product_name, unit_price, median_price::DOUBLE AS median_price
FROM txn_history JOIN medians USING (product_name)
WHERE unit_price > 3 * median_price OR 3 * unit_price < median_price
"""

IMPUTED_PRICES_SQL = """
WITH quotes AS (
    SELECT product_name, run_date AS price_date,
           list_sort(list(unit_price))[(count(*) + 1) // 2] AS filled_price
    FROM txn_history WHERE unit_price > 0 GROUP BY product_name, run_date
)
SELECT txn_id, source_channel, run_date, sales.product_name, price_date, filled_price,
       (quantity::DECIMAL(20, 0) * filled_price)::DOUBLE AS estimated_revenue
FROM (SELECT * FROM txn_history WHERE unit_price IS NULL) sales
ASOF LEFT JOIN quotes ON sales.product_name = quotes.product_name AND run_date >= price_date
"""
