"""DuckDB reference queries over the fact table, used by the tests to verify the warehouse reports."""

from daybook.functions.sql import MONTH_START, SALE_VALUE

_AS_OF = "(SELECT max(run_date) FROM txn_history)"
_ORDER_BY_REVENUE = f"ORDER BY sum({SALE_VALUE}) DESC NULLS LAST"

RECENT_REGION_REVENUE_SQL = f"""
SELECT region, sum({SALE_VALUE})::DOUBLE AS revenue,
       row_number() OVER ({_ORDER_BY_REVENUE}, region) AS revenue_rank
FROM txn_history WHERE run_date >= {_AS_OF} - 7 GROUP BY region
"""

TOP_PRODUCTS_MONTH_TO_DATE_SQL = f"""
SELECT product_name, sum({SALE_VALUE})::DOUBLE AS revenue, sum(quantity)::BIGINT AS units,
       row_number() OVER ({_ORDER_BY_REVENUE}, product_name) AS revenue_rank
FROM txn_history WHERE run_date >= date_trunc('month', {_AS_OF})
GROUP BY product_name QUALIFY revenue_rank <= 10
"""

TOP_PRODUCTS_FOR_CALENDAR_MONTH_SQL = f"""
SELECT product_name, sum({SALE_VALUE})::DOUBLE AS monthly_revenue,
       row_number() OVER ({_ORDER_BY_REVENUE}, product_name) AS revenue_rank
FROM txn_history WHERE month(run_date) = month({_AS_OF})
GROUP BY product_name QUALIFY revenue_rank <= 10
"""

MONTHLY_REGION_REVIEW_SQL = f"""
SELECT {MONTH_START} AS month_start, region, sum({SALE_VALUE})::DOUBLE AS revenue,
       count(*) AS transactions, count(DISTINCT product_name) AS products,
       revenue / transactions AS revenue_per_sale
FROM txn_history GROUP BY month_start, region
"""

DATE_TOTALS_BY_LAYOUT_SQL = f"""
SELECT unnest(['partitioned', 'flat']) AS layout,
       (SELECT count(DISTINCT (run_date, region)) FROM txn_history) AS table_rows,
       {_AS_OF} AS txn_date, sum({SALE_VALUE})::DOUBLE AS total_revenue,
       sum(quantity)::BIGINT AS total_units, count(*) AS total_transactions
FROM txn_history WHERE run_date = {_AS_OF}
"""

REGION_TOTALS_SQL = f"""
SELECT region, count(DISTINCT (run_date, product_name)) AS table_rows,
       count(DISTINCT run_date) AS loaded_dates, count(DISTINCT product_name) AS products,
       sum({SALE_VALUE})::DOUBLE AS total_revenue, sum(quantity)::BIGINT AS total_units
FROM txn_history GROUP BY region
"""
