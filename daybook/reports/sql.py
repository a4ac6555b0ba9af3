"""DuckDB reference queries that the tests use to verify the reports."""

from daybook.functions.sql import CURRENT_SALES, MONTH_START, SALE_VALUE

ROLLING_REVENUE_SQL = f"""
WITH days AS (
    SELECT region, unnest(generate_series(
               (SELECT min(run_date) FROM txn_history), (SELECT max(run_date) FROM txn_history),
               INTERVAL 1 DAY
           ))::DATE AS run_date
    FROM (SELECT DISTINCT region FROM txn_history)
), daily AS (
    SELECT region, run_date, coalesce(sum({SALE_VALUE}), 0) AS revenue
    FROM days LEFT JOIN txn_history USING (region, run_date) GROUP BY region, run_date
), weeks AS (
    SELECT *, sum(revenue) OVER (by_day ROWS 6 PRECEDING) AS this_week,
           sum(revenue) OVER (by_day ROWS 13 PRECEDING) - this_week AS last_week
    FROM daily WINDOW by_day AS (PARTITION BY region ORDER BY run_date)
)
SELECT region, run_date AS txn_date, revenue::DOUBLE AS revenue, this_week::DOUBLE AS revenue_7d,
       last_week::DOUBLE AS previous_7d, (this_week - last_week) / nullif(last_week, 0) AS growth
FROM weeks
"""

MONTHLY_GROWTH_SQL = f"""
WITH months AS (
    SELECT product_name, {MONTH_START} AS month_start, coalesce(sum({SALE_VALUE}), 0) AS revenue,
           coalesce(sum(quantity), 0)::BIGINT AS units
    FROM txn_history GROUP BY product_name, month_start
)
SELECT now.product_name, now.month_start, now.revenue::DOUBLE AS revenue, now.units,
       m.revenue::DOUBLE AS previous_month, y.revenue::DOUBLE AS previous_year,
       (now.revenue - m.revenue) / nullif(m.revenue, 0) AS month_growth,
       (now.revenue - y.revenue) / nullif(y.revenue, 0) AS year_growth
FROM months now
LEFT JOIN months m
  ON m.product_name = now.product_name AND m.month_start = now.month_start - INTERVAL 1 MONTH
LEFT JOIN months y
  ON y.product_name = now.product_name AND y.month_start = now.month_start - INTERVAL 1 YEAR
"""

MONTHLY_CUBE_SQL = f"""
SELECT month_start, region, product_name, source_channel, sum({SALE_VALUE})::DOUBLE AS total_revenue,
       sum(quantity)::BIGINT AS total_units, count(*) AS total_transactions,
       count(DISTINCT customer_id) AS customers
FROM (SELECT *, {MONTH_START} AS month_start FROM txn_history)
GROUP BY month_start, CUBE (region, product_name, source_channel)
"""

REGIONAL_TOP_PRODUCTS_SQL = f"""
WITH products AS (
    SELECT {MONTH_START} AS month_start, region, product_name, sum({SALE_VALUE}) AS exact
    FROM txn_history GROUP BY month_start, region, product_name
)
SELECT month_start, region, product_name, exact::DOUBLE AS revenue,
       row_number() OVER (market ORDER BY exact DESC NULLS LAST, product_name) AS revenue_rank,
       exact / nullif(sum(exact) OVER market, 0) AS revenue_share
FROM products WINDOW market AS (PARTITION BY month_start, region) QUALIFY revenue_rank <= 10
"""

WEEKLY_CHANNEL_SALES_SQL = f"""
WITH {CURRENT_SALES}
SELECT date_trunc('week', txn_date)::DATE AS week_start, region,
       count(*) FILTER (source_channel = 'mysql') AS mysql_sales,
       count(*) FILTER (source_channel = 'csv') AS csv_sales,
       coalesce(sum({SALE_VALUE}) FILTER (source_channel = 'mysql'), 0)::DOUBLE AS mysql_revenue,
       coalesce(sum({SALE_VALUE}) FILTER (source_channel = 'csv'), 0)::DOUBLE AS csv_revenue,
       csv_revenue / nullif(sum({SALE_VALUE}), 0) AS csv_share
FROM current_sales WHERE txn_date IS NOT NULL AND source_channel IN ('mysql', 'csv')
GROUP BY week_start, region
"""

CUSTOMER_VALUES_SQL = f"""
WITH {CURRENT_SALES},
customers AS (
    SELECT customer_id, count(*) AS sale_count, count(DISTINCT source_channel)::INTEGER AS channels,
           min(txn_date) AS first_sale, max(txn_date) AS last_sale,
           coalesce(sum({SALE_VALUE}), 0) AS exact
    FROM current_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT * EXCLUDE exact, exact::DOUBLE AS revenue, row_number() OVER by_value AS revenue_rank,
       sum(exact) OVER by_value / nullif(sum(exact) OVER (), 0) AS cumulative_share
FROM customers WINDOW by_value AS (ORDER BY exact DESC, customer_id)
"""

COHORTS_SQL = f"""
WITH {CURRENT_SALES},
sales AS (
    SELECT customer_id, txn_date,
           date_trunc('month', min(txn_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM current_sales WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
), counts AS (
    SELECT cohort_month, date_diff('month', cohort_month, txn_date)::INTEGER AS months_since,
           count(DISTINCT customer_id) AS active_customers
    FROM sales GROUP BY cohort_month, months_since
)
SELECT *, first(active_customers) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cohort_size,
       active_customers / cohort_size AS retention
FROM counts
"""

BASKET_PARTNERS_SQL = """
WITH items AS (
    SELECT DISTINCT customer_id, txn_date, product_name FROM txn_history
    WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS holding FROM items
)
SELECT own.product_name, other.product_name AS partner, count(*) AS baskets,
       (row_number() OVER (PARTITION BY own.product_name ORDER BY baskets DESC, partner))::INTEGER
           AS partner_rank,
       baskets / own.holding AS confidence,
       confidence / (other.holding / (SELECT count(DISTINCT (customer_id, txn_date)) FROM items)) AS lift
FROM counted own JOIN counted other USING (customer_id, txn_date)
WHERE own.product_name != other.product_name
GROUP BY own.product_name, other.product_name, own.holding, other.holding
QUALIFY partner_rank <= 5
"""
