"""DuckDB reference queries for testing the models that have an exact solution."""

from daybook.functions.sql import CURRENT_SALES

SMOOTHED_DEMAND_SQL = """
WITH RECURSIVE daily AS MATERIALIZED (
    SELECT product_name, dense_rank() OVER (ORDER BY run_date) AS step,
           coalesce(sum(quantity), 0)::DOUBLE AS units
    FROM txn_history GROUP BY product_name, run_date
), walk AS (
    SELECT product_name, min(step) + 1 AS step, 1::BIGINT AS step_count,
           arg_min(units, step) AS level, 0::DOUBLE AS errors
    FROM daily GROUP BY product_name
    UNION ALL
    SELECT product_name, step + 1, step_count + 1, 0.1 * coalesce(units, 0) + 0.9 * level,
           errors + abs(coalesce(units, 0) - level)
    FROM walk LEFT JOIN daily USING (product_name, step)
    WHERE step <= (SELECT max(step) FROM daily)
)
SELECT product_name, step_count, level AS demand_level, errors / nullif(step_count - 1, 0) AS mean_error
FROM walk WHERE step > (SELECT max(step) FROM daily)
"""

ELASTICITIES_SQL = f"""
WITH {CURRENT_SALES},
lines AS (
    SELECT product_name, count(*) AS sale_count, regr_slope(ln(quantity), ln(unit_price)) AS slope,
           regr_intercept(ln(quantity), ln(unit_price)) AS height
    FROM current_sales WHERE quantity > 0 AND unit_price > 0
    GROUP BY product_name HAVING count(DISTINCT unit_price) > 1
)
SELECT product_name, sale_count, if(abs(slope) <= 1e-9, 0, slope) AS elasticity,
       if(abs(height) <= 1e-9, 0, height) AS intercept
FROM lines
"""
