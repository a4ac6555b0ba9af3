"""Compare every query that has an exact result against its DuckDB reference SQL."""

import pytest

from daybook.history import changes, current, incremental, redelivery, restatement
from daybook.history import sql as history_sql
from daybook.models import demand
from daybook.models import sql as models_sql
from daybook.monitoring import alerts, attempts, loads
from daybook.monitoring import sql as monitoring_sql
from daybook.operators.cooccurrence import MAX_SHORT_BASKET_SIZE
from daybook.plans import runs
from daybook.plans import sql as plans_sql
from daybook.quality import (
    duplicates,
    gating,
    prices,
    profiles,
    quarantine,
    sequences,
    values,
)
from daybook.quality import sql as quality_sql
from daybook.reports import baskets, customers, revenue
from daybook.reports import sql as reports_sql
from daybook.sources import deliveries, drop_text, import_text
from daybook.sources import sql as sources_sql
from daybook.streaming import intake, totals
from daybook.streaming import sql as streaming_sql
from daybook.warehouse import analyst, layouts
from daybook.warehouse import sql as warehouse_sql
from tests.compare import assert_matches_sql
from tests.odd_tables import write_tables
from tests.rows import get_physical_plan, make_sale

# These jobs write entire lakes, warehouses or streams, and take several seconds even on small inputs.
JOBS = {
    runs.daily_sales_run: plans_sql.LOADED_REGIONS_SQL,
    runs.daily_run_from_files: plans_sql.PRODUCTS_LOADED_FROM_TEXT_SQL,
    runs.validate_stage: plans_sql.GATE_VERDICTS_SQL,
    runs.validated_order_rows: plans_sql.VALID_ORDERS_SQL,
    runs.validated_drop_rows: plans_sql.VALID_DROPS_SQL,
    runs.blocked_run_alerts: plans_sql.GATE_ALERTS_SQL,
    runs.transform_stage: plans_sql.UNIFIED_FACT_SQL,
    runs.aggregate_stage: plans_sql.STACKED_ROLLUPS_SQL,
    runs.load_stage: plans_sql.WAREHOUSE_SUMMARY_SQL,
    runs.export_rollup_csv: plans_sql.REGION_PRODUCT_ROLLUP_SQL,
    runs.gated_backfill: plans_sql.BACKFILL_OUTCOMES_SQL,
    runs.run_metrics: plans_sql.STAGE_METRICS_SQL,
    runs.reconcile_runs: plans_sql.RECONCILIATION_SQL,
    runs.rerun_loaded_dates: plans_sql.SUMMARY_AFTER_RERUNS_SQL,
    analyst.region_revenue_last_7_days: warehouse_sql.RECENT_REGION_REVENUE_SQL,
    analyst.top_products_this_month: warehouse_sql.TOP_PRODUCTS_MONTH_TO_DATE_SQL,
    analyst.top_products_month_of_year: warehouse_sql.TOP_PRODUCTS_FOR_CALENDAR_MONTH_SQL,
    analyst.run_analyst_sql: warehouse_sql.MONTHLY_REGION_REVIEW_SQL,
    layouts.compare_date_totals_by_layout: warehouse_sql.DATE_TOTALS_BY_LAYOUT_SQL,
    layouts.bucketed_region_table: warehouse_sql.REGION_TOTALS_SQL,
    current.fact_upsert: history_sql.MERGED_SALES_SQL,
    restatement.sale_date_restatement: history_sql.TOTALS_BY_SALE_DATE_SQL,
    intake.stream_drop_ingest: streaming_sql.ROUTED_DROP_ROWS_SQL,
    intake.stream_dedup_orders: streaming_sql.DISTINCT_ORDERS_SQL,
    intake.stream_order_upsert: streaming_sql.LATEST_ORDERS_SQL,
    totals.stream_region_rollup: streaming_sql.REGION_ROLLUP_SQL,
    totals.stream_quality_gate_monitor: streaming_sql.QUALITY_GATE_STATUS_SQL,
    totals.stream_hourly_revenue: streaming_sql.HOURLY_REVENUE_SQL,
}
QUERIES = {
    deliveries.ingest_csv_drop: sources_sql.LANDED_DELIVERIES_SQL,
    import_text.read_import_lines: sources_sql.IMPORT_ROWS_SQL,
    import_text.check_import_column_order: sources_sql.IMPORT_COLUMN_ORDER_SQL,
    drop_text.read_drop_files: sources_sql.DROP_ROWS_SQL,
    drop_text.check_drop_headers: sources_sql.DROP_HEADERS_SQL,
    quarantine.quarantine_order_rows: quality_sql.ORDER_QUARANTINE_SQL,
    quarantine.quarantine_drop_rows: quality_sql.DROP_QUARANTINE_SQL,
    quarantine.validate_keep_first: quality_sql.DEDUPLICATED_ORDERS_SQL,
    quarantine.quarantine_resolution: quality_sql.QUARANTINED_ORDERS_SQL,
    duplicates.duplicate_keys: quality_sql.DUPLICATE_IDS_SQL,
    duplicates.cross_channel_double_entries: quality_sql.CROSS_CHANNEL_DUPLICATES_SQL,
    values.standardize_order_dates: quality_sql.ORDER_DATES_SQL,
    values.cast_drop_values: quality_sql.TYPED_DROP_VALUES_SQL,
    values.swapped_day_month_orders: quality_sql.SWAPPED_DATES_SQL,
    values.negative_quantity_repairs: quality_sql.QUANTITY_REPAIRS_SQL,
    gating.gate_policy_comparison: quality_sql.POLICY_VERDICTS_SQL,
    gating.reject_causes: quality_sql.REJECT_CAUSES_SQL,
    gating.rejected_revenue: quality_sql.LOST_REVENUE_SQL,
    profiles.column_profile: quality_sql.COLUMN_PROFILES_SQL,
    sequences.drop_sequence_gaps: quality_sql.SEQUENCE_GAPS_SQL,
    prices.price_outliers: quality_sql.PRICE_OUTLIERS_SQL,
    prices.fill_missing_prices: quality_sql.IMPUTED_PRICES_SQL,
    current.dedup_redelivered_sales: history_sql.LATEST_DELIVERIES_SQL,
    redelivery.sale_version_history: history_sql.SALE_VERSIONS_SQL,
    redelivery.reimport_overcount: history_sql.SUPERSEDED_ROWS_SQL,
    redelivery.late_arrival_profile: history_sql.ARRIVAL_LAGS_SQL,
    changes.import_changes: history_sql.ORDER_CHANGES_SQL,
    incremental.incremental_import: history_sql.INCREMENTAL_FETCHES_SQL,
    alerts.failure_alerts: monitoring_sql.ALERTS_SQL,
    attempts.restart_points: monitoring_sql.UNFINISHED_RUNS_SQL,
    attempts.task_retry_summary: monitoring_sql.RETRIES_SQL,
    attempts.run_durations: monitoring_sql.TIME_TO_LOAD_SQL,
    loads.missing_partitions: monitoring_sql.LOAD_GAPS_SQL,
    loads.run_volume_anomalies: monitoring_sql.LOAD_VOLUMES_SQL,
    revenue.region_revenue_trend: reports_sql.ROLLING_REVENUE_SQL,
    revenue.product_monthly_growth: reports_sql.MONTHLY_GROWTH_SQL,
    revenue.sales_cube: reports_sql.MONTHLY_CUBE_SQL,
    revenue.top_products_per_region: reports_sql.REGIONAL_TOP_PRODUCTS_SQL,
    revenue.channel_mix: reports_sql.WEEKLY_CHANNEL_SALES_SQL,
    customers.customer_value_ranking: reports_sql.CUSTOMER_VALUES_SQL,
    customers.customer_cohort_retention: reports_sql.COHORTS_SQL,
    baskets.products_bought_together: reports_sql.BASKET_PARTNERS_SQL,
    demand.smoothed_product_demand: models_sql.SMOOTHED_DEMAND_SQL,
    demand.price_elasticity: models_sql.ELASTICITIES_SQL,
}
STATEMENTS = JOBS | QUERIES


@pytest.mark.parametrize("query", STATEMENTS)
def test_matches_sql_on_edge_cases(spark, odd_dir, query):
    result_df = query(spark, odd_dir)
    assert_matches_sql(result_df, odd_dir, STATEMENTS[query])
    plan = get_physical_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in plan
    ]


@pytest.mark.parametrize(
    "query", [runs.daily_sales_run, runs.daily_run_from_files, *QUERIES]
)
def test_matches_sql_on_sample_tables(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), small_dir, STATEMENTS[query])


@pytest.mark.parametrize(
    "query",
    [
        deliveries.ingest_csv_drop,
        drop_text.read_drop_files,
        quarantine.quarantine_order_rows,
        quarantine.validate_keep_first,
        prices.price_outliers,
        prices.fill_missing_prices,
        alerts.failure_alerts,
        attempts.restart_points,
    ],
)
def test_matches_sql_without_auto_broadcast(spark, odd_dir, set_conf, query):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(query(spark, odd_dir), odd_dir, STATEMENTS[query])


def test_large_basket_matches_sql_without_auto_broadcast(spark, tmp_path, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    large_basket = [
        make_sale(n, product_name=f"item {n}")
        for n in range(MAX_SHORT_BASKET_SIZE + 50)
    ]
    small_baskets = [
        make_sale(-n, product_name=f"item {n * n % 400}", customer_id=-n // 4)
        for n in range(1, 400)
    ]
    data_dir = write_tables(tmp_path, txn_history=large_basket + small_baskets)
    result_df = baskets.products_bought_together(spark, data_dir)
    assert_matches_sql(result_df, data_dir, reports_sql.BASKET_PARTNERS_SQL)


@pytest.mark.parametrize(
    "query",
    [
        import_text.read_import_lines,
        values.swapped_day_month_orders,
        incremental.incremental_import,
        totals.stream_hourly_revenue,
    ],
)
def test_results_are_independent_of_session_time_zone(spark, odd_dir, set_conf, query):
    set_conf("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_matches_sql(query(spark, odd_dir), odd_dir, STATEMENTS[query])
