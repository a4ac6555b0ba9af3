"""Test reports, quality checks and monitors on small inputs with hand-computed expected results."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from daybook.history import changes, redelivery
from daybook.models import demand
from daybook.monitoring import attempts, loads
from daybook.quality import duplicates, gating, prices, profiles, sequences
from daybook.reports import baskets, customers, revenue
from tests.odd_tables import write_tables
from tests.rows import (
    DAY,
    NOON,
    make_attempt,
    collect_multiset,
    day,
    drop,
    make_order,
    make_sale,
)

FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (2, 3, 4))
LAST_MARCH = date(2024, 3, 1)
# Ten rows: two are missing a required field, and three share an id.
DIRTY_DAY = {
    "raw_sales": [
        make_order(1),
        make_order(1),
        make_order(1, quantity=-5),
        make_order(2, region="\\N"),
        make_order(3),
        make_order(4),
    ],
    "csv_drop": [drop("a"), drop("b"), drop("c"), drop("d", cust_id="")],
}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and asserts that ``columns`` match ``expected``."""

    def assert_query_result(query, columns, expected, **tables):
        actual = collect_multiset(
            query(spark, write_tables(tmp_path, **tables)), *columns.split()
        ).elements()
        assert sorted(actual, key=str) == [
            tuple(map(_approx_if_float, row)) for row in sorted(expected, key=str)
        ]

    return assert_query_result


def _approx_if_float(value):
    return pytest.approx(value) if isinstance(value, float) else value


def make_priced_sale(txn_id, price, **overrides):
    return make_sale(
        txn_id, unit_price=None if price is None else Decimal(price), **overrides
    )


def test_revenue_trend_zero_fills_days_without_sales(check):
    first_week = [
        (day(0), 10.0, 10.0, 0.0, None),
        *((day(n), 0.0, 10.0, 0.0, None) for n in range(1, 7)),
    ]
    check(
        revenue.region_revenue_trend,
        "txn_date revenue revenue_7d previous_7d growth",
        [*first_week, (day(7), 30.0, 30.0, 10.0, 2.0)],
        txn_history=[make_sale(1), make_sale(2, quantity=3, run_date=day(7))],
    )


def test_growth_uses_exact_one_and_twelve_month_lags(check):
    check(
        revenue.product_monthly_growth,
        "month_start revenue month_growth year_growth",
        [
            (LAST_MARCH, 40.0, None, None),
            (FEBRUARY, 20.0, None, None),
            (MARCH, 30.0, 0.5, -0.25),
        ],
        txn_history=[
            make_priced_sale(1, 40, run_date=LAST_MARCH),
            make_priced_sale(2, 20, run_date=FEBRUARY),
            make_priced_sale(3, 30),
        ],
    )


def test_cube_counts_distinct_customers_per_subtotal(check):
    by_region = [("Coast", 10.0, 1, 1), ("Hills", 20.0, 1, 1), (None, 30.0, 2, 1)]
    check(
        revenue.sales_cube,
        "product_name source_channel region total_revenue total_transactions customers",
        [
            (name, channel, *row)
            for name in ("Kettle", None)
            for channel in ("mysql", None)
            for row in by_region
        ],
        txn_history=[make_sale(1), make_sale(2, region="Hills", quantity=2)],
    )


def test_regional_share_denominator_includes_products_outside_top_ten(check):
    check(
        revenue.top_products_per_region,
        "product_name revenue_rank revenue_share",
        [(f"item {n}", 12 - n, n / 66) for n in range(2, 12)],
        txn_history=[
            make_priced_sale(n, n, product_name=f"item {n}") for n in range(1, 12)
        ],
    )


def test_channel_mix_counts_latest_version_in_week_of_sale(check):
    check(
        revenue.channel_mix,
        "week_start mysql_sales csv_sales mysql_revenue csv_share",
        [(DAY, 1, 1, 30.0, 0.25)],
        txn_history=[
            make_sale(1),
            make_priced_sale(1, 30, run_date=day(9)),
            make_sale(1, source_channel="csv", txn_date=day(6)),
        ],
    )


def test_customer_ranking_breaks_ties_by_id(check):
    check(
        customers.customer_value_ranking,
        "customer_id sale_count revenue revenue_rank cumulative_share",
        [(9, 2, 20.0, 1, 0.5), (7, 1, 10.0, 2, 0.75), (8, 1, 10.0, 3, 1.0)],
        txn_history=[
            make_sale(n, customer_id=customer)
            for n, customer in enumerate((8, 7, 9, 9, None))
        ],
    )


def test_cohort_retention_counts_customer_returning_after_inactive_month(check):
    check(
        customers.customer_cohort_retention,
        "cohort_month months_since active_customers retention",
        [(FEBRUARY, 0, 2, 1.0), (FEBRUARY, 2, 1, 0.5)],
        txn_history=[
            make_sale(1, txn_date=FEBRUARY),
            make_sale(2, txn_date=APRIL),
            make_sale(3, customer_id=8, txn_date=FEBRUARY),
        ],
    )


def test_lift_includes_single_product_baskets(check):
    purchases = [
        (1, "Kettle"),
        (1, "Tea"),
        (1, "Tea"),
        (2, "Kettle"),
        (3, "Pan"),
        (4, "Pan"),
    ]
    check(
        baskets.products_bought_together,
        "product_name partner baskets confidence lift",
        [("Kettle", "Tea", 1, 0.5, 2.0), ("Tea", "Kettle", 1, 1.0, 2.0)],
        txn_history=[
            make_sale(n, customer_id=customer, product_name=name)
            for n, (customer, name) in enumerate(purchases)
        ],
    )


def test_run_resumes_at_first_unfinished_task(check):
    previous_attempts = [
        make_attempt("ingest_mysql", "success"),
        make_attempt("ingest_csv", "up_for_retry"),
    ]
    check(
        attempts.restart_points,
        "resume_task last_state last_try tasks_done redone",
        [("ingest_csv", "failed", 2, 1, False)],
        task_attempts=[
            *previous_attempts,
            make_attempt("ingest_csv", "failed", try_number=2),
        ],
    )


def test_retry_summary_counts_failed_attempts_as_lost_time(check):
    recovered = [
        make_attempt("validate", "up_for_retry"),
        make_attempt("validate", "success", try_number=2),
    ]
    check(
        attempts.task_retry_summary,
        "attempts executions retried recovered failed lost_seconds",
        [(3, 2, 1, 1, 1, 60.0)],
        task_attempts=[*recovered, make_attempt("validate", "failed", run_id="manual")],
    )


def test_run_durations_include_only_loaded_runs(check):
    slow_attempt = make_attempt(
        "validate", "success", start_date=NOON - timedelta(seconds=60)
    )
    load_states = {"nightly": "success", "manual": "success", "broken": "failed"}
    check(
        attempts.run_durations,
        "loaded_runs median_seconds longest_seconds",
        [(2, 60.0, 90.0)],
        task_attempts=[
            slow_attempt,
            *(
                make_attempt("load_to_hive", state, run_id=run)
                for run, state in load_states.items()
            ),
        ],
    )


def test_missing_partitions_include_leading_and_trailing_gaps(check):
    check(
        loads.missing_partitions,
        "source_channel gap_start gap_end gap_days days_without_any_load",
        [
            ("mysql", day(1), day(3), 3, 2),
            ("csv", day(0), day(0), 1, 0),
            ("csv", day(2), day(4), 3, 2),
        ],
        txn_history=[
            make_sale(1),
            make_sale(2, run_date=day(4)),
            make_sale(3, source_channel="csv", run_date=day(1)),
        ],
    )


def test_volume_anomalies_require_three_weeks_of_history(check):
    check(
        loads.run_volume_anomalies,
        "weeks_seen usual_rows verdict",
        [
            (0, None, "unknown"),
            (1, 2.0, "unknown"),
            (2, 3.0, "unknown"),
            (3, 4.0, "high"),
            (4, 4.0, "low"),
        ],
        txn_history=[
            make_sale(n, run_date=day(7 * week))
            for week, row_count in enumerate((2, 4, 4, 7, 1))
            for n in range(row_count)
        ],
    )


def test_exact_duplicates_count_as_one_version(check):
    check(
        duplicates.duplicate_keys,
        "source_channel txn_id copies versions",
        [("mysql", "1", 3, 2)],
        **DIRTY_DAY,
    )


def test_cross_channel_duplicate_revenue_is_counted_once(check):
    check(
        duplicates.cross_channel_double_entries,
        "mysql_sales csv_sales doubled_revenue",
        [(2, 1, 20.0)],
        raw_sales=[make_order(1), make_order(1, run_date=day(1)), make_order(2)],
        csv_drop=[drop("a", qty="2", price="10"), drop("b")],
    )


def test_rejected_row_count_depends_on_duplicate_policy(check):
    expected = [
        ("one_per_key", 3, 30.0),
        ("keep_first", 4, 40.0),
        ("all_copies", 5, 50.0),
    ]
    check(
        gating.gate_policy_comparison,
        "policy rejected_rows reject_pct",
        expected,
        **DIRTY_DAY,
    )


def test_reject_causes_sum_to_reject_rate(check):
    causes = [
        ("mysql", "duplicate_order_id"),
        ("mysql", "missing_region"),
        ("csv", "missing_cust_id"),
    ]
    check(
        gating.reject_causes,
        "source_channel cause reject_pct",
        [(*c, 10.0) for c in causes],
        **DIRTY_DAY,
    )


def test_rejected_revenue_counts_max_value_once_per_duplicate_id(check):
    orders = [
        ("mysql", "duplicated", 1, 50.0),
        ("mysql", "incomplete", 1, 20.0),
        ("mysql", "blocked", 2, 40.0),
    ]
    drops = [("csv", "incomplete", 1, 5.0), ("csv", "blocked", 3, 15.0)]
    check(
        gating.rejected_revenue,
        "source_channel cause lost_sales lost_revenue",
        orders + drops,
        **DIRTY_DAY,
    )


def test_price_outliers_differ_from_median_by_more_than_factor_of_three(check):
    check(
        prices.price_outliers,
        "txn_id median_price",
        [("0", 12.0), ("3", 12.0), ("37", 12.0)],
        txn_history=[
            make_priced_sale(price, price) for price in (None, 0, 3, 4, 11, 13, 36, 37)
        ],
    )


def test_missing_price_is_imputed_from_lower_median_of_last_priced_run(check):
    priced_sales = [
        make_priced_sale(1, 4, run_date=day(1)),
        make_priced_sale(2, 6, run_date=day(1)),
        make_priced_sale(3, 9, run_date=day(5)),
    ]
    check(
        prices.fill_missing_prices,
        "txn_id price_date estimated_revenue",
        [("early", None, None), ("late", day(1), 12.0)],
        txn_history=[
            *priced_sales,
            make_priced_sale("early", None),
            make_priced_sale("late", None, quantity=3, run_date=day(4)),
        ],
    )


def test_column_profile_distinguishes_nulls_blanks_and_null_markers(spark, tmp_path):
    rows = [
        drop("a", region=region)
        for region in (None, "", "  ", " Null ", "Coast", "Coast")
    ]
    profile_df = profiles.column_profile(spark, write_tables(tmp_path, csv_drop=rows))
    assert collect_multiset(profile_df.filter("column_name = 'region'")) == {
        ("csv", DAY, "region", 6, 1, 4, 2, 1, 6): 1
    }


def test_late_delivery_fills_sequence_gap(check):
    on_time_rows = [
        drop(f"CSV-2025-03-17-{number}") for number in ("1", "003", "9", "x")
    ]
    check(
        sequences.drop_sequence_gaps,
        "gap_start gap_end missing_count",
        [(4, 8, 5)],
        csv_drop=[*on_time_rows, drop("CSV-2025-03-17-2", run_date=day(3))],
    )


def test_import_changes_ignore_exact_duplicates(check):
    next_import = [
        make_order(1),
        make_order(1),
        make_order(2, quantity=3),
        make_order(4),
    ]
    check(
        changes.import_changes,
        "order_id change_type previous_date",
        [(2, "updated", DAY), (3, "deleted", DAY), (4, "inserted", DAY)],
        raw_sales=[
            make_order(1),
            make_order(2),
            make_order(3),
            *(row | {"run_date": day(2)} for row in next_import),
        ],
    )


def test_reverting_to_earlier_values_creates_new_version(check):
    check(
        redelivery.sale_version_history,
        "version_no quantity valid_from valid_to",
        [(1, 1, day(0), day(2)), (2, None, day(2), day(3)), (3, 1, day(3), None)],
        txn_history=[
            make_sale(1, quantity=units, run_date=day(n))
            for n, units in enumerate((1, 1, None, 1))
        ],
    )


def test_row_is_superseded_by_reimport_in_later_month(check):
    check(
        redelivery.reimport_overcount,
        "month_start loaded_rows superseded_rows loaded_revenue superseded_revenue",
        [(MARCH, 2, 1, 15.0, 10.0), (APRIL, 1, 0, 12.0, 0.0)],
        txn_history=[
            make_sale(1),
            make_priced_sale(2, 5),
            make_priced_sale(1, 12, run_date=APRIL),
        ],
    )


def test_arrival_lag_uses_first_delivery(check):
    check(
        redelivery.late_arrival_profile,
        "lag_days sale_count cumulative_share",
        [(-1, 1, 0.25), (0, 2, 0.75), (3, 1, 1.0)],
        txn_history=[
            *(make_sale(n, txn_date=day(-lag)) for n, lag in enumerate((0, 0, 3, -1))),
            make_sale(0, run_date=day(9)),
        ],
    )


def test_demand_decays_on_runs_without_the_product(check):
    check(
        demand.smoothed_product_demand,
        "product_name step_count demand_level mean_error",
        [("Kettle", 3, 10.0, 10.0), ("Pan", 2, 0.9, 1.0)],
        txn_history=[
            make_sale(1, quantity=10),
            make_sale(2, product_name="Pan", run_date=day(1)),
            make_sale(3, quantity=19, run_date=day(5)),
        ],
    )


def test_price_elasticity_is_minus_two_for_inverse_square_demand(check):
    check(
        demand.price_elasticity,
        "product_name sale_count elasticity intercept",
        [("Kettle", 2, -2.0, math.log(8))],
        txn_history=[
            make_priced_sale(1, 1, quantity=8),
            make_priced_sale(2, 2, quantity=2),
            make_priced_sale(3, 0),
            make_sale(4, product_name="Pan"),
        ],
    )
