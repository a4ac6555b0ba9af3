"""Tests for jobs that keep state across runs: merges, restatements, incremental imports, and alerting."""

import re
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr, year

from daybook.history.current import CurrentSales
from daybook.history.incremental import IncrementalImport
from daybook.history.restatement import SaleDateRollup
from daybook.monitoring.alerts import append_alerts
from daybook.schemas import FACT, LANDED_ORDER, TASK_ATTEMPT
from tests.rows import (
    NOON,
    make_attempt,
    collect_multiset,
    day,
    make_df,
    make_order,
    make_sale,
    count_shuffles,
)


@pytest.mark.parametrize("merge_order", [(1, 2), (2, 1, 2)])
def test_merge_is_idempotent_and_order_independent(spark, tmp_path, merge_order):
    history = [
        make_sale("kept"),
        make_sale("amended"),
        make_sale("newer", run_date=day(9)),
    ]
    runs = {
        1: [
            make_sale("amended", quantity=5),
            make_sale("new", quantity=6),
            make_sale("newer", quantity=7),
        ],
        2: [make_sale("amended", quantity=None), make_sale("new", quantity=8)],
    }
    sales = CurrentSales(spark, str(tmp_path))
    sales.start_from(make_df(spark, FACT, history))
    for run in merge_order:
        sales.merge(
            make_df(spark, FACT, [row | {"run_date": day(run)} for row in runs[run]])
        )
    assert collect_multiset(sales.read(), "txn_id", "quantity", "outcome") == {
        ("kept", 1, "kept"): 1,
        ("newer", 1, "kept"): 1,
        ("amended", None, "updated"): 1,
        ("new", 8, "inserted"): 1,
    }


INITIAL_SALES = [
    make_sale("quiet", txn_date=day(-9)),
    make_sale("moved", txn_date=day(-5)),
    make_sale("dated", txn_date=None),
]
UPDATED_SALES = [
    make_sale("moved", txn_date=day(-4)),
    make_sale("dated", txn_date=day(-4)),
    make_sale("new", txn_date=None),
]
EXPECTED_RESTATED_ROWS = {(day(-9), 1): 1, (day(-4), 2): 1}


@pytest.fixture
def rollup(spark, tmp_path):
    sale_date_rollup = SaleDateRollup(spark, str(tmp_path))
    sale_date_rollup.rebuild(make_df(spark, FACT, INITIAL_SALES))
    return sale_date_rollup


@pytest.fixture
def next_run(spark):
    return make_df(spark, FACT, [row | {"run_date": day(1)} for row in UPDATED_SALES])


def assert_no_stored_row_is_shuffled(plans, directory):
    """Assert that scans under ``directory`` use bucketing for joins and never feed a shuffle directly."""
    scans = [
        (plan, *match)
        for plan in plans
        for match in re.findall(
            rf"\((\d+)\) Scan parquet.*\n(?:.+\n)*?(Bucketed: \w+.*\n)?Location: .*{directory}",
            plan,
        )
    ]
    assert any("true" in bucketed for *_, bucketed in scans)
    for plan, node_id, bucketed in scans:
        passthrough_pattern = r"(?:.*- (?:Project|Filter|Sort|WindowGroupLimit) .*\n)*"
        assert bucketed and not re.search(
            rf"Exchange .*\n{passthrough_pattern}.*Scan parquet.* \({node_id}\)\n", plan
        )


def test_merge_does_not_shuffle_stored_sales(spark, tmp_path, next_run, plans):
    sales = CurrentSales(spark, str(tmp_path / "current"))
    sales.start_from(make_df(spark, FACT, INITIAL_SALES))
    for _ in range(2):
        sales.merge(next_run)
    assert collect_multiset(sales.read(), "outcome") == {
        "kept": 1,
        "updated": 2,
        "inserted": 1,
    }
    assert_no_stored_row_is_shuffled(plans, "/current/")
    assert not [
        table for table in spark.catalog.listTables() if "buckets" in table.name
    ]


def test_initial_load_and_each_merge_shuffle_input_once(
    spark, tmp_path, next_run, plans, set_conf
):
    set_conf("spark.sql.shuffle.partitions", "7")
    sales = CurrentSales(spark, str(tmp_path))
    sales.start_from(make_df(spark, FACT, INITIAL_SALES))
    assert count_shuffles(plans, "txn_id") == 1
    for _ in range(2):
        sales.merge(next_run)
    assert count_shuffles(plans, "txn_id") == 3


def test_restatement_rewrites_only_affected_partitions(
    spark, tmp_path, rollup, next_run, plans
):
    unaffected_files = list(tmp_path.glob(f"by_sale_date/txn_date={day(-9)}/*"))
    assert set(collect_multiset(rollup.apply_run(next_run))) == {day(-5), day(-4)}
    assert (
        collect_multiset(rollup.totals(), "txn_date", "total_units")
        == EXPECTED_RESTATED_ROWS
    )
    assert unaffected_files and all(path.exists() for path in unaffected_files)

    for replayed_df in (next_run, make_df(spark, FACT, INITIAL_SALES)):
        rollup.apply_run(replayed_df)
    assert (
        collect_multiset(rollup.totals(), "txn_date", "total_units")
        == EXPECTED_RESTATED_ROWS
    )
    assert collect_multiset(rollup.undated(), "txn_id") == {"new": 1}
    assert_no_stored_row_is_shuffled(plans, "/sales/")


def test_interrupted_restatement_recovers_on_retry(rollup, next_run, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            rollup, "_replace", Mock(side_effect=OSError("the storage is down"))
        )
        rollup.apply_run(next_run)
    rollup.apply_run(next_run)
    assert (
        collect_multiset(rollup.totals(), "txn_date", "total_units")
        == EXPECTED_RESTATED_ROWS
    )


def test_rollup_includes_sale_with_five_digit_year(rollup, next_run):
    rollup.apply_run(
        next_run.filter("txn_id = 'new'").withColumn(
            "txn_date", expr("make_date(20250, 3, 17)")
        )
    )
    assert collect_multiset(rollup.totals(), year("txn_date")) == {2025: 2, 20250: 1}


def test_watermark_advances_only_after_rows_are_landed(spark, tmp_path, monkeypatch):
    first_batch = [make_order(1)]
    second_batch = [
        make_order(1),
        make_order(2, created_at=NOON + timedelta(microseconds=1)),
        make_order(3, created_at=None),
    ]
    source_df = make_df(
        spark,
        LANDED_ORDER,
        first_batch + [row | {"run_date": day(1)} for row in second_batch],
    )
    job = IncrementalImport(spark, str(tmp_path))
    job.fetch(source_df, [day(0)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            job.landing, "replace", Mock(side_effect=OSError("the storage is down"))
        )
        job.catch_up(source_df)
    assert collect_multiset(job.marks.read(), "run_date") == {day(0): 1}

    job.catch_up(source_df)
    job.fetch(source_df, [day(0)])
    assert collect_multiset(job.landing.read(), "run_date", "order_id") == {
        (day(0), 1): 1,
        (day(1), 2): 1,
    }


def test_alerts_are_append_only_and_deduplicated(spark, lake):
    attempts = [
        make_attempt("validate", "failed"),
        make_attempt("transform", None),
        make_attempt("ingest_csv", "up_for_retry"),
    ]
    append_alerts(lake, make_df(spark, TASK_ATTEMPT, attempts))
    updated_attempts = [
        attempts[0],
        make_attempt("validate", "success", try_number=2),
        make_attempt("transform", "failed"),
    ]
    append_alerts(lake, make_df(spark, TASK_ATTEMPT, updated_attempts))
    assert collect_multiset(lake.alerts.read(), "message", "blocked_tasks") == {
        ("ALERT: DAG=chain TASK=validate RUN_ID=nightly STATE=FAILED TRY=1", 1): 1,
        ("ALERT: DAG=chain TASK=transform RUN_ID=nightly STATE=FAILED TRY=1", 0): 1,
    }
