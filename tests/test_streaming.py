"""Tests for streaming jobs with out-of-order rows and micro-batch replay after a restart."""

from datetime import timedelta

import pytest

from daybook.schemas import FACT, LANDED_CSV_DROP, LANDED_ORDER
from daybook.streaming.intake import DropIngest, OrderDedup, OrderUpsert
from daybook.streaming.jobs import read_inbox_stream, replay_tables
from daybook.streaming.totals import QualityGateMonitor, HourlyRevenue, RegionRollup
from tests.rows import (
    DAY,
    NOON,
    collect_multiset,
    day,
    drop,
    make_df,
    make_order,
    make_sale,
)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def run_with_replay(spark, tmp_path):
    """Return a helper that runs a job on two micro-batches and then replays the second.

    This simulates a failure after the second batch's output is written but before it is committed.
    """

    def run(job, *sources):
        def read_streams():
            return [
                read_inbox_stream(spark, f"{tmp_path}/inbox{i}", source[0])
                for i, source in enumerate(sources)
            ]

        for batch_id in range(2):
            for i, (schema, *batches) in enumerate(sources):
                make_df(spark, schema, batches[batch_id]).write.mode("append").parquet(
                    f"{tmp_path}/inbox{i}"
                )
            job.run(*read_streams())
        commit_files = list(tmp_path.glob("job/checkpoints/*/commits/*1*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        job.run(*read_streams())

    return run


def test_drop_ingest_accepts_or_quarantines_each_row_exactly_once(
    spark, root, run_with_replay
):
    job = DropIngest(spark, root)
    run_with_replay(
        job, (LANDED_CSV_DROP, [drop("a")], [drop("a"), drop("b", item="")])
    )
    assert collect_multiset(job.accepted(), "txn_id") == {"a": 2}
    assert collect_multiset(job.quarantine(), "txn_id") == {"b": 1}


def test_order_dedup_state_persists_across_restarts(spark, root, run_with_replay):
    job = OrderDedup(spark, root)
    second_batch = [
        make_order(None, run_date=day(400)),
        make_order(1),
        make_order(1),
        make_order(1, quantity=None),
    ]
    run_with_replay(job, (LANDED_ORDER, [make_order(None)], second_batch))
    assert collect_multiset(job.orders(), "order_id", "quantity") == {
        (None, 2): 1,
        (1, 2): 1,
        (1, None): 1,
    }


def test_late_arriving_older_row_does_not_overwrite_newer_row(
    spark, root, run_with_replay
):
    job = OrderUpsert(spark, root)
    run_with_replay(
        job,
        (
            LANDED_ORDER,
            [make_order(1, quantity=None, run_date=day(1))],
            [make_order(1), make_order(None)],
        ),
    )
    assert collect_multiset(job.orders(), "order_id", "quantity", "rows_seen") == {
        (1, None, 2): 1
    }
    assert job.without_id().count() == 1


def test_late_rows_are_added_to_daily_rollup_exactly_once(
    warehouse, root, run_with_replay
):
    run_with_replay(
        RegionRollup(warehouse, root),
        (FACT, [make_sale(1), make_sale(2, region="Hills")], [make_sale(3)]),
    )
    assert collect_multiset(warehouse.by_region.read(), "region", "total_revenue") == {
        ("Coast", 20): 1,
        ("Hills", 10): 1,
    }


def test_quality_gate_monitor_detects_duplicates_across_batches(
    spark, root, run_with_replay
):
    job = QualityGateMonitor(spark, root)
    orders_source = (
        LANDED_ORDER,
        [make_order(1), make_order(2)],
        [make_order(1), make_order(1), make_order(2, region=None)],
    )
    run_with_replay(
        job, orders_source, (LANDED_CSV_DROP, [drop("1")], [drop("2"), drop("3")])
    )
    assert collect_multiset(job.status.read()) == {(DAY, 8, 1, 1, 25.0, False): 1}


def test_hourly_revenue_deduplicates_and_quarantines_late_or_invalid_rows(
    spark, root, run_with_replay
):
    job = HourlyRevenue(spark, root)
    valid_rows = [
        make_order(1, run_date=day(2)),
        make_order(2, quantity=-1, created_at=NOON + timedelta(minutes=59)),
    ]
    rejected_rows = [
        make_order(3, run_date=day(3)),
        make_order(4, created_at=None),
        make_order(5, region="\\N"),
    ]
    run_with_replay(job, (LANDED_ORDER, [make_order(1)], valid_rows + rejected_rows))
    assert collect_multiset(job.hours(), "order_rows", "revenue") == {(2, 30): 1}
    assert collect_multiset(job.set_aside(), "reason") == {
        "late": 1,
        "no_created_at": 1,
        "no_region": 1,
    }


@pytest.mark.parametrize(
    ("kind", "schemas", "result", "expected"),
    [
        (
            DropIngest,
            [LANDED_CSV_DROP],
            lambda job: job.accepted().select("txn_id"),
            {"a": 6},
        ),
        (
            OrderDedup,
            [LANDED_ORDER],
            lambda job: job.orders().select("order_id"),
            {1: 1},
        ),
        (
            OrderUpsert,
            [LANDED_ORDER],
            lambda job: job.orders().select("rows_seen"),
            {6: 1},
        ),
        (
            HourlyRevenue,
            [LANDED_ORDER],
            lambda job: job.hours().select("order_rows"),
            {1: 1},
        ),
        (
            RegionRollup,
            [FACT],
            lambda job: job.warehouse.by_region.read().select("total_units"),
            {6: 1},
        ),
        (
            QualityGateMonitor,
            [LANDED_ORDER, LANDED_CSV_DROP],
            lambda job: job.status.read().select("duplicated_ids"),
            {2: 1},
        ),
    ],
)
def test_single_date_is_replayed_in_multiple_batches(
    spark, warehouse, root, tmp_path, kind, schemas, result, expected
):
    row_by_schema = {
        LANDED_CSV_DROP: drop("a"),
        LANDED_ORDER: make_order(1),
        FACT: make_sale(1),
    }
    job = kind(warehouse if kind is RegionRollup else spark, root)
    replay_tables(
        job,
        [
            make_df(spark, schema, [row_by_schema[schema]] * 6).coalesce(1)
            for schema in schemas
        ],
    )
    commit_counts = [
        len(list(commit_dir.glob("[0-9]*")))
        for commit_dir in tmp_path.glob("job/checkpoints/*/commits")
    ]
    assert commit_counts and set(commit_counts) == {3}
    assert collect_multiset(result(job)) == expected


def test_job_with_trigger_interval_keeps_running_and_preserves_session_conf(
    spark, root, tmp_path
):
    inbox = str(tmp_path / "inbox")
    conf_before = spark.conf.getAll
    make_df(spark, LANDED_ORDER, [make_order(1)]).write.parquet(inbox)
    job = OrderDedup(spark, root, every="100 milliseconds")
    (query,) = job.start(read_inbox_stream(spark, inbox, LANDED_ORDER))
    try:
        query.processAllAvailable()
        make_df(spark, LANDED_ORDER, [make_order(1), make_order(2)]).coalesce(
            1
        ).write.mode("append").parquet(inbox)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_multiset(job.orders(), "order_id") == {1: 1, 2: 1}
    assert spark.conf.getAll == conf_before
