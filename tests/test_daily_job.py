"""Tests for the daily job's handling of quality gate failures, stage failures, and reruns."""

import re
from dataclasses import replace
from decimal import Decimal

import pytest

from daybook.channels import DROPS, ORDERS
from daybook.operators.gate import QualityGate
from daybook.operators.screening import DuplicatePolicy
from daybook.plans.daily import (
    DailyJob,
    QualityGateError,
    MissingInputError,
    StageNotReadyError,
)
from daybook.plans.journal import STAGES, Journal, upstream_stages
from daybook.plans.reconcile import reconcile
from daybook.plans.runs import gated_backfill
from daybook.plans.stages import gate_verdicts, validate
from daybook.schemas import FACT
from daybook.sources.feeds import InboxFeed, RowFeed
from daybook.warehouse.tables import load_rollups_from_fact
from tests.rows import DAY, collect_multiset, day, drop, make_df, make_order, make_sale

VALID_ORDERS = [
    make_order(1, quantity=-3),
    make_order(2, product_name="Pan", region="Hills"),
]
EXPECTED_REGION_ROWS = {
    ("Coast", Decimal("35.00"), 4, 2, DAY): 1,
    ("Hills", Decimal("20.00"), 2, 1, DAY): 1,
}


@pytest.fixture
def job_for(spark, lake, warehouse):
    def build_job(orders, drops):
        rows = {ORDERS: orders, DROPS: drops}
        return DailyJob(
            lake,
            warehouse,
            [RowFeed(c, make_df(spark, c.schema, rows[c])) for c in rows],
        )

    return build_job


@pytest.fixture
def job(job_for):
    return job_for(VALID_ORDERS, [drop("a")])


class BrokenFeed:
    channel = DROPS

    def land(self, lake, dates):
        raise ConnectionError("the outlet does not answer")


def test_failed_gate_preserves_quarantine_and_previous_load(
    job, job_for, lake, warehouse
):
    job.run("2025-03-17")
    assert [row.product_name for row in lake.top_products.read().collect()] == [
        "Kettle",
        "Pan",
    ]

    with pytest.raises(QualityGateError, match="33.33%"):
        job_for([*VALID_ORDERS, make_order(3, region=None)], []).run(DAY)
    assert collect_multiset(
        lake.quarantine[ORDERS].read(), "order_id", "reject_reason"
    ) == {(3, "null_required_field"): 1}
    assert lake.validated[ORDERS].read().isEmpty()
    assert collect_multiset(warehouse.by_region.read()) == EXPECTED_REGION_ROWS
    assert collect_multiset(
        lake.alerts.read(), "task_id", "try_number", "blocked_tasks"
    ) == {("validate", 2, 3): 1}
    assert set(collect_multiset(lake.metrics.read(), "stage")) == {"validate"}
    assert not reconcile(lake, warehouse, [DAY]).first().agree
    with pytest.raises(QualityGateError):
        job.run_stage("load", DAY)


def test_rerun_with_empty_input_clears_all_outputs(job, job_for, lake, warehouse):
    job.run(DAY)
    job_for([], []).run(DAY)
    outputs = [
        *(zone for zone in lake.zones.values() if zone is not lake.metrics),
        *warehouse.tables,
    ]
    assert all(output.read().isEmpty() for output in outputs)
    assert set(collect_multiset(lake.metrics.read(), "value")) == {0.0}


def test_resume_reruns_only_interrupted_and_downstream_stages(
    job, lake, warehouse, monkeypatch
):
    def exit_after_partial_write(df, dates, write=lake.fact.replace, **options):
        write(df.filter("source_channel = 'mysql'"), dates, **options)
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(lake.fact, "replace", exit_after_partial_write)
        job.run(DAY)
    assert collect_multiset(lake.fact.read(), "source_channel") == {"mysql": 2}
    with pytest.raises(StageNotReadyError, match="transform"):
        job.run_stage("aggregate", DAY)
    assert warehouse.by_region.read().isEmpty()

    validated_files = lake.validated[ORDERS].read().inputFiles()
    report = job.run(DAY, resume=True)
    assert [(entry.stage, entry.state) for entry in report.entries] == [
        (s, "complete") for s in STAGES
    ]
    assert lake.validated[ORDERS].read().inputFiles() == validated_files
    assert collect_multiset(warehouse.by_region.read()) == EXPECTED_REGION_ROWS

    job.run_stage("ingest_csv", DAY)
    assert [entry.stage for entry in Journal(lake, [DAY]).entries()] == [
        "ingest_mysql",
        "ingest_csv",
    ]


def test_failed_stage_emits_one_alert_per_attempt(job, lake):
    failing_job = replace(job, feeds=[job.feeds[0], BrokenFeed()])
    for _ in range(2):
        with pytest.raises(ConnectionError):
            failing_job.run(DAY, resume=True)
    assert collect_multiset(lake.alerts.read(), "task_id", "try_number") == {
        ("ingest_csv", 1): 1,
        ("ingest_csv", 2): 1,
    }
    states = [
        (entry.stage, entry.state, entry.try_number)
        for entry in Journal(lake, [DAY]).entries()
    ]
    assert states == [("ingest_mysql", "complete", 1), ("ingest_csv", "failed", 2)]


def test_missing_input_blocks_load_unless_allowed(job, lake, warehouse, tmp_path):
    missing_input_job = replace(
        job, feeds=[InboxFeed(ORDERS, str(tmp_path)), job.feeds[1]]
    )
    with pytest.raises(MissingInputError, match="ingest_mysql of 2025-03-17"):
        missing_input_job.run(DAY)
    assert warehouse.by_region.read().isEmpty()
    assert collect_multiset(lake.alerts.read(), "task_id", "blocked_tasks") == {
        ("ingest_mysql", 4): 1
    }

    replace(missing_input_job, allow_absent=True).run(DAY, resume=True)
    assert collect_multiset(warehouse.by_region.read(), "total_revenue") == {5: 1}


@pytest.mark.parametrize("channels", [(ORDERS, DROPS), ()])
def test_backfill_without_input_preserves_historical_data(
    spark, lake, warehouse, tmp_path, channels
):
    load_rollups_from_fact(make_df(spark, FACT, [make_sale(1)]), *warehouse.tables)
    report = DailyJob(
        lake, warehouse, [InboxFeed(c, str(tmp_path)) for c in channels]
    ).backfill(DAY, DAY)
    assert [entry.stage for entry in report.absent] == ["ingest_mysql", "ingest_csv"]
    assert lake.alerts.read().count() == 2
    assert collect_multiset(warehouse.by_region.read(), "total_revenue") == {10: 1}


def test_missing_input_does_not_block_other_dates(lake, warehouse, tmp_path):
    (tmp_path / str(day(1))).mkdir()
    (tmp_path / str(day(1)) / "part-0").write_text("1,7,Pan,Coast,2,10.00,2025-03-17,")
    report = DailyJob(lake, warehouse, [InboxFeed(ORDERS, str(tmp_path))]).backfill(
        day(0), day(1)
    )
    assert ([entry.run_date for entry in report.absent], report.completed("load")) == (
        [day(0)],
        [day(1)],
    )


def test_large_validation_scans_twice_and_shuffles_full_rows_once(spark, lake, plans):
    rows = [
        make_order(1),
        make_order(1),
        make_order(None),
        *map(make_order, range(2, 50)),
    ]
    lake.landing[ORDERS].replace(make_df(spark, ORDERS.schema, rows), [DAY])
    validate(lake, [DAY], QualityGate())
    scans = [
        plan for plan in plans for _ in re.findall("Location: .*/landing/mysql", plan)
    ]
    assert len(scans) == 2
    assert (
        sum(len(re.findall(r"\) Exchange\nInput .*unit_price", plan)) for plan in scans)
        == 1
    )
    assert not any("Exchange" in plan for plan in plans if "= unique" in plan)
    assert (
        lake.validated[ORDERS].read().count(),
        lake.quarantine[ORDERS].read().count(),
    ) == (48, 2)


@pytest.mark.parametrize("broadcast_limit", ["10m", "1", "-1"])
def test_gate_derives_totals_from_id_counts(
    spark, lake, plans, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    run_dates = [day(n) for n in range(4)]
    rows = [
        make_order(1),
        make_order(1),
        make_order(1, region=None),
        make_order(2),
        make_order(1, run_date=day(1)),
    ]
    rows += [make_order(None, run_date=day(2))] * 2
    lake.landing[ORDERS].replace(make_df(spark, ORDERS.schema, rows), run_dates)
    summaries = validate(lake, run_dates, QualityGate())
    (gate_plan,) = (plan for plan in plans if "reject_pct" in plan)
    assert not re.search("/landing/|tagged_rows", gate_plan)
    counts = [
        (
            d,
            *(
                summaries[d].figures["mysql", name]
                for name in ("total", "valid", "rejected")
            ),
        )
        for d in run_dates
    ]
    assert counts == [
        (day(0), 4, 1, 2),
        (day(1), 1, 1, 0),
        (day(2), 2, 0, 2),
        (day(3), 0, 0, 0),
    ]
    assert (
        sorted(
            collect_multiset(
                gate_verdicts(lake, run_dates, QualityGate()),
                "run_date",
                "total",
                "valid",
                "rejected",
            )
        )
        == counts
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "1"])
def test_validation_scans_once_each_for_ids_quarantine_and_valid_rows(
    spark, lake, plans, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    null_row = dict.fromkeys(ORDERS.source_columns) | {"run_date": DAY}
    incomplete = [
        make_order(None),
        make_order(1, region=None),
        make_order(2, product_name=""),
        null_row,
    ] * 2
    rows = [
        make_order(1, created_at=None),
        make_order(1),
        make_order(1),
        make_order(2),
        *incomplete,
    ]
    lake.landing[ORDERS].replace(make_df(spark, ORDERS.schema, rows), [DAY])
    validate(lake, [DAY], QualityGate(100))
    assert (
        sum(len(re.findall("Location: .*/landing/mysql", plan)) for plan in plans) == 3
    )

    rejected = [
        row | {"reject_reason": "null_required_field", "copies": 1}
        for row in incomplete
    ]
    rejected.append(make_order(1, reject_reason="duplicate_order_id", copies=3))
    quarantine = lake.quarantine[ORDERS]
    assert collect_multiset(quarantine.read()) == collect_multiset(
        make_df(spark, quarantine.schema, rejected)
    )
    assert collect_multiset(lake.validated[ORDERS].read(), "order_id") == {2: 1}


def test_reconciliation_with_reused_row_counts_matches_recount(
    lake, warehouse, tmp_path
):
    # Synthetic export lines; the last one is intentionally malformed.
    lines = [
        f"{order_id},7,Pan,Coast,2,10.00,2025-03-17," for order_id in (1, 2, 2, "")
    ] + ["garbled"]
    for run_date, file_lines in {
        day(0): lines,
        day(1): lines[:2],
        day(2): lines,
    }.items():
        (tmp_path / str(run_date)).mkdir()
        (tmp_path / str(run_date) / "part-0").write_text("\n".join(file_lines))
    job = DailyJob(lake, warehouse, [InboxFeed(ORDERS, str(tmp_path))])
    job.run_stage("ingest_mysql", day(2))
    report = job.run_dates([day(0), day(1), day(3)])
    assert report.raw_rows == {day(0): 5, day(1): 2}
    for run_dates in ([day(n) for n in range(4)], [day(0)]):
        reused_df = reconcile(lake, warehouse, run_dates, report.raw_rows)
        recounted_df = reconcile(lake, warehouse, run_dates)
        assert (reused_df.dtypes, collect_multiset(reused_df)) == (
            recounted_df.dtypes,
            collect_multiset(recounted_df),
        )


def test_backfill_result_scans_outputs_but_not_landing_zone(spark, odd_dir):
    files = " ".join(gated_backfill(spark, odd_dir).inputFiles())
    outputs = (
        "quarantine",
        "validated",
        "fact",
        "sales_by_region",
        "sales_by_region_product",
    )
    assert all(f"/{output}/" in files for output in outputs)
    assert "/landing/" not in files


def test_journal_scans_only_directories_covering_requested_dates(job, lake, plans):
    for run_dates in ([day(0)], [day(1), day(3)]):
        job.run_dates(run_dates, stages=["ingest_csv"])
    assert [entry.run_date for entry in Journal(lake, [day(3)]).entries()] == [day(3)]
    assert (
        f"journal/{day(1)}..{day(3)}]" in plans[-1] and f"{day(0)}.." not in plans[-1]
    )


def test_gate_applies_configured_threshold_and_duplicate_policy(job_for, lake):
    job = replace(
        job_for([make_order(1), make_order(1)], []),
        gate=QualityGate(50, DuplicatePolicy.KEEP_FIRST),
    )
    report = job.run_dates([DAY], stages=upstream_stages("transform"))
    assert report.completed("validate") == [DAY]
    assert report.entries[-1].figures["mysql", "valid"] == 1
    assert collect_multiset(lake.validated[ORDERS].read(), "order_id") == {1: 1}


def test_invalid_arguments_raise_before_any_write(job, tmp_path):
    for call in (
        lambda: job.run(None),
        lambda: job.run("17/03/2025"),
        lambda: job.run_stage("publish", DAY),
        lambda: replace(job, feeds=[job.feeds[0], job.feeds[0]]),
    ):
        with pytest.raises(ValueError):
            call()
    assert not (tmp_path / "lake").exists()
