"""The daily job: ingest both channels, validate, transform, aggregate and load.

Scheduling and retries are left to the orchestrator, which calls ``run``, or ``run_stage`` for each
of its tasks. These calls are idempotent, so a retry never double-counts a sale.
"""

import logging
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import partial

from daybook.days import date_range, parse_run_date
from daybook.monitoring.alerts import alert_message
from daybook.operators.gate import QualityGate
from daybook.plans.journal import (
    ABSENT,
    BLOCKED,
    COMPLETE,
    FAILED,
    STAGES,
    STEPS,
    JournalEntry,
    Journal,
    ingest_stage,
    downstream_stages,
    upstream_stages,
)
from daybook.plans.stages import (
    ALL_CHANNELS,
    StageSummaries,
    StageSummary,
    aggregate,
    load,
    transform,
    validate,
)
from daybook.runtime import run_concurrently, small_frame, unique_name
from daybook.schemas import ALERT, METRIC
from daybook.sources.feeds import Feed
from daybook.storage.lake import Lake
from daybook.warehouse.tables import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """The result of a run: the current journal entry for each run date and stage."""

    entries: list[JournalEntry]

    def completed(self, stage: str) -> list[date]:
        """Return the dates for which ``stage`` is complete."""
        return [
            e.run_date for e in self.entries if (e.stage, e.state) == (stage, COMPLETE)
        ]

    @property
    def blocked(self) -> dict[date, float]:
        """The percentage of rejected rows for each date that failed the quality gate."""
        blocked_entries = (entry for entry in self.entries if entry.state == BLOCKED)
        return {
            entry.run_date: entry.figures[ALL_CHANNELS, "reject_pct"]
            for entry in blocked_entries
        }

    @property
    def raw_rows(self) -> dict[date, int]:
        """The raw row count, including malformed lines, for each date that reached the quality gate."""
        gate_entries = (
            e
            for e in self.entries
            if e.stage == "validate" and e.state in (COMPLETE, BLOCKED)
        )
        return {
            entry.run_date: int(entry.figures[ALL_CHANNELS, "total"])
            for entry in gate_entries
        }

    @property
    def absent(self) -> list[JournalEntry]:
        """The entries for ingest stages whose input is missing."""
        return [entry for entry in self.entries if entry.state == ABSENT]

    def or_raise(self) -> "RunReport":
        """Raise ``MissingInputError`` or ``QualityGateError`` if either applies; otherwise return this report."""
        if self.absent:
            raise MissingInputError(self)
        if self.blocked:
            raise QualityGateError(self)
        return self


class MissingInputError(RuntimeError):
    """A channel has no input for a date. Existing warehouse data for that date is left unchanged."""

    def __init__(self, report: RunReport):
        super().__init__(
            "no input for "
            + ", ".join(f"{e.stage} of {e.run_date}" for e in report.absent)
        )
        self.report = report


class QualityGateError(RuntimeError):
    """Too many rows were rejected. They are quarantined, and downstream stages are skipped."""

    def __init__(self, report: RunReport):
        details = ", ".join(
            f"{day} ({pct:.2f}% rejected)" for day, pct in report.blocked.items()
        )
        super().__init__(f"the quality gate blocked {details}")
        self.report = report


class StageNotReadyError(RuntimeError):
    """A stage cannot run because its input is missing, incomplete or stale."""


@dataclass(frozen=True)
class DailyJob:
    """The daily pipeline that ingests ``feeds`` into ``lake`` and loads the results into ``warehouse``.

    A channel without a feed uses the data already in the landing zone. ``name`` identifies the job in
    alerts. Runs for different dates may be concurrent; runs for the same stage and date must not be.

    A date stops with an alert if a feed has no input for it, or if there are no feeds and no landed data.
    With ``allow_absent`` it continues without that input, which can empty its warehouse partitions.
    """

    lake: Lake
    warehouse: Warehouse
    feeds: Sequence[Feed] = ()
    gate: QualityGate = QualityGate()
    name: str = "daily_sales"
    allow_absent: bool = False

    def __post_init__(self) -> None:
        if len({feed.channel for feed in self.feeds}) < len(self.feeds):
            raise ValueError("a channel can have only one feed")

    def run(self, run_date: date | str, *, resume: bool = False) -> RunReport:
        """Run one date, skipping completed stages if ``resume`` is set. See ``RunReport.or_raise`` for errors."""
        return self.run_dates([run_date], resume=resume).or_raise()

    def run_stage(self, stage: str, run_date: date | str) -> RunReport:
        """Run one stage for one date. Raises the same errors as ``run``, or ``StageNotReadyError``."""
        day = parse_run_date(run_date)
        report = self.run_dates([day], stages=[stage])
        if day not in report.completed(stage):
            report.or_raise()
            missing = [
                upstream
                for upstream in upstream_stages(stage)
                if not report.completed(upstream)
            ]
            raise StageNotReadyError(
                f"{stage} of {day} must wait for {', '.join(missing)}"
            )
        return report

    def backfill(
        self, start_date: date | str, end_date: date | str, *, resume: bool = False
    ) -> RunReport:
        """Run a date range. Dates that are blocked or missing input are reported and do not stop the others."""
        return self.run_dates(date_range(start_date, end_date), resume=resume)

    def run_dates(
        self,
        dates: Iterable[date | str],
        *,
        stages: Collection[str] = STAGES,
        resume: bool = False,
    ) -> RunReport:
        """Run ``stages`` for ``dates`` as one batch. Each stage skips dates with incomplete upstream stages."""
        if unknown := set(stages).difference(STAGES):
            raise ValueError(f"unknown stages: {sorted(unknown)}")
        days = sorted(set(map(parse_run_date, dates)))
        journal = Journal(self.lake, days)

        def get_runnable_dates(stage: str) -> list[date]:
            ready = (
                d
                for d in days
                if all(journal.is_complete(d, s) for s in upstream_stages(stage))
            )
            return [
                day for day in ready if not (resume and journal.is_complete(day, stage))
            ]

        for step in STEPS:
            dates_by_stage = {
                stage: get_runnable_dates(stage) for stage in step if stage in stages
            }
            self._run_step(
                journal,
                {
                    stage: pending
                    for stage, pending in dates_by_stage.items()
                    if pending
                },
            )

        report = RunReport(journal.entries())
        self._publish_metrics(report, days)
        return report

    def _run_step(
        self, journal: Journal, dates_by_stage: dict[str, list[date]]
    ) -> None:
        """Run independent stages concurrently and record their final states in the journal."""
        errors: list[Exception] = []

        def attempt_stage(stage: str, days: list[date]) -> list[JournalEntry]:
            try:
                summaries = self._execute(stage, days)
            except Exception as error:
                log.exception("%s failed", stage)
                errors.append(error)
                return [JournalEntry(day, stage, FAILED) for day in days]
            failure_state = ABSENT if stage in STEPS[0] else BLOCKED
            return [
                JournalEntry(
                    day,
                    stage,
                    COMPLETE if summary.passed else failure_state,
                    summary.figures,
                )
                for day, summary in sorted(summaries.items())
            ]

        journal.reopen(
            (day, stage) for stage, days in dates_by_stage.items() for day in days
        )
        results = run_concurrently(
            partial(attempt_stage, stage, days)
            for stage, days in dates_by_stage.items()
        )
        entries = journal.record([entry for result in results for entry in result])
        for entry in entries:
            log.log(
                logging.INFO if entry.state == COMPLETE else logging.WARNING,
                "%s",
                entry,
            )
        self._alert([entry for entry in entries if entry.state != COMPLETE])
        if errors:
            raise errors[0]

    def _execute(self, stage: str, days: list[date]) -> StageSummaries:
        match stage:
            case "validate":
                return validate(self.lake, days, self.gate)
            case "transform":
                return transform(self.lake, days)
            case "aggregate":
                return aggregate(self.lake, days)
            case "load":
                return load(self.lake, days, self.warehouse)
        missing_dates = self._land(stage, days)
        return {
            day: StageSummary(passed=self.allow_absent or day not in missing_dates)
            for day in days
        }

    def _land(self, stage: str, days: list[date]) -> Collection[date]:
        """Ingest a channel's feed and return the dates with missing input."""
        if not self.feeds:
            return set(days).difference(
                *(zone.dates() for zone in self.lake.landing.values())
            )
        feed = next(
            (feed for feed in self.feeds if stage == ingest_stage(feed.channel)), None
        )
        return feed and feed.land(self.lake, days) or ()

    def _alert(self, failures: list[JournalEntry]) -> None:
        if not failures:
            return
        now = datetime.now(timezone.utc)

        def build_alert_record(failure: JournalEntry) -> tuple:
            day, stage = failure.run_date, failure.stage
            attempt_fields = (
                self.name,
                unique_name(day.isoformat()),
                day,
                stage,
                failure.try_number,
            )
            return *attempt_fields, now, len(downstream_stages(stage)), None

        alerts_df = small_frame(
            self.lake.spark, list(map(build_alert_record, failures)), ALERT
        )
        self.lake.alerts.append(
            alerts_df.withColumn("message", alert_message()).coalesce(1)
        )

    def _publish_metrics(self, report: RunReport, days: list[date]) -> None:
        records = [
            (entry.run_date, entry.stage, channel, metric, value)
            for entry in report.entries
            for (channel, metric), value in entry.figures.items()
        ]
        self.lake.metrics.replace(small_frame(self.lake.spark, records, METRIC), days)
