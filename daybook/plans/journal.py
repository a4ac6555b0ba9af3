"""A persistent, append-only log of stage states for each run date."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import ArrayType

from daybook.channels import CHANNELS, Channel
from daybook.days import date_filter
from daybook.operators.versions import latest_rows
from daybook.runtime import small_frame
from daybook.schemas import DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP, build_schema
from daybook.storage.appended import AppendOnlyFolder
from daybook.storage.lake import Lake


def ingest_stage(channel: Channel) -> str:
    """Return the name of the ingest stage for ``channel``."""
    return f"ingest_{channel.name}"


# Stages within a step are independent of each other and depend on all stages in earlier steps.
STEPS = (
    tuple(map(ingest_stage, CHANNELS)),
    ("validate",),
    ("transform",),
    ("aggregate",),
    ("load",),
)
STAGES = tuple(stage for step in STEPS for stage in step)
_STEP_BY_STAGE = {stage: index for index, step in enumerate(STEPS) for stage in step}

REOPENED = "reopened"
COMPLETE = "complete"
BLOCKED = "blocked"
ABSENT = "absent"
FAILED = "failed"

_METRIC_SCHEMA = build_schema(channel=STRING, metric=STRING, value=DOUBLE)
_ENTRY_SCHEMA = build_schema(
    run_date=DATE,
    stage=STRING,
    state=STRING,
    figures=ArrayType(_METRIC_SCHEMA),
    try_number=INT,
    sequence=LONG,
)


def upstream_stages(stage: str) -> list[str]:
    """Return the stages whose output ``stage`` depends on."""
    return [other for other in STAGES if _STEP_BY_STAGE[other] < _STEP_BY_STAGE[stage]]


def downstream_stages(stage: str) -> list[str]:
    """Return the stages that depend on the output of ``stage``."""
    return [other for other in STAGES if _STEP_BY_STAGE[other] > _STEP_BY_STAGE[stage]]


@dataclass(frozen=True)
class JournalEntry:
    """A state transition for one run date and stage. The journal assigns ``try_number`` and ``sequence``."""

    run_date: date
    stage: str
    state: str
    figures: dict[tuple[str, str], float] = field(default_factory=dict)
    try_number: int = 0
    sequence: int = 0

    def __str__(self) -> str:
        metrics = "".join(
            f" {'.'.join(key)}={value:.15g}" for key, value in self.figures.items()
        )
        return (
            f"{self.run_date} {self.stage} {self.state} try={self.try_number}{metrics}"
        )


class Journal:
    """Tracks the latest entry for each stage of the given run dates.

    The log is append-only. An entry becomes stale once an upstream stage gets a newer entry for the
    same date, because its output was built from input that has since been overwritten.
    Entries are stored in subdirectories named by date range, so reads can prune those that don't match.
    """

    def __init__(self, lake: Lake, dates: Sequence[date]):
        schema = build_schema(_ENTRY_SCHEMA, recorded_at=TIMESTAMP)
        self._folder = AppendOnlyFolder(lake.spark, f"{lake.root}/journal", schema)
        subdirs = [
            subdir
            for subdir in self._folder.shelves()
            if _may_contain_dates(subdir, dates)
        ]
        entries_df = (
            self._folder.read(subdirs)
            .filter(date_filter(dates))
            .select(*_ENTRY_SCHEMA.names)
        )
        self._dates = dates
        self._latest: dict[tuple[date, str], JournalEntry] = {}
        for row in latest_rows(entries_df, ["run_date", "stage"], "sequence").collect():
            metrics = {
                (channel, metric): value for channel, metric, value in row.figures
            }
            self._latest[row.run_date, row.stage] = JournalEntry(
                **row.asDict() | {"figures": metrics}
            )

    def current(self, day: date, stage: str) -> JournalEntry | None:
        """Return the stage's latest entry, or ``None`` if it is missing or stale."""
        entry = self._latest.get((day, stage))
        upstream_entries = (
            self._latest.get((day, upstream)) for upstream in upstream_stages(stage)
        )
        if entry and all(
            upstream and upstream.sequence < entry.sequence
            for upstream in upstream_entries
        ):
            return entry
        return None

    def entries(self) -> list[JournalEntry]:
        """Return all current (non-stale) entries, ordered by date and stage."""
        return [
            entry
            for day in self._dates
            for stage in STAGES
            if (entry := self.current(day, stage))
        ]

    def is_complete(self, day: date, stage: str) -> bool:
        """Return whether the stage's output for ``day`` is complete and built from the current input."""
        entry = self.current(day, stage)
        return entry is not None and entry.state == COMPLETE

    def reopen(self, stage_runs: Iterable[tuple[date, str]]) -> None:
        """Invalidate existing entries before their output is overwritten, in case the write is interrupted."""
        self.record(
            [
                JournalEntry(day, stage, REOPENED)
                for day, stage in stage_runs
                if self.current(day, stage)
            ]
        )

    def record(self, entries: Sequence[JournalEntry]) -> list[JournalEntry]:
        """Append ``entries`` as a single file and return them with try and sequence numbers assigned."""
        sequence = (
            max((entry.sequence for entry in self._latest.values()), default=0) + 1
        )
        new_entries = [
            replace(e, try_number=self._try_number(e), sequence=sequence)
            for e in entries
        ]
        if new_entries:
            entries_df = small_frame(
                self._folder.spark, list(map(_as_record, new_entries)), _ENTRY_SCHEMA
            )
            days = [entry.run_date for entry in new_entries]
            subdir = f"{min(days)}..{max(days)}"
            self._folder.append(
                entries_df.withColumn("recorded_at", current_timestamp()).coalesce(1),
                subdir,
            )
            self._latest.update(
                {(entry.run_date, entry.stage): entry for entry in new_entries}
            )
        return new_entries

    def _try_number(self, entry: JournalEntry) -> int:
        previous = self._latest.get((entry.run_date, entry.stage))
        if previous is None:
            return 1
        is_same_attempt = previous.state == REOPENED and entry.state != REOPENED
        return previous.try_number if is_same_attempt else previous.try_number + 1


def _may_contain_dates(subdir: str, dates: Sequence[date]) -> bool:
    start_date, separator, end_date = subdir.partition("..")
    return not separator or any(
        start_date <= day.isoformat() <= end_date for day in dates
    )


def _as_record(entry: JournalEntry) -> tuple:
    metrics = [(*key, value) for key, value in entry.figures.items()]
    return (
        entry.run_date,
        entry.stage,
        entry.state,
        metrics,
        entry.try_number,
        entry.sequence,
    )
