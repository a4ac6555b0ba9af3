"""Run date utilities. Date lists scale with days, not sales volume, so they are safe to hold on the driver."""

import re
from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from daybook.runtime import small_frame, union_all
from daybook.schemas import DATE, INT, build_schema

_CALENDAR_SCHEMA = build_schema(
    run_date=DATE, step=INT, previous_date=DATE, next_date=DATE
)


def parse_run_date(value: date | str | None) -> date:
    """Parse a run date. Raise ``ValueError`` unless ``value`` is a date or a ``YYYY-MM-DD`` string."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        return date.fromisoformat(value)
    raise ValueError(f"a run date must be given as YYYY-MM-DD, not {value!r}")


def date_range(start: date | str, end: date | str) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    start, end = parse_run_date(start), parse_run_date(end)
    if start > end:
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def collect_distinct_dates(*dfs: DataFrame, column: str = "run_date") -> list[date]:
    """Collect the distinct non-null dates across ``dfs`` into a sorted list."""
    distinct_dates = union_all(df.select(column) for df in dfs).dropna().distinct()
    return sorted(row[0] for row in distinct_dates.collect())


def max_date_or_today(dates: Iterable[date]) -> date:
    """Return the latest of ``dates``, or today if there are none."""
    return max(dates, default=date.today())


def latest_run_date(df: DataFrame) -> date:
    """Return the latest run date in ``df``, or today if there is none."""
    return df.agg(F.max("run_date")).first()[0] or date.today()


def date_filter(dates: Iterable[date], column: str = "run_date") -> Column:
    """Build a predicate on ``dates`` that Spark can use for partition pruning."""
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in dates)
    return expr(f"{column} IN ({literals})") if literals else lit(False)


def build_run_calendar(spark: SparkSession, dates: list[date]) -> DataFrame:
    """Build a broadcast lookup of each date's 0-based ``step``, previous and next date. ``dates`` must be sorted."""
    padded = [None, *dates, None]
    records = [
        (day, step, padded[step], padded[step + 2]) for step, day in enumerate(dates)
    ]
    return broadcast(small_frame(spark, records, _CALENDAR_SCHEMA))
