"""The four pipeline stages between the landing zone and the warehouse.

Each stage reads the previous stage's stored output and overwrites its own. Any number of run dates
are batched into the same Spark jobs, so a backfill needs no more jobs than a single day.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from daybook.channels import CHANNELS, Channel
from daybook.days import date_filter
from daybook.functions.money import sum_or_zero
from daybook.operators.gate import QualityGate
from daybook.operators.rollups import roll_up, daily_totals, revenue_order, sum_columns
from daybook.operators.screening import validate_channels
from daybook.operators.unify import deduplicate_sales, unify_channels
from daybook.runtime import run_concurrently, persisted, small_frame, union_all
from daybook.schemas import DATE, build_schema
from daybook.storage.dated import DatePartitioned
from daybook.storage.lake import Lake
from daybook.warehouse.tables import Warehouse

ALL_CHANNELS = "all"
_CHANNEL_METRICS = ("total", "valid", "rejected")


@dataclass(frozen=True)
class StageSummary:
    """A stage's result for one date: ``figures`` keyed by (channel, metric), and whether downstream stages may run."""

    figures: dict[tuple[str, str], float] = field(default_factory=dict)
    passed: bool = True


StageSummaries = dict[date, StageSummary]


def aggregate_by_date(
    table: DatePartitioned, dates: Sequence[date], **figures: Column
) -> DataFrame:
    """Compute the named aggregates over ``table`` for each ``run_date`` that has rows."""
    grouped = table.read(dates).groupBy(col(table.date_column).alias("run_date"))
    return grouped.agg(*(agg_expr.alias(name) for name, agg_expr in figures.items()))


def combine_metrics(dates: Sequence[date], *metric_dfs: DataFrame) -> DataFrame:
    """Sum the metrics in ``metric_dfs`` into one row per date, filling missing values with 0."""
    dates_df = small_frame(
        metric_dfs[0].sparkSession,
        [(day,) for day in dates],
        build_schema(run_date=DATE),
    )
    combined_df = union_all([dates_df, *metric_dfs])
    return combined_df.groupBy("run_date").agg(
        *(sum_or_zero(name).alias(name) for name in combined_df.columns[1:])
    )


def _collect_summaries(dates: Sequence[date], *metric_dfs: DataFrame) -> StageSummaries:
    combined_df = union_all(metric_dfs)
    metrics_by_date = {
        day: {(ALL_CHANNELS, name): 0.0 for name in combined_df.columns[1:]}
        for day in dates
    }
    for row in combined_df.filter(date_filter(dates)).collect():
        for channel, name in metrics_by_date[row.run_date]:
            metrics_by_date[row.run_date][channel, name] += float(row[name] or 0)
    return {day: StageSummary(metrics_by_date[day]) for day in dates}


def gate_verdicts(
    lake: Lake,
    dates: Sequence[date],
    gate: QualityGate,
    raw_counts: Mapping[Channel, DataFrame] | None = None,
) -> DataFrame:
    """Compute each date's per-channel counts, overall counts and quality gate result from stored outputs.

    Malformed lines count as rejected rows, so a corrupt file cannot bypass the gate.
    Pass ``raw_counts`` (each channel's ``total`` landed rows per ``run_date``) to avoid scanning the landing zone.
    """

    def count_channel_rows(channel: Channel) -> list[DataFrame]:
        total_col, valid_col, rejected_col = (
            f"{channel.name}_{metric}" for metric in _CHANNEL_METRICS
        )
        row_count = count("*")
        totals_df = (
            raw_counts[channel]
            if raw_counts
            else aggregate_by_date(lake.landing[channel], dates, total=row_count)
        )
        return [
            totals_df.select(
                "run_date", col("total").alias(total_col), col("total").alias(valid_col)
            ),
            aggregate_by_date(
                lake.quarantine[channel],
                dates,
                **{valid_col: -F.sum("copies"), rejected_col: row_count},
            ),
            aggregate_by_date(
                lake.unreadable[channel],
                dates,
                **{total_col: row_count, rejected_col: row_count},
            ),
        ]

    overall_counts = {
        metric: sum(col(f"{channel.name}_{metric}") for channel in CHANNELS)
        for metric in _CHANNEL_METRICS
    }
    return (
        combine_metrics(
            dates, *(df for channel in CHANNELS for df in count_channel_rows(channel))
        )
        .withColumns(overall_counts)
        .select("*", *gate.verdict(col("rejected"), col("total")))
    )


def validate(lake: Lake, dates: Sequence[date], gate: QualityGate) -> StageSummaries:
    """Quarantine rejected rows for all dates, then write valid rows for dates that pass the quality gate.

    For a failing date, validated rows from earlier runs are deleted so that downstream stages cannot
    read stale data.
    """
    raw_dfs = {channel: lake.landing[channel].read(dates) for channel in CHANNELS}
    validations = validate_channels(raw_dfs, gate.duplicates, for_quarantine=True)
    run_concurrently(
        partial(lake.quarantine[channel].replace, validation.rejected(), dates)
        for channel, validation in validations.items()
    )
    raw_counts = {
        channel: validation.ids.totals for channel, validation in validations.items()
    }
    gate_results = gate_verdicts(lake, dates, gate, raw_counts).collect()
    passed_dates = [result.run_date for result in gate_results if result.passed]
    run_concurrently(
        partial(
            lake.validated[channel].replace,
            validation.valid(),
            passed_dates,
            cluster=False,
        )
        for channel, validation in validations.items()
    )
    for channel in CHANNELS:
        lake.validated[channel].clear(set(dates).difference(passed_dates))

    metric_columns = {
        (c.name, metric): f"{c.name}_{metric}"
        for c in CHANNELS
        for metric in _CHANNEL_METRICS
    }
    metric_columns |= {
        (ALL_CHANNELS, metric): metric for metric in ("total", "rejected", "reject_pct")
    }
    return {
        row.run_date: StageSummary(
            {key: float(row[name]) for key, name in metric_columns.items()}, row.passed
        )
        for row in gate_results
    }


def transform(lake: Lake, dates: Sequence[date]) -> StageSummaries:
    """Union both channels' validated rows into the fact table, deduplicated by sale and run date."""
    fact_df = unify_channels(
        {channel: lake.validated[channel].read(dates) for channel in CHANNELS}
    )
    deduped_df = deduplicate_sales(fact_df)
    lake.fact.replace(deduped_df, dates, cluster=False)
    if deduped_df is fact_df:
        return _collect_summaries(
            dates,
            aggregate_by_date(
                lake.fact, dates, rows_before_dedup=count("*"), **_fact_metrics()
            ),
        )
    input_counts_df = fact_df.groupBy("run_date").agg(
        count("*").alias("rows_before_dedup")
    )
    return _collect_summaries(
        dates, input_counts_df, aggregate_by_date(lake.fact, dates, **_fact_metrics())
    )


def _fact_metrics() -> dict[str, Column]:
    return {
        "rows_after_dedup": count("*"),
        "negatives_fixed": count_if("was_negative_qty"),
        "unparsed_dates": count_if(isnull("txn_date")),
    }


def aggregate(
    lake: Lake, dates: Sequence[date], fact_df: DataFrame | None = None
) -> StageSummaries:
    """Write the three rollups from a single scan of ``fact_df``, which defaults to the lake's fact table."""
    fact_df = lake.fact.read(dates) if fact_df is None else fact_df
    region_product_df = daily_totals(fact_df, "region", "product_name")
    region_df = roll_up(region_product_df, "region")
    product_df = roll_up(region_product_df, "product_name")
    with persisted(region_product_df, region_df):
        by_date = region_df.groupBy(col("txn_date").alias("run_date"))
        summaries = _collect_summaries(
            dates, by_date.agg(*sum_columns("total_transactions", "total_revenue"))
        )
        run_concurrently(
            [
                partial(
                    lake.top_products.replace, product_df, dates, order=revenue_order()
                ),
                partial(lake.by_region_product.replace, region_product_df, dates),
                partial(lake.by_region.replace, region_df, dates),
            ]
        )
    return summaries


def load(lake: Lake, dates: Sequence[date], warehouse: Warehouse) -> StageSummaries:
    """Overwrite the partitions for ``dates`` in both warehouse tables with the stored rollups."""

    def copy_partitions(rollup: DatePartitioned, table: DatePartitioned) -> None:
        table.replace(rollup.read(dates), dates, cluster=False)

    run_concurrently(
        [
            partial(copy_partitions, lake.by_region, warehouse.by_region),
            partial(
                copy_partitions, lake.by_region_product, warehouse.by_region_product
            ),
        ]
    )
    return _collect_summaries(
        dates,
        aggregate_by_date(warehouse.by_region, dates, region_rows=count("*")),
        aggregate_by_date(
            warehouse.by_region_product, dates, region_product_rows=count("*")
        ),
    )
