"""Entry points that run the daily job or its stages over all dates in a data directory.

Each creates a scratch lake and warehouse in the cluster's shared directory and returns results read
back from there. They are meant for trial runs; scheduled runs use ``DailyJob`` with persistent storage.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from daybook.channels import DROPS, ORDERS
from daybook.days import date_range, collect_distinct_dates, date_filter
from daybook.functions.money import as_double
from daybook.operators.ranking import number_rows
from daybook.operators.rollups import as_report, revenue_order, sum_columns
from daybook.plans.daily import DailyJob, RunReport
from daybook.plans.journal import COMPLETE, JournalEntry, upstream_stages
from daybook.plans.reconcile import reconcile
from daybook.plans.stages import StageSummaries, aggregate, gate_verdicts, load
from daybook.runtime import checkpoint, run_concurrently, scratch_folder, union_all
from daybook.schemas import SALES_BY_REGION_PRODUCT
from daybook.sources.feeds import LineFeed, RowFeed
from daybook.sources.tables import read_channels, read_history, read_table
from daybook.storage.exports import CsvFolder
from daybook.storage.lake import Lake
from daybook.warehouse.tables import Warehouse, load_rollups_from_fact

log = logging.getLogger(__name__)


def create_scratch_job(
    spark: SparkSession, data_dir: str
) -> tuple[DailyJob, list[date]]:
    """Return a job that reads both channels from ``data_dir`` into scratch storage, and its run dates."""
    channel_dfs = read_channels(spark, data_dir)
    feeds = [RowFeed(channel, df) for channel, df in channel_dfs.items()]
    job = DailyJob(Lake.scratch(spark), Warehouse.scratch(spark), feeds)
    return job, collect_distinct_dates(*channel_dfs.values())


def summarize_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return per-date row counts and revenue for both tables, plus total units and transactions."""

    def summarize_by_date(df: DataFrame, prefix: str, *extra_columns: str) -> DataFrame:
        return df.groupBy("txn_date").agg(
            count("*").alias(f"{prefix}_rows"),
            F.sum("total_revenue").cast("double").alias(f"{prefix}_revenue"),
            *sum_columns(*extra_columns),
        )

    region_df = summarize_by_date(
        warehouse.by_region.read(), "region", "total_units", "total_transactions"
    )
    region_product_df = summarize_by_date(
        warehouse.by_region_product.read(), "region_product"
    )
    return region_df.join(region_product_df, "txn_date", "full").select(
        "txn_date",
        "region_rows",
        "region_product_rows",
        "region_revenue",
        "region_product_revenue",
        "total_units",
        "total_transactions",
    )


def daily_sales_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job for every run date and return the loaded ``sales_by_region``."""
    job, dates = create_scratch_job(spark, data_dir)
    job.run_dates(dates)
    return as_report(job.warehouse.by_region.read())


def daily_run_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job from both channels' raw text and return ``sales_by_region_product``."""
    feeds = [
        LineFeed(ORDERS, read_table(spark, data_dir, "import_lines")),
        LineFeed(DROPS, read_table(spark, data_dir, "drop_lines")),
    ]
    job = DailyJob(Lake.scratch(spark), Warehouse.scratch(spark), feeds)
    job.run_dates(collect_distinct_dates(*(feed.lines for feed in feeds)))
    return as_report(job.warehouse.by_region_product.read())


def _run_through_validation(
    spark: SparkSession, data_dir: str
) -> tuple[DailyJob, list[date]]:
    job, dates = create_scratch_job(spark, data_dir)
    job.run_dates(dates, stages=upstream_stages("transform"))
    return job, dates


def validate_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and validate every run date and return its per-channel counts and quality gate result."""
    job, dates = _run_through_validation(spark, data_dir)
    return gate_verdicts(job.lake, dates, job.gate).drop("total", "valid", "rejected")


def validated_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and validate every run date and return the validated orders, untransformed."""
    job, _ = _run_through_validation(spark, data_dir)
    return job.lake.validated[ORDERS].read()


def validated_drop_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and validate every run date and return the file channel's validated rows, still as strings."""
    job, _ = _run_through_validation(spark, data_dir)
    return job.lake.validated[DROPS].read()


def blocked_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and validate every run date and return each alert with the rejection rate that triggered it."""
    job, _ = _run_through_validation(spark, data_dir)
    reject_pct_df = job.lake.metrics.read().filter(col("metric") == "reject_pct")
    alerts_df = job.lake.alerts.read().join(
        reject_pct_df.withColumnRenamed("value", "reject_pct"), "run_date"
    )
    return alerts_df.select(
        "run_date", "task_id", "try_number", "blocked_tasks", "reject_pct"
    )


def transform_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every date through the transform stage and return the unified fact table."""
    job, dates = create_scratch_job(spark, data_dir)
    job.run_dates(dates, stages=upstream_stages("aggregate"))
    return job.lake.fact.read()


def _log_summaries(stage: str, summaries: StageSummaries) -> None:
    for day, summary in summaries.items():
        log.info(
            "%s", JournalEntry(day, stage, COMPLETE, summary.figures, try_number=1)
        )


def aggregate_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate every run date in the fact history and return the union of the three rollups."""
    lake = Lake.scratch(spark)
    history_df = read_history(spark, data_dir)
    _log_summaries(
        "aggregate", aggregate(lake, collect_distinct_dates(history_df), history_df)
    )
    rollup_tables = (lake.by_region_product, lake.by_region, lake.top_products)
    region_product_df, region_df, product_df = run_concurrently(
        table.read for table in rollup_tables
    )
    rollups = {
        "by_region_product": region_product_df,
        "by_region": region_df,
        "top_products": number_rows(
            product_df, ["txn_date"], revenue_order(), "revenue_rank"
        ),
    }
    return union_all(
        as_report(df).select(lit(name).alias("rollup_name"), "*")
        for name, df in rollups.items()
    )


def load_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored rollups of the fact history and return a per-date warehouse summary."""
    lake = Lake.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    dates = load_rollups_from_fact(
        read_history(spark, data_dir), lake.by_region, lake.by_region_product
    )
    _log_summaries("load", load(lake, dates, warehouse))
    return summarize_warehouse(warehouse)


def export_rollup_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history's region and product rollup as date-partitioned CSV files and read them back."""
    export = CsvFolder(
        spark, scratch_folder(spark, "export"), SALES_BY_REGION_PRODUCT, "txn_date"
    )
    load_rollups_from_fact(read_history(spark, data_dir), export)
    return as_report(export.read())


def gated_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the first run date to the last and return each day's outcome and row counts per stage."""
    job, days = create_scratch_job(spark, data_dir)
    report = RunReport([])
    if days:
        report = job.backfill(days[0], days[-1])
        days = date_range(days[0], days[-1])
    raw_rows = col("raw_rows")
    outcome = (
        when(raw_rows == 0, "empty")
        .when(date_filter(report.blocked), "blocked")
        .otherwise("loaded")
    )
    reject_pct, _ = job.gate.verdict(col("quarantined_rows"), raw_rows)
    return reconcile(job.lake, job.warehouse, days, report.raw_rows).select(
        "run_date",
        outcome.alias("outcome"),
        reject_pct,
        "quarantined_rows",
        "validated_rows",
        "fact_rows",
        "region_rows",
        "region_product_rows",
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every run date and return the stage metrics table."""
    job, dates = create_scratch_job(spark, data_dir)
    job.run_dates(dates)
    return job.lake.metrics.read()


def reconcile_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, reconcile each date's outputs and log a warning for each mismatched date."""
    job, dates = create_scratch_job(spark, data_dir)
    job.run_dates(dates)
    reconciliation_df = checkpoint(reconcile(job.lake, job.warehouse, dates))
    for day in collect_distinct_dates(reconciliation_df.filter(~col("agree"))):
        log.warning("the stages of %s disagree", day)
    return reconciliation_df.select(
        "run_date",
        "raw_rows",
        "valid_rows",
        "quarantined_rows",
        "unaccounted_rows",
        "loaded_transactions",
        "blocked_rows",
        as_double("fact_revenue"),
        as_double("loaded_revenue"),
    )


def rerun_loaded_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job twice on a warehouse preloaded with the history and return a summary after each run."""
    job, dates = create_scratch_job(spark, data_dir)
    load_rollups_from_fact(read_history(spark, data_dir), *job.warehouse.tables)

    def run_and_snapshot(attempt: int) -> DataFrame:
        job.run_dates(dates)
        summary_df = summarize_warehouse(job.warehouse).select(
            lit(attempt).alias("attempt"),
            "txn_date",
            "region_rows",
            "region_product_rows",
            col("region_revenue").alias("total_revenue"),
            "total_transactions",
        )
        return checkpoint(summary_df)

    return run_and_snapshot(1).unionByName(run_and_snapshot(2))
