"""Reconciliation of row counts and revenue across the daily job's stored outputs."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from daybook.channels import CHANNELS
from daybook.functions.money import sale_value
from daybook.plans.stages import aggregate_by_date, combine_metrics
from daybook.runtime import small_frame
from daybook.schemas import DATE, LONG, build_schema
from daybook.storage.lake import Lake
from daybook.warehouse.tables import Warehouse


def reconcile(
    lake: Lake,
    warehouse: Warehouse,
    dates: Sequence[date],
    raw_row_counts: Mapping[date, int] | None = None,
) -> DataFrame:
    """Return per-date totals from each stage's output, with an ``agree`` flag for dates that reconcile.

    ``unaccounted_rows`` counts rows with duplicate ids that are neither valid nor quarantined, and
    ``blocked_rows`` counts valid rows missing from the warehouse. A date reconciles if it is fully
    loaded or not loaded at all, so one that retains an earlier load after a failed rerun does not.

    Right after a run, pass ``RunReport.raw_rows`` as ``raw_row_counts`` to skip the landing zone scan for its dates.
    """
    row_count = count("*")
    revenue = F.sum("total_revenue")
    metric_dfs = [
        aggregate_by_date(
            lake.fact, dates, fact_rows=row_count, fact_revenue=F.sum(sale_value())
        ),
        aggregate_by_date(
            warehouse.by_region,
            dates,
            region_rows=row_count,
            loaded_transactions=F.sum("total_transactions"),
            loaded_revenue=revenue,
        ),
        aggregate_by_date(
            warehouse.by_region_product,
            dates,
            region_product_rows=row_count,
            product_revenue=revenue,
        ),
    ]
    counted_dates = sorted(set(dates).intersection(raw_row_counts or ()))
    dates_to_scan = sorted(set(dates).difference(counted_dates))
    if counted_dates:
        records = [
            (day, raw_row_counts[day], raw_row_counts[day]) for day in counted_dates
        ]
        metric_dfs.append(
            small_frame(
                lake.spark,
                records,
                build_schema(run_date=DATE, raw_rows=LONG, valid_rows=LONG),
            )
        )
        for malformed in lake.unreadable.values():
            metric_dfs.append(
                aggregate_by_date(
                    malformed,
                    counted_dates,
                    quarantined_rows=row_count,
                    valid_rows=-row_count,
                )
            )
    for channel in CHANNELS:
        metric_dfs += [
            aggregate_by_date(
                lake.landing[channel],
                dates_to_scan,
                raw_rows=row_count,
                valid_rows=row_count,
            ),
            aggregate_by_date(
                lake.unreadable[channel],
                dates_to_scan,
                raw_rows=row_count,
                quarantined_rows=row_count,
            ),
            aggregate_by_date(
                lake.quarantine[channel],
                dates,
                quarantined_rows=row_count,
                valid_rows=-F.sum("copies"),
            ),
            aggregate_by_date(lake.validated[channel], dates, validated_rows=row_count),
        ]
    valid = col("valid_rows")
    validated = col("validated_rows")
    loaded = col("loaded_transactions")
    return combine_metrics(dates, *metric_dfs).withColumns(
        {
            "unaccounted_rows": col("raw_rows") - valid - col("quarantined_rows"),
            "blocked_rows": valid - loaded,
            "agree": validated.isin(lit(0), valid)
            & (validated == col("fact_rows"))
            & (validated == loaded)
            & (col("fact_revenue") == col("loaded_revenue"))
            & (col("fact_revenue") == col("product_revenue")),
        }
    )
