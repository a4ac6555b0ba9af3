"""Quality gate analysis: rejection causes, lost revenue and the effect of the duplicate policy."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from daybook.channels import Channel
from daybook.functions.money import as_double, safe_divide, sum_or_zero, units_sold
from daybook.operators.gate import MAX_REJECT_PCT, QualityGate, reject_counts
from daybook.operators.screening import (
    DuplicatePolicy,
    first_missing_field,
    id_if_complete,
)
from daybook.operators.unify import with_typed_values
from daybook.runtime import union_all
from daybook.sources.tables import read_channels


def policy_verdicts(
    channel_dfs: Mapping[Channel, DataFrame], max_reject_pct: float = MAX_REJECT_PCT
) -> DataFrame:
    """Return the reject rate and gate result for each run date and duplicate policy."""
    policies = [policy.value for policy in DuplicatePolicy]
    verdict_cols = QualityGate(max_reject_pct).verdict(
        col("rejected_rows"), col("total_rows")
    )
    return (
        reject_counts(channel_dfs)
        .unpivot(["run_date", "total_rows"], policies, "policy", "rejected_rows")
        .select("run_date", "policy", "total_rows", "rejected_rows", *verdict_cols)
    )


def rejects_by_cause(channel_dfs: Mapping[Channel, DataFrame]) -> DataFrame:
    """Count rejected rows by run date, channel and cause, with each group's contribution to ``reject_pct``.

    The cause is either the row's first missing field or a duplicate ID. Each duplicate ID counts once.
    """
    counts_df = union_all(
        _count_causes(df, channel) for channel, df in channel_dfs.items()
    )
    reject_pct = safe_divide(
        col("rejected_rows") * 100, F.sum("rows").over(Window.partitionBy("run_date"))
    )
    return (
        counts_df.withColumn("reject_pct", reject_pct)
        .filter(isnotnull("cause"))
        .drop("rows")
    )


def _count_causes(df: DataFrame, channel: Channel) -> DataFrame:
    """Count a channel's rows by run date and rejection cause. Valid rows have a null cause."""
    missing_cause = concat(lit("missing_"), first_missing_field(channel)).alias(
        "missing"
    )
    id_counts_df = df.groupBy(
        "run_date", missing_cause, id_if_complete(channel)
    ).count()
    cause = coalesce("missing", when(col("count") > 1, f"duplicate_{channel.key}"))
    return id_counts_df.groupBy(
        "run_date", lit(channel.name).alias("source_channel"), cause.alias("cause")
    ).agg(
        F.sum("count").alias("rows"),
        F.sum(when(isnull("missing"), 1).otherwise(col("count"))).alias(
            "rejected_rows"
        ),
    )


def _revenue_at_risk(df: DataFrame, channel: Channel) -> DataFrame:
    """Aggregate a channel's lost sales and revenue by run date and cause, assuming every date fails the gate."""
    revenue = units_sold("quantity") * col("unit_price")
    id_totals_df = (
        with_typed_values(df, channel)
        .groupBy("run_date", id_if_complete(channel).alias("id"))
        .agg(
            count("*").alias("rows"),
            F.sum(revenue).alias("sum"),
            F.max(revenue).alias("greatest"),
        )
    )
    is_incomplete = isnull("id")
    cause = (
        when(is_incomplete, "incomplete")
        .when(col("rows") > 1, "duplicated")
        .otherwise("blocked")
    )
    return id_totals_df.groupBy(
        "run_date", lit(channel.name).alias("source_channel"), cause.alias("cause")
    ).agg(
        F.sum("rows").alias("rows"),
        F.sum(when(is_incomplete, col("rows")).otherwise(1)).alias("lost_sales"),
        sum_or_zero(when(is_incomplete, col("sum")).otherwise(col("greatest"))).alias(
            "lost_revenue"
        ),
    )


def lost_revenue(
    channel_dfs: Mapping[Channel, DataFrame], max_reject_pct: float = MAX_REJECT_PCT
) -> DataFrame:
    """Return the revenue excluded from the warehouse by run date, channel and cause.

    This covers incomplete rows, duplicate IDs (counted once, at their maximum value), and valid
    rows on run dates that fail the gate.
    """
    at_risk_df = union_all(
        _revenue_at_risk(df, channel) for channel, df in channel_dfs.items()
    )
    is_rejected = col("cause") != "blocked"
    date_window = Window.partitionBy("run_date")
    rejected_count = F.sum(when(is_rejected, col("lost_sales")).otherwise(0)).over(
        date_window
    )
    return (
        at_risk_df.withColumn(
            "passed",
            QualityGate(max_reject_pct).passes(
                rejected_count, F.sum("rows").over(date_window)
            ),
        )
        .filter(is_rejected | ~col("passed"))
        .select(
            "run_date",
            "source_channel",
            "cause",
            "lost_sales",
            as_double("lost_revenue"),
        )
    )


def gate_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run date's gate result across duplicate policies."""
    return policy_verdicts(read_channels(spark, data_dir))


def reject_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each run date's reject rate by channel and cause to help triage gate failures."""
    return rejects_by_cause(read_channels(spark, data_dir))


def rejected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales and revenue excluded from the warehouse by validation and the quality gate."""
    return lost_revenue(read_channels(spark, data_dir))
