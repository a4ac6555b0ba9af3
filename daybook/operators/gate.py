"""Data quality gate: a run date proceeds only if its reject rate is within the threshold."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from daybook.channels import Channel
from daybook.functions.money import safe_divide
from daybook.operators.screening import DuplicatePolicy, id_if_complete
from daybook.runtime import union_all

MAX_REJECT_PCT = 5.0


@dataclass(frozen=True)
class QualityGate:
    """The maximum reject rate per run date across all channels, and the policy for counting duplicates."""

    max_reject_pct: float = MAX_REJECT_PCT
    duplicates: DuplicatePolicy = DuplicatePolicy.ONE_PER_KEY

    def __post_init__(self) -> None:
        if not 0 <= self.max_reject_pct <= 100:
            raise ValueError(f"the gate takes a percentage, not {self.max_reject_pct}")

    def passes(self, rejected: Column, total: Column) -> Column:
        """Check the reject rate against the threshold. Decimal arithmetic lets a rate exactly at it pass."""
        return rejected * 100 <= total * lit(Decimal(str(self.max_reject_pct)))

    def verdict(self, rejected: Column, total: Column) -> list[Column]:
        """Return the ``reject_pct`` and ``passed`` columns. A date with no rows reports 0% and passes."""
        return [
            coalesce(safe_divide(rejected * 100, total), lit(0.0)).alias("reject_pct"),
            self.passes(rejected, total).alias("passed"),
        ]


def reject_counts(raw_by_channel: Mapping[Channel, DataFrame]) -> DataFrame:
    """Return ``total_rows`` per run date, plus a reject count column named after each duplicate policy.

    This predicts the gate result from ids alone, without shuffling full rows or writing anything.
    """
    id_counts = union_all(
        rows.groupBy("run_date", id_if_complete(channel).alias("id"))
        .count()
        .select("run_date", isnull("id").alias("incomplete"), "count")
        for channel, rows in raw_by_channel.items()
    )
    row_count = col("count")
    incomplete_count = when(col("incomplete"), row_count)
    return id_counts.groupBy("run_date").agg(
        F.sum(row_count).alias("total_rows"),
        *(
            F.sum(incomplete_count.otherwise(policy.rejected_count(row_count))).alias(
                policy.value
            )
            for policy in DuplicatePolicy
        ),
    )
