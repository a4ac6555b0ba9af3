"""Streaming aggregation jobs that are idempotent when a micro-batch is replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from daybook.channels import DROPS, ORDERS, Channel
from daybook.days import collect_distinct_dates
from daybook.functions.dates import utc_day, utc_hour
from daybook.functions.money import as_double, sum_or_zero, units_sold
from daybook.operators.gate import QualityGate
from daybook.operators.rollups import as_report, daily_totals, sum_columns
from daybook.operators.screening import is_incomplete, is_missing
from daybook.runtime import persisted, scratch_folder, union_all
from daybook.schemas import (
    SALES_BY_REGION,
    DATE,
    DOUBLE,
    BOOLEAN,
    LANDED_ORDER,
    LONG,
    MONEY,
    ORDER_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from daybook.sources.tables import read_channels, read_history, read_table
from daybook.storage.dated import DatePartitionedFolder
from daybook.storage.keyed import KeyedFolder
from daybook.streaming.jobs import StreamJob, deduplicate_stream, replay_tables
from daybook.warehouse.tables import Warehouse

# An order imported more than this many days after its creation date is considered late.
MAX_DELAY_DAYS = 2

_HOURLY_SCHEMA = build_schema(
    hour_start=TIMESTAMP, region=STRING, order_rows=LONG, revenue=MONEY, batch=LONG
)
_COUNTER_SCHEMA = build_schema(run_date=DATE, counter=STRING, count=LONG)
_STATUS_SCHEMA = build_schema(
    run_date=DATE,
    total_rows=LONG,
    incomplete_rows=LONG,
    duplicated_ids=LONG,
    reject_pct=DOUBLE,
    passed=BOOLEAN,
)


class RegionRollup(StreamJob):
    """Incrementally updates ``sales_by_region``, overwriting each date partition the stream has rows for."""

    def __init__(self, warehouse: Warehouse, root: str, every: str | None = None):
        super().__init__(warehouse.spark, root, every)
        self.warehouse = warehouse
        self._totals = KeyedFolder(
            self.spark, f"{root}/totals", SALES_BY_REGION, ("txn_date", "region")
        )

    def start(self, fact_df: DataFrame) -> list[StreamingQuery]:
        return [
            self._on_updates("totals", daily_totals(fact_df, "region"), self._publish)
        ]

    def _publish(self, updates_df: DataFrame, _batch_id: int) -> None:
        affected_dates = collect_distinct_dates(
            self._totals.upsert(updates_df), column="txn_date"
        )
        self.warehouse.by_region.replace(self._totals.read(), affected_dates)


class QualityGateMonitor(StreamJob):
    """Tracks the reject rate per run date to surface quality gate failures before the batch run.

    A single streaming aggregation holds all counters for a date: total rows, incomplete rows, and
    complete rows per ID. Only the first two and the counters of duplicate IDs are persisted
    outside the state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        every: str | None = None,
        gate: QualityGate = QualityGate(),
    ):
        super().__init__(spark, root, every)
        self.gate = gate
        self.status = DatePartitionedFolder(spark, f"{root}/status", _STATUS_SCHEMA)
        self._counters = KeyedFolder(
            spark, f"{root}/counters", _COUNTER_SCHEMA, ("run_date", "counter")
        )

    def start(self, orders_df: DataFrame, drops_df: DataFrame) -> list[StreamingQuery]:
        increments_df = _build_counter_increments(orders_df, ORDERS).union(
            _build_counter_increments(drops_df, DROPS)
        )
        return [
            self._on_updates(
                "counters",
                increments_df.groupBy(*increments_df.columns).count(),
                self._publish,
            )
        ]

    def _publish(self, updates_df: DataFrame, _batch_id: int) -> None:
        count = col("count")
        is_id_counter = col("counter").contains(":")
        affected_dates = collect_distinct_dates(
            self._counters.upsert(updates_df.filter(~is_id_counter | (count > 1)))
        )
        total_count, incomplete_count = (
            sum_or_zero(when(col("counter") == name, count))
            for name in ("total_rows", "incomplete_rows")
        )
        rejected_duplicate_count = sum_or_zero(
            when(is_id_counter, self.gate.duplicates.rejected_count(count))
        )
        status_df = (
            self._counters.read()
            .groupBy("run_date")
            .agg(
                total_count.alias("total_rows"),
                incomplete_count.alias("incomplete_rows"),
                count_if(is_id_counter).alias("duplicated_ids"),
                *self.gate.verdict(
                    incomplete_count + rejected_duplicate_count, total_count
                ),
            )
        )
        self.status.replace(status_df, affected_dates)


def _build_counter_increments(df: DataFrame, channel: Channel) -> DataFrame:
    """Explode each row into two counter increments: ``total_rows``, and either ``incomplete_rows`` or its ID."""
    id_counter = concat(lit(f"{channel.name}:"), col(channel.key).cast("string"))
    detail_counter = when(is_incomplete(channel), "incomplete_rows").otherwise(
        id_counter
    )
    return df.select(
        "run_date", explode(array(lit("total_rows"), detail_counter)).alias("counter")
    )


class HourlyRevenue(StreamJob):
    """Aggregates revenue by region and UTC hour of order creation, after dropping exact duplicates.

    Late rows are identified from their own dates rather than by a watermark, so the totals do not
    depend on micro-batch boundaries.
    """

    def start(self, orders_df: DataFrame) -> list[StreamingQuery]:
        created_at = col("created_at")
        reject_reason = (
            when(created_at.isNull(), "no_created_at")
            .when(datediff("run_date", utc_day(created_at)) > MAX_DELAY_DAYS, "late")
            .when(is_missing(ORDERS, "region"), "no_region")
        )
        flagged_df = orders_df.withColumn("reason", reject_reason)
        valid_df = deduplicate_stream(
            flagged_df.filter(isnull("reason")).select(*ORDER_SCHEMA.names)
        )
        return [
            self._on_updates("hours", valid_df, self._add),
            self._append_to("set_aside", flagged_df.filter(isnotnull("reason"))),
        ]

    def hours(self) -> DataFrame:
        """Return the current totals per hour and region."""
        return self._table().read().drop("batch")

    def set_aside(self) -> DataFrame:
        """Return the rows excluded from the hourly totals, with their rejection ``reason``."""
        return self._appended("set_aside", build_schema(LANDED_ORDER, reason=STRING))

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the hourly totals. Each row stores its last batch ID so replays are skipped."""
        table = self._table()
        increments_df = batch_df.groupBy(
            utc_hour(col("created_at")).alias("hour_start"), "region"
        ).agg(
            F.count("*").alias("order_rows"),
            F.sum(units_sold("quantity") * col("unit_price")).alias("revenue"),
        )
        needs_update = bool_or(isnull("batch")) & coalesce(
            F.max("batch") < batch_id, lit(True)
        )
        with persisted(increments_df):
            grouped = union_all([table.lookup(increments_df), increments_df]).groupBy(
                *table.key
            )
            updates_df = grouped.agg(
                *sum_columns("order_rows", "revenue"), needs_update.alias("is_due")
            ).filter("is_due")
            table.upsert(updates_df.withColumn("batch", lit(batch_id)))

    def _table(self) -> KeyedFolder:
        return KeyedFolder(
            self.spark, f"{self.root}/hours", _HOURLY_SCHEMA, ("hour_start", "region")
        )


def stream_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fact history through ``RegionRollup``, and return ``sales_by_region``."""
    job = RegionRollup(Warehouse.scratch(spark), scratch_folder(spark, "region_rollup"))
    replay_tables(job, [read_history(spark, data_dir)])
    return as_report(job.warehouse.by_region.read())


def stream_quality_gate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both channels through ``QualityGateMonitor``, and return each run date's status."""
    job = QualityGateMonitor(spark, scratch_folder(spark, "gate_monitor"))
    replay_tables(job, read_channels(spark, data_dir).values())
    return job.status.read()


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders through ``HourlyRevenue``, and return the hourly table."""
    job = HourlyRevenue(spark, scratch_folder(spark, "hourly_revenue"))
    replay_tables(job, [read_table(spark, data_dir, "raw_sales")])
    return job.hours().withColumn("revenue", as_double("revenue"))
