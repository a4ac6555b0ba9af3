"""Incremental imports that load only rows newer than a watermark instead of a daily full snapshot."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from daybook.days import collect_distinct_dates, date_filter
from daybook.functions.money import sum_or_zero
from daybook.runtime import scratch_folder, small_frame, union_all
from daybook.schemas import DATE, LANDED_ORDER, LONG, TIMESTAMP, build_schema
from daybook.sources.tables import read_table
from daybook.storage.dated import DatePartitionedFolder
from daybook.storage.keyed import KeyedFolder

_WATERMARK_SCHEMA = build_schema(run_date=DATE, mark=TIMESTAMP, new_mark=TIMESTAMP)
_WATERMARK_MICROS_SCHEMA = build_schema(run_date=DATE, mark=LONG, new_mark=LONG)


class IncrementalImport:
    """A landing folder plus each run date's starting (``mark``) and ending (``new_mark``) watermarks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.landing = DatePartitionedFolder(spark, f"{path}/landing", LANDED_ORDER)
        self.marks = KeyedFolder(
            spark, f"{path}/marks", _WATERMARK_SCHEMA, ("run_date",)
        )

    def catch_up(self, source: DataFrame) -> None:
        """Import the dates in ``source`` that have no stored watermark, e.g. after an interrupted run."""
        self.fetch(
            source,
            set(collect_distinct_dates(source)).difference(
                collect_distinct_dates(self.marks.read())
            ),
        )

    def fetch(self, source: DataFrame, dates: Collection[date]) -> None:
        """For each date, land the rows created after the watermark of the preceding dates.

        Watermarks are committed only after the rows are written, so a failure in between loses no data.
        A date never uses its own watermark or a later one, so reruns are idempotent.
        """
        if not dates:
            return
        source = source.filter(date_filter(dates))
        stored_watermarks = dict(
            self.marks.read().select("run_date", unix_micros("new_mark")).collect()
        )
        start_date = min(dates)
        lower_bound = _max_watermark(
            *(
                watermark
                for day, watermark in stored_watermarks.items()
                if day < start_date
            )
        )
        if lower_bound is not None:
            # A literal bound allows predicate pushdown to the files or the database.
            source = source.filter(
                col("created_at") > timestamp_micros(lit(lower_bound))
            )
        max_created_at = dict(
            source.groupBy("run_date").agg(F.max(unix_micros("created_at"))).collect()
        )

        watermark, records = None, []
        for day in sorted({*dates, *stored_watermarks}):
            new_watermark = _max_watermark(
                watermark,
                max_created_at.get(day) if day in dates else stored_watermarks[day],
            )
            if day in dates:
                records.append((day, watermark, new_watermark))
            watermark = new_watermark
        watermarks = small_frame(
            self.spark, records, _WATERMARK_MICROS_SCHEMA
        ).withColumns({name: timestamp_micros(name) for name in ("mark", "new_mark")})
        is_new = isnull("mark") | (col("created_at") > col("mark"))
        self.landing.replace(
            source.join(broadcast(watermarks), "run_date").filter(is_new),
            dates,
            cluster=False,
        )
        self.marks.upsert(watermarks.coalesce(1))


def _max_watermark(*watermarks: int | None) -> int | None:
    return max(
        (watermark for watermark in watermarks if watermark is not None), default=None
    )


def incremental_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every date incrementally, and report source vs. fetched row counts and missed late orders."""
    source = read_table(spark, data_dir, "raw_sales")
    job = IncrementalImport(spark, scratch_folder(spark, "incremental"))
    job.catch_up(source)
    fetched = job.landing.read()

    order_occurrences = union_all(
        [
            source.select("order_id", "run_date"),
            fetched.selectExpr("order_id", "run_date AS fetched"),
        ]
    )
    first_seen_dates = (
        order_occurrences.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(F.min("run_date").alias("run_date"), F.min("fetched").alias("fetched"))
    )
    metric_dfs = [
        job.marks.read(),
        source.groupBy("run_date").agg(count("*").alias("source_rows")),
        fetched.groupBy("run_date").agg(count("*").alias("fetched_rows")),
        first_seen_dates.groupBy("run_date").agg(
            count("*").alias("new_orders"),
            count_if(~equal_null("fetched", "run_date")).alias("missed_orders"),
        ),
    ]
    count_columns = ("source_rows", "fetched_rows", "new_orders", "missed_orders")
    return (
        union_all(metric_dfs)
        .groupBy("run_date")
        .agg(
            F.max("mark").alias("mark"),
            *(sum_or_zero(name).alias(name) for name in count_columns),
        )
    )
