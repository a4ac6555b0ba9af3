"""Ingest CSV files into the landing zone, keeping the latest delivery of each file."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from daybook.channels import DROPS
from daybook.days import collect_distinct_dates, date_filter
from daybook.operators.skew import salted_join
from daybook.schemas import DELIVERY, DROP_LINE
from daybook.sources.tables import read_table
from daybook.storage.dated import is_small_write
from daybook.storage.lake import Lake

_FILE_KEY = ("file_name", "run_date")


def land_deliveries(
    lake: Lake,
    lines: DataFrame,
    dates: Collection[date],
    files_df: DataFrame | None = None,
) -> None:
    """Upsert the deliveries for ``dates`` into the landing zone and record their receipts.

    For each file and run date, the latest delivery fully replaces earlier ones, even if it is shorter or
    header-only. ``files_df`` can list additional empty deliveries, which act as tombstones for their files.
    Existing receipts are also considered, so the upsert is idempotent and independent of ingestion order.
    """
    text_folder = lake.text[DROPS]
    incoming_df = lines.filter(date_filter(dates)).select(*DROP_LINE.names)
    existing_df = text_folder.read(dates).withColumn("arriving", lit(False))
    combined_df = incoming_df.withColumn("arriving", lit(True)).unionByName(existing_df)
    join_keys = [*DELIVERY.names, "arriving"]
    receipts_df = lake.receipts.read(dates)
    if files_df is not None:
        receipts_df = receipts_df.unionByName(files_df)
    latest_df = (
        combined_df.select(*join_keys)
        .unionByName(receipts_df.withColumn("arriving", lit(False)))
        .distinct()
        .groupBy(*_FILE_KEY)
        .agg(F.max(struct("received_at", "arriving")).alias("winner"))
        .select(*_FILE_KEY, "winner.*")
    )
    text_folder.replace(
        salted_join(combined_df, latest_df, join_keys, "left_semi"),
        dates,
        cluster=is_small_write(combined_df),
    )
    lake.receipts.replace(
        receipts_df.unionByName(incoming_df.select(*DELIVERY.names)).distinct(), dates
    )


def read_landed_deliveries(lake: Lake) -> DataFrame:
    """Read the landed lines with each file's delivery count in ``deliveries``."""
    counts_df = (
        lake.receipts.read().groupBy(*_FILE_KEY).agg(count("*").alias("deliveries"))
    )
    return salted_join(lake.text[DROPS].read(), counts_df, _FILE_KEY)


def ingest_csv_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all deliveries into a scratch lake and return the landed lines."""
    lake = Lake.scratch(spark)
    lines = read_table(spark, data_dir, "drop_lines")
    land_deliveries(lake, lines, collect_distinct_dates(lines))
    return read_landed_deliveries(lake)
