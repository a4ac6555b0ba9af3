"""Streaming ingestion jobs that quarantine incomplete rows, deduplicate orders, or upsert by order ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from daybook.channels import DROPS, ORDERS
from daybook.operators.screening import INCOMPLETE, is_incomplete
from daybook.runtime import scratch_folder, union_all
from daybook.schemas import (
    LANDED_CSV_DROP,
    LANDED_ORDER,
    LONG,
    ORDER_SCHEMA,
    STRING,
    build_schema,
)
from daybook.sources.tables import read_table
from daybook.storage.keyed import KeyedFolder
from daybook.streaming.jobs import StreamJob, deduplicate_stream, replay_tables


class DropIngest(StreamJob):
    """Routes file channel rows to the accepted or quarantine sink. Duplicates are handled later by validation."""

    def start(self, drops: DataFrame) -> list[StreamingQuery]:
        incomplete = is_incomplete(DROPS)
        rejected_df = drops.filter(incomplete).withColumn(
            "reject_reason", lit(INCOMPLETE)
        )
        return [
            self._append_to("accepted", drops.filter(~incomplete), "run_date"),
            self._append_to("quarantine", rejected_df, "run_date"),
        ]

    def accepted(self) -> DataFrame:
        """Return the complete rows accepted so far."""
        return self._appended("accepted", LANDED_CSV_DROP)

    def quarantine(self) -> DataFrame:
        """Return the incomplete rows quarantined so far."""
        return self._appended(
            "quarantine", build_schema(LANDED_CSV_DROP, reject_reason=STRING)
        )


class OrderDedup(StreamJob):
    """Emits each distinct order row once, no matter how late its duplicates arrive."""

    def start(self, orders: DataFrame) -> list[StreamingQuery]:
        return [
            self._on_updates(
                "orders",
                deduplicate_stream(orders.select(*ORDER_SCHEMA.names)),
                self._append,
            )
        ]

    def orders(self) -> DataFrame:
        """Return the deduplicated rows written so far."""
        return self._appended("orders", ORDER_SCHEMA)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        writer = (
            batch_df.withColumn("batch", lit(batch_id))
            .write.partitionBy("batch")
            .mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            f"{self.root}/orders"
        )


class OrderUpsert(StreamJob):
    """Upserts the latest row for each order, determined by column values rather than arrival time."""

    def start(self, orders: DataFrame) -> list[StreamingQuery]:
        latest_row = F.max(struct("run_date", *ORDERS.seniority)).alias("newest")
        latest_df = (
            orders.filter(isnotnull("order_id"))
            .groupBy("order_id")
            .agg(latest_row, count("*").alias("rows_seen"))
            .select("order_id", "newest.*", "rows_seen")
        )
        return [
            self._on_updates(
                "orders", latest_df, lambda batch_df, _: self._table().upsert(batch_df)
            ),
            self._append_to("without_id", orders.filter(isnull("order_id"))),
        ]

    def orders(self) -> DataFrame:
        """Return the latest row for each order, with its input row count in ``rows_seen``."""
        return self._table().read()

    def without_id(self) -> DataFrame:
        """Return the rows with a null ``order_id``."""
        return self._appended("without_id", LANDED_ORDER)

    def _table(self) -> KeyedFolder:
        schema = build_schema(LANDED_ORDER, rows_seen=LONG)
        return KeyedFolder(self.spark, f"{self.root}/orders", schema, ("order_id",))


def stream_drop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the file channel through ``DropIngest``; return both outputs with their ``destination``."""
    job = DropIngest(spark, scratch_folder(spark, "drop_ingest"))
    replay_tables(job, [read_table(spark, data_dir, "csv_drop")])
    outputs = {"accepted": job.accepted(), "quarantine": job.quarantine()}
    return union_all(
        df.withColumn("destination", lit(name)) for name, df in outputs.items()
    )


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders through ``OrderDedup``, and return the distinct rows."""
    job = OrderDedup(spark, scratch_folder(spark, "order_dedup"))
    replay_tables(job, [read_table(spark, data_dir, "raw_sales")])
    return job.orders()


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders through ``OrderUpsert``, and return the latest state of each."""
    job = OrderUpsert(spark, scratch_folder(spark, "order_upsert"))
    replay_tables(job, [read_table(spark, data_dir, "raw_sales")])
    return job.orders()
