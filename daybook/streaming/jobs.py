"""Shared streaming infrastructure: output paths, triggers, sinks and replay of stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from daybook.runtime import (
    run_concurrently,
    core_count,
    empty_frame,
    is_local,
    scratch_folder,
)
from daybook.storage import folders

# No job drops late rows, so state is never evicted and must be kept on disk rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
MAX_BATCH_BYTES = 256 * 1024**3


def read_inbox_stream(spark: SparkSession, inbox: str, schema: StructType) -> DataFrame:
    """Stream Parquet files as they arrive under ``inbox``, processing any backlog in size-limited micro-batches."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(inbox, recursiveFileLookup=True)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines them
    before the shuffle. The batch timestamp, which is stable across replays, identifies the new rows.
    """
    grouped = df.withColumn("_batch", current_timestamp()).groupBy(*df.columns)
    return (
        grouped.agg((F.min("_batch") == F.max("_batch")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store outputs and checkpoints under ``root`` and resume from them.

    With a trigger interval such as ``every="1 minute"``, the job runs until stopped. Without one, it
    processes all available data and exits, which suits scheduled runs.
    """

    def __init__(self, spark: SparkSession, root: str, every: str | None = None):
        self.spark = spark
        self.root = root
        self.every = every

    @abstractmethod
    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries on its input streams."""

    def run(self, *streams: DataFrame) -> None:
        """Start the job and await termination. If one query fails, the others are stopped."""
        queries = self.start(*streams)
        try:
            while not all([query.awaitTermination(timeout=1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def _append_to(
        self, sink_name: str, df: DataFrame, *partition_columns: str
    ) -> StreamingQuery:
        """Append to a Parquet sink, whose commit log provides exactly-once semantics."""
        writer = df.writeStream.format("parquet").option(
            "path", f"{self.root}/{sink_name}"
        )
        return self._launch(
            sink_name,
            writer.partitionBy(*partition_columns) if partition_columns else writer,
        )

    def _appended(self, sink_name: str, schema: StructType) -> DataFrame:
        path = f"{self.root}/{sink_name}"
        if not folders.exists(self.spark, path):
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def _on_updates(
        self,
        name: str,
        aggregated_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Pass each micro-batch's updated rows and batch ID to ``process_batch``, which must be idempotent."""
        return self._launch(
            name,
            aggregated_df.writeStream.outputMode("update").foreachBatch(process_batch),
        )

    def _launch(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.root}/checkpoints/{name}"
        )
        with _use_state_store_defaults(self.spark):
            return writer.start()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them when it starts."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Streaming queries never coalesce shuffle partitions, and each partition opens its own state store.
        defaults["spark.sql.shuffle.partitions"] = str(core_count(spark))
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def replay_tables(
    job: StreamJob, tables: Collection[DataFrame], num_batches: int = 3
) -> None:
    """Replay stored tables through ``job`` in batches, restarting from its checkpoint between batches.

    Rows are assigned round-robin, so each date's rows and any duplicates are spread across batches.
    """
    spark = job.spark
    batch_col = monotonically_increasing_id() % num_batches

    def stage_table(table: DataFrame) -> str:
        root = scratch_folder(spark, "replay")
        table.withColumn("turn", batch_col).write.partitionBy("turn").parquet(
            f"{root}/waiting"
        )
        folders.create(spark, f"{root}/inbox")
        return root

    roots = run_concurrently(partial(stage_table, table) for table in tables)
    streams = [
        read_inbox_stream(spark, f"{root}/inbox", table.schema)
        for root, table in zip(roots, tables)
    ]
    for batch_index in range(num_batches):
        for root in roots:
            if folders.exists(
                spark, batch_path := f"{root}/waiting/turn={batch_index}"
            ):
                folders.move(spark, batch_path, f"{root}/inbox/{batch_index}")
        job.run(*streams)
