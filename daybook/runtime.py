"""Spark helpers for shared scratch storage, fault-tolerant checkpointing and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.storage import folders

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="daybook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a unique name for a folder, database or run."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/daybook/{unique_name(prefix)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    df.write.parquet(path, "overwrite", partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Truncate lineage by writing ``df`` to a scratch table that is deleted on application exit.

    Unlike a checkpoint, a table gives the optimizer accurate size statistics. These drive broadcast
    decisions, and iterative jobs need them because size estimates multiply with every join.
    """
    scratch_path = scratch_folder(df.sparkSession, prefix)
    materialized_df = write_table(df, scratch_path, partition_by)
    folders.delete_on_exit(df.sparkSession, scratch_path)
    return materialized_df


@contextmanager
def persisted(*dfs: DataFrame) -> Iterator[None]:
    """Persist ``dfs`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    for df in dfs:
        df.persist()
    try:
        yield
    finally:
        for df in reversed(dfs):
            df.unpersist()


def run_concurrently(actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle.

    Waits for all actions to finish before raising the first error, if any.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Wrap each action separately to copy the local properties, which Spark mutates during a query.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def core_count(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as the number of available cores."""
    return spark.sparkContext.defaultParallelism


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which tends to be high unless ``df`` is stored or cached."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def allows_broadcasts(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled."""
    return spark._jconf.autoBroadcastJoinThreshold() >= 0


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it fits in one input split, to parallelize expensive per-row work."""
    is_single_split = (
        estimated_bytes(df) <= df.sparkSession._jconf.filesMaxPartitionBytes()
    )
    return df.repartition(core_count(df.sparkSession)) if is_single_split else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them. A missing column raises an error."""
    return df.selectExpr(
        *(f"CAST(`{f.name}` AS {f.dataType.simpleString()})" for f in schema.fields)
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    null_columns = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in schema.fields
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def small_frame(
    spark: SparkSession, records: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata records, using Arrow to avoid starting Python workers."""
    if not records:
        return empty_frame(spark, schema)
    record_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(schema)), schema
    )
