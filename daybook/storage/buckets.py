"""Parquet folders bucketed by a join key, so they can be joined without a shuffle.

Spark only supports bucketing through the catalog. Each call registers an external table and drops it before
returning, so the files need no persistent metastore and leave no catalog entries behind.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.runtime import core_count, scratch_folder, unique_name
from daybook.storage import folders

# One task sorts each bucket, so it should fit in task memory. Size by row count because files are compressed.
BUCKET_ROWS = 1_000_000


def compute_num_buckets(rows: DataFrame, rows_per_bucket: int = BUCKET_ROWS) -> int:
    """Count ``rows`` and return the number of buckets needed, with a lower bound to preserve parallelism."""
    spark = rows.sparkSession
    min_buckets = min(
        core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(math.ceil(rows.count() / rows_per_bucket), min_buckets)


def write_bucketed(
    rows: DataFrame, folder: str, key: Sequence[str], num_buckets: int, **options: str
) -> None:
    """Write ``rows`` to a new ``folder``, with one file per bucket."""
    writer = rows.repartition(num_buckets, *key).write.bucketBy(num_buckets, *key)
    with _temp_table_name(rows.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=folder, **options)


def read_bucketed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    key: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read all files under ``folder``. ``num_buckets`` must match the value given to ``write_bucketed``."""
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet OPTIONS (recursiveFileLookup 'true') "
            f"CLUSTERED BY ({', '.join(key)}) INTO {num_buckets} BUCKETS LOCATION {{folder}}",
            folder=folder,
        )
        return spark.table(table_name)


def materialize_bucketed(
    rows: DataFrame, label: str, key: Sequence[str], num_buckets: int
) -> DataFrame:
    """Truncate lineage by writing a bucketed scratch table, which is deleted when the application exits."""
    spark = rows.sparkSession
    scratch_path = folders.qualify_path(spark, scratch_folder(spark, label))
    write_bucketed(rows, scratch_path, key, num_buckets)
    folders.delete_on_exit(spark, scratch_path)
    return read_bucketed(
        spark, scratch_path, rows.schema.toNullable(), key, num_buckets
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = unique_name("daybook_buckets")
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
