"""Date-partitioned tables in which each run overwrites only its own partitions."""

import json
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.types import StructType

from daybook.days import collect_distinct_dates, date_filter
from daybook.runtime import (
    conform_to_schema,
    core_count,
    empty_frame,
    estimated_bytes,
    materialize,
)
from daybook.storage import folders
from daybook.storage.swaps import UNFINISHED, list_pending_swaps

# Up to this size a single task can write all rows, so skew across dates does not matter.
SMALL_WRITE_BYTES = 32 * 1024**2


def is_small_write(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough that file creation costs more than a shuffle."""
    return estimated_bytes(rows) <= SMALL_WRITE_BYTES


def repartition_by_date(
    rows: DataFrame, date_column: str, date_count: int, order: Sequence[Column] = ()
) -> DataFrame:
    """Repartition by date and sort by ``order``, so tasks write a few evenly sized files.

    Adaptive query execution splits large partitions and coalesces small ones based on size alone. It would
    run a small write spanning many dates as one task, so those dates are explicitly spread across cores.
    """
    num_cores = core_count(rows.sparkSession)
    if date_count > 1 and is_small_write(rows):
        clustered_df = rows.repartition(min(num_cores, date_count), date_column)
    elif order:
        clustered_df = rows.repartitionByRange(date_column, *order)
    else:
        clustered_df = rows.hint("rebalance", date_column)
    return clustered_df.sortWithinPartitions(date_column, *order)


class DatePartitioned(ABC):
    """Base class for date-partitioned folders and catalog tables."""

    def __init__(self, spark: SparkSession, schema: StructType, date_column: str):
        self.spark = spark
        self.schema = schema
        self.date_column = date_column

    @abstractmethod
    def dates(self) -> set[date]:
        """Return the dates of all partitions, including empty ones."""

    @abstractmethod
    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the partitions for ``dates``, or all by default. Other partitions are not listed or scanned."""

    @abstractmethod
    def _overwrite(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``."""

    @abstractmethod
    def _empty(self, day: date) -> None:
        """Truncate the partition for ``day``."""

    def replace(
        self,
        rows: DataFrame,
        dates: Collection[date],
        *,
        cluster: bool = True,
        order: Sequence[Column] = (),
    ) -> None:
        """Overwrite the partitions for ``dates`` with ``rows``, sorted by ``order`` if given.

        Dates with no rows are truncated, which a dynamic partition overwrite alone would not do. New files
        are committed only after all tasks succeed, so ``rows`` may be read from this same table.
        Pass ``cluster=False`` to skip the shuffle when tasks already hold whole files for a date.
        """
        if not dates:
            return
        rows = conform_to_schema(
            rows.filter(date_filter(dates, self.date_column)), self.schema
        )
        if cluster:
            rows = repartition_by_date(rows, self.date_column, len(dates), order)
        if len(dates) == 1:
            # A literal partition value lets the writer skip sorting each task's rows by date.
            rows = rows.withColumn(self.date_column, lit(min(dates)))
        old_files = set(self.read(dates).inputFiles())
        self._overwrite(rows)
        if old_files:
            # File names are never reused, so a partition that still has an old file received no new rows.
            stale_files = old_files.intersection(self.read(dates).inputFiles())
            stale_dates = {
                _parse_partition_date(path.split("/")[-2]) for path in stale_files
            }
            for day in stale_dates.intersection(dates):
                self._empty(day)

    def clear(self, dates: Collection[date]) -> None:
        """Truncate the existing partitions for ``dates``."""
        for day in self.dates().intersection(dates):
            self._empty(day)


class DatePartitionedFolder(DatePartitioned):
    """A dataset stored under ``<path>/<date column>=<date>/``, as Parquet unless a subclass overrides it."""

    file_format = "parquet"
    file_options: Mapping[str, str] = {}
    read_options: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str = "run_date",
    ):
        super().__init__(spark, schema, date_column)
        self.path = path

    def folder_of(self, day: date) -> str:
        """Return the partition path for ``day``."""
        return f"{self.path}/{self.partition_of(day)}"

    def partition_of(self, day: date) -> str:
        """Return the partition folder name for ``day``."""
        return f"{self.date_column}={day.isoformat()}"

    def dates(self) -> set[date]:
        names = _list_dir_after_recovery(self.spark, self.path)
        return {
            _parse_partition_date(name)
            for name in names
            if name.startswith(f"{self.date_column}=")
        }

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        dates_to_read = (
            self.dates() if dates is None else self.dates().intersection(dates)
        )
        if not dates_to_read:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.options(
            basePath=self.path, **self.file_options, **self.read_options
        )
        df = reader.load(
            [self.folder_of(day) for day in sorted(dates_to_read)],
            self.file_format,
            self.schema,
        )
        return df.select(*self.schema.names)

    def _overwrite(self, rows: DataFrame) -> None:
        writer = rows.write.options(
            partitionOverwriteMode="dynamic", **self.file_options
        )
        writer.save(
            self.path, self.file_format, "overwrite", partitionBy=self.date_column
        )

    def _empty(self, day: date) -> None:
        empty_df = empty_frame(self.spark, self.schema).drop(self.date_column)
        empty_df.write.options(**self.file_options).save(
            self.folder_of(day), self.file_format, "overwrite"
        )


class DatePartitionedTable(DatePartitioned):
    """A Parquet catalog table partitioned by the last column of its schema."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType):
        super().__init__(spark, schema, date_column=schema.names[-1])
        self.name = name

    def create(self, location: str | None = None, layout: str = "") -> None:
        """Create the table and recover any existing partitions at ``location``.

        Dynamic partition overwrite is set as a table option, so no session setting can cause a
        single-date load to delete the other partitions.
        """
        statement = (
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) USING parquet "
            f"OPTIONS ('partitionOverwriteMode' = 'dynamic') PARTITIONED BY ({self.date_column}) {layout}"
        )
        if location is None:
            self.spark.sql(statement)
            return
        folders.create(self.spark, location)
        self.spark.sql(statement + " LOCATION {path}", path=location)
        if _list_dir_after_recovery(self.spark, location):
            self.spark.catalog.recoverPartitions(self.name)

    def dates(self) -> set[date]:
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {_parse_partition_date(row[0]) for row in partitions}

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        df = self.spark.table(self.name)
        return df if dates is None else df.filter(date_filter(dates, self.date_column))

    def _overwrite(self, rows: DataFrame) -> None:
        rows.write.insertInto(self.name, overwrite=True)

    def _empty(self, day: date) -> None:
        self._put(day, empty_frame(self.spark, self.schema))

    def _put(self, day: date, rows: DataFrame) -> None:
        """Overwrite one partition with ``rows``, regardless of the partition overwrite mode."""
        columns = ", ".join(self.schema.names[:-1])
        target = f"{self.name} PARTITION ({self.date_column} = '{day}') ({columns})"
        self.spark.sql(
            f"INSERT OVERWRITE {target} SELECT {columns} FROM {{rows}}", rows=rows
        )


class PreexistingTable(DatePartitionedTable):
    """A table made elsewhere, with the same column names but perhaps other types and text for a date.

    It lacks the overwrite option, so each date is replaced by a statement that names its partition.
    """

    def dates(self) -> set[date]:
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}")
        dates_df = partitions.select(
            substring_index("partition", "=", -1).try_cast("date")
        ).dropna()
        return {row[0] for row in dates_df.collect()}

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        typed_df = self.spark.table(self.name).withColumn(
            self.date_column, col(self.date_column).try_cast("date")
        )
        df = conform_to_schema(typed_df, self.schema)
        return df if dates is None else df.filter(date_filter(dates, self.date_column))

    def _overwrite(self, rows: DataFrame) -> None:
        staged_df = materialize(rows, "staged_load", partition_by=[self.date_column])
        for day in collect_distinct_dates(staged_df, column=self.date_column):
            self._put(day, staged_df.filter(col(self.date_column) == day))


def get_or_create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str | None = None,
    layout: str = "",
) -> DatePartitionedTable:
    """Return the catalog table ``name``, even if created elsewhere, or create it at ``location`` if missing."""
    if not spark.catalog.tableExists(name):
        table = DatePartitionedTable(spark, name, schema)
        table.create(location, layout)
        return table
    metadata = get_table_metadata(spark, name)
    if [
        column.lower() for column in metadata.get("partition_columns", ())
    ] != schema.names[-1:]:
        raise ValueError(f"{name} is not partitioned by {schema.names[-1]} alone")
    for swap in list_pending_swaps(spark, metadata["location"]):
        swap.finish()
    options = {
        key.lower(): value.lower()
        for key, value in metadata.get("storage_properties", {}).items()
    }
    table_cls = (
        DatePartitionedTable
        if options.get("partitionoverwritemode") == "dynamic"
        else PreexistingTable
    )
    return table_cls(spark, name, schema)


def get_table_metadata(spark: SparkSession, name: str) -> dict:
    """Return a table's catalog metadata, such as its ``location`` and ``partition_columns``."""
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])


def _list_dir_after_recovery(spark: SparkSession, path: str) -> list[str]:
    """List a table's folder after completing any partially applied partition swaps."""
    names = folders.list_dir(spark, path)
    if UNFINISHED in names and (swaps := list_pending_swaps(spark, path)):
        for swap in swaps:
            swap.finish()
        return folders.list_dir(spark, path)
    return names


def _parse_partition_date(partition: str) -> date:
    """Parse the date from a partition name such as ``run_date=2025-03-17``."""
    return date.fromisoformat(partition.partition("=")[2])
