"""Append-only Parquet storage."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.runtime import empty_frame, unique_name
from daybook.storage import folders


@dataclass(frozen=True)
class AppendOnlyFolder:
    """A Parquet dataset whose records are immutable once written."""

    spark: SparkSession
    path: str
    schema: StructType

    def shelves(self) -> list[str]:
        """List the dataset's partition subfolders."""
        return folders.list_dir(self.spark, self.path)

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given ``partitions``, or all partitions by default."""
        paths = [
            f"{self.path}/{name}"
            for name in (self.shelves() if partitions is None else partitions)
        ]
        if not paths:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def append(self, df: DataFrame, partition: str = "all") -> None:
        """Append ``df`` in a unique subfolder so that concurrent writers cannot conflict."""
        df.select(*self.schema.names).write.parquet(
            f"{self.path}/{partition}/{unique_name('records')}"
        )
