"""Read delivered text files with line numbers, so malformed lines can be traced to their source."""

from collections.abc import Collection, Iterable
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    lit,
    monotonically_increasing_id,
    parse_url,
    replace,
    split,
    url_decode,
)

from daybook.operators.skew import salted_join
from daybook.runtime import materialize
from daybook.schemas import DROP_LINE
from daybook.storage import folders


class DeliveredFile(NamedTuple):
    """A file at any depth under an inbox's date folder. ``received_at`` is its modification time."""

    file_name: str
    run_date: date
    received_at: datetime

    @property
    def is_hidden(self) -> bool:
        """Whether Spark skips this path as hidden. Such names indicate an incomplete upload."""
        return any(
            part.startswith(".")
            or part.startswith("_")
            and "=" not in part
            or part.endswith("._COPYING_")
            for part in self.file_name.split("/")
        )


def list_inbox(
    spark: SparkSession, inbox: str, dates: Iterable[date]
) -> list[DeliveredFile]:
    """List the files for ``dates``, including empty ones but excluding checksums and markers like ``_SUCCESS``."""
    if not folders.exists(spark, inbox):
        raise FileNotFoundError(f"there is no inbox at {inbox}")
    files = (
        (DeliveredFile(name, day, modified_at), size)
        for day in dates
        for name, size, modified_at in folders.list_files_recursive(
            spark, f"{inbox}/{day}"
        )
    )
    return [
        file
        for file, size in files
        if not (file.is_hidden and (not size or file.file_name.endswith(".crc")))
    ]


def read_inbox(spark: SparkSession, inbox: str, dates: Collection[date]) -> DataFrame:
    """Read all non-hidden files under ``<inbox>/<date>/`` as numbered lines.

    Files are scanned once, with large files split into blocks across tasks. Each line number is the
    position within its block plus the line count of preceding blocks, so lines are not shuffled or sorted.
    """
    raw_lines = spark.read.text(
        [f"{inbox}/{day}" for day in dates], recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        col("_metadata.file_modification_time").alias("received_at"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line"),
    )
    lines = materialize(raw_lines, "lines")
    blocks = lines.groupBy("path", "block").agg(
        count("*").alias("size"), F.max("read_order").alias("last")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("path").orderBy("block"))
    offsets = blocks.withColumn("offset", last_line_no - col("last"))
    # The path is a URI, so escape literal plus signs to keep them from being decoded as spaces.
    segments = split(
        url_decode(replace(parse_url("path", lit("PATH")), lit("+"), lit("%2B"))), "/"
    )
    date_index = folders.depth(spark, inbox) + 1
    block_metadata = offsets.withColumns(
        {
            "run_date": segments[date_index].cast("date"),
            "file_name": array_join(
                F.slice(segments, date_index + 2, F.size(segments)), "/"
            ),
        }
    )
    joined_df = salted_join(lines, block_metadata, ["path", "block"], counted_in="size")
    return joined_df.withColumn("line_no", col("read_order") + col("offset")).select(
        *DROP_LINE.names
    )
