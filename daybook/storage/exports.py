"""Export stage output as CSV with a header, for manual inspection and tools that cannot read Parquet."""

from collections.abc import Collection
from datetime import date

from daybook.storage.dated import DatePartitionedFolder, DatePartitioned


class CsvFolder(DatePartitionedFolder):
    """Date-partitioned CSV that round-trips losslessly: null is an empty field, and an empty string is ``""``."""

    file_format = "csv"
    file_options = {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "mode": "FAILFAST",
    }
    # Without a sentinel ``nullValue``, the reader would also parse ``""`` as null.
    read_options = {"nullValue": "\N{NULL}null\N{NULL}", "lineSep": "\n"}


def export_csv(table: DatePartitioned, dates: Collection[date], path: str) -> CsvFolder:
    """Overwrite the CSV partitions for ``dates`` under ``path`` with the table's rows, and return the folder."""
    csv_folder = CsvFolder(table.spark, path, table.schema, table.date_column)
    csv_folder.replace(table.read(dates), dates, cluster=False)
    return csv_folder
