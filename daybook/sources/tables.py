"""Read input tables from a data directory using explicit schemas.

Each table is stored as ``<name>.parquet``, either a file or a directory. A lake root is also a valid
data directory, so every query can run on the daily job's output.
"""

from pyspark.sql import DataFrame, SparkSession

from daybook import schemas
from daybook.channels import DROPS, ORDERS, Channel
from daybook.storage import folders
from daybook.storage.dated import DatePartitionedFolder
from daybook.storage.lake import Lake

INPUT_TABLES = {
    "raw_sales": schemas.LANDED_ORDER,
    "csv_drop": schemas.LANDED_CSV_DROP,
    "import_lines": schemas.IMPORT_LINE,
    "drop_lines": schemas.DROP_LINE,
    "txn_history": schemas.ARCHIVED_FACT,
    "task_attempts": schemas.TASK_ATTEMPT,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the ``INPUT_TABLES`` by name."""
    path = f"{data_dir}/{table_name}.parquet"
    if not folders.exists(spark, path):
        lake_folder = _get_input_folders(Lake(spark, data_dir)).get(table_name)
        if lake_folder and folders.exists(spark, f"{data_dir}/landing"):
            return lake_folder.read()
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(path)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact rows from all previous runs."""
    return read_table(spark, data_dir, "txn_history")


def read_channels(spark: SparkSession, data_dir: str) -> dict[Channel, DataFrame]:
    """Read each channel's landed rows, including their run dates."""
    return {
        ORDERS: read_table(spark, data_dir, "raw_sales"),
        DROPS: read_table(spark, data_dir, "csv_drop"),
    }


def _get_input_folders(lake: Lake) -> dict[str, DatePartitionedFolder]:
    return {
        "raw_sales": lake.landing[ORDERS],
        "csv_drop": lake.landing[DROPS],
        "import_lines": lake.text[ORDERS],
        "drop_lines": lake.text[DROPS],
        "txn_history": lake.fact,
    }
