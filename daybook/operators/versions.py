"""Select the latest version of a record that was delivered multiple times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from daybook.operators.ranking import top_rows

# Business key of a sale. The same id in two channels identifies two different sales.
SALE_KEY = ("txn_id", "source_channel")


def latest_rows(rows: DataFrame, key: Sequence[str], version_col: str) -> DataFrame:
    """Return each key's row with the greatest ``version_col``, which must be unique within a key."""
    return top_rows(rows, key, [desc(version_col)], 1, "_age").drop("_age")


def current_sales(fact: DataFrame) -> DataFrame:
    """Return the latest version of each sale by run date."""
    return latest_rows(fact, SALE_KEY, "run_date")
