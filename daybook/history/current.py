"""Deduplicate and upsert redelivered sales to maintain one current row per sale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, max_by, struct, when

from daybook.operators.unify import build_validated_fact
from daybook.operators.versions import SALE_KEY
from daybook.runtime import scratch_folder
from daybook.schemas import FACT, STRING, build_schema
from daybook.sources.tables import read_channels, read_history
from daybook.storage.keyed import KeyedFolder


class CurrentSales:
    """A stored table of current sales. ``outcome`` records how a row changed since the initial load."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedFolder(
            spark, path, build_schema(FACT, outcome=STRING), SALE_KEY, bucketed=True
        )

    def read(self) -> DataFrame:
        """Return the current row for each sale."""
        return self._table.read()

    def start_from(self, history: DataFrame) -> None:
        """Initialize the table with the latest row for each sale in ``history``."""
        self._table.reset(
            history.withColumn("outcome", lit("kept")), latest_by="run_date"
        )

    def merge(self, fact: DataFrame) -> None:
        """Upsert whole rows, unless the stored row has a later run date.

        Only incoming rows are shuffled, once, and only inserts and updates are written. Runs can be merged
        repeatedly and in any order.
        """
        in_initial_load = col("stored.outcome") != "inserted"
        upserts = (
            self._table.with_stored(fact, ["run_date", "outcome"], latest_by="run_date")
            .filter(
                isnull("stored.run_date") | (col("run_date") >= col("stored.run_date"))
            )
            .withColumn(
                "outcome", when(in_initial_load, "updated").otherwise("inserted")
            )
        )
        self._table.upsert(upserts)


def get_latest_deliveries(fact: DataFrame) -> DataFrame:
    """Return the latest row for each sale, with its first run date and delivery count."""
    values = struct(*(name for name in fact.columns if name not in SALE_KEY))
    return (
        fact.groupBy(*SALE_KEY)
        .agg(
            max_by(values, "run_date").alias("latest"),
            F.min("run_date").alias("first_run_date"),
            count("*").alias("deliveries"),
        )
        .select("*", "latest.*")
        .select(*fact.columns, "first_run_date", "deliveries")
    )


def dedup_redelivered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reimported and redelivered sales in the history, keeping the latest row per sale."""
    return get_latest_deliveries(read_history(spark, data_dir))


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load current sales from the history, upsert new runs that pass the quality gate, and return the table."""
    sales = CurrentSales(spark, scratch_folder(spark, "current_sales"))
    sales.start_from(read_history(spark, data_dir))
    sales.merge(build_validated_fact(read_channels(spark, data_dir)))
    return sales.read()
