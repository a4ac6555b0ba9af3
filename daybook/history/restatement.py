"""A rollup by sale date and region that is restated for late-arriving and amended sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    isnotnull,
    isnull,
    struct,
)

from daybook.days import latest_run_date
from daybook.operators.rollups import as_report, roll_up, daily_totals
from daybook.operators.versions import SALE_KEY, current_sales
from daybook.runtime import (
    conform_to_schema,
    core_count,
    empty_frame,
    materialize,
    scratch_folder,
    union_all,
)
from daybook.schemas import SALES_BY_REGION, DATE, LONG, PRICE, STRING, build_schema
from daybook.sources.tables import read_history
from daybook.storage import folders
from daybook.storage.dated import repartition_by_date
from daybook.storage.keyed import KeyedFolder

# Affected dates are broadcast to avoid aggregating the rest. Sale dates are not validated, so cap the count.
MAX_BROADCAST_DATES = 1_000_000

_SALE_SCHEMA = build_schema(
    txn_id=STRING,
    source_channel=STRING,
    run_date=DATE,
    txn_date=DATE,
    region=STRING,
    quantity=LONG,
    unit_price=PRICE,
)


class SaleDateRollup:
    """Maintains current sales totals per sale date and region, and tracks sales with no date.

    Current sales are stored alongside the totals, bucketed by sale key, so a run can look up the rows it
    replaces without shuffling the rest. Sale dates are unbounded, so they are never collected into Python lists.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._totals_path = f"{path}/by_sale_date"
        self._sales = KeyedFolder(
            spark, f"{path}/sales", _SALE_SCHEMA, SALE_KEY, bucketed=True
        )
        self._ever_undated = KeyedFolder(
            spark, f"{path}/undated", _SALE_SCHEMA, SALE_KEY
        )
        self._pending = KeyedFolder(
            spark, f"{path}/pending", build_schema(txn_date=DATE), ("txn_date",)
        )

    def totals(self) -> DataFrame:
        """Return one row for each sale date and region that has current sales."""
        if not folders.exists(self._spark, self._totals_path):
            return empty_frame(self._spark, SALES_BY_REGION)
        return (
            self._spark.read.schema(SALES_BY_REGION)
            .parquet(self._totals_path)
            .filter("total_transactions > 0")
        )

    def undated(self) -> DataFrame:
        """Return the current sales with a null sale date, which are excluded from the totals."""
        return self._ever_undated.read().filter(isnull("txn_date"))

    def rebuild(self, fact: DataFrame) -> None:
        """Recompute the totals for all sale dates from ``fact``."""
        self._sales.reset(conform_to_schema(fact, _SALE_SCHEMA), latest_by="run_date")
        sales = self._sales.read()
        self._ever_undated.reset(sales.filter(isnull("txn_date")))
        self._replace(
            daily_totals(sales, "region", dated_by="txn_date"),
            self.totals().select("txn_date"),
        )

    def apply_run(self, batch: DataFrame) -> DataFrame:
        """Upsert the fact rows in ``batch``, then restate and return the sale dates that gain or lose sales.

        Runs can be applied repeatedly and in any order. Affected dates are saved before any sale changes, and
        their totals are recomputed rather than adjusted, so the next call recovers from an interrupted one.
        """
        join_keys = list(SALE_KEY)
        incoming = materialize(
            current_sales(conform_to_schema(batch, _SALE_SCHEMA)), "arrived"
        )
        stored = self._sales.lookup(incoming).select(
            *join_keys, struct("run_date", "txn_date").alias("stored")
        )
        should_upsert = isnull("stored") | (col("run_date") >= col("stored.run_date"))
        changes = materialize(
            incoming.join(stored, join_keys, "left").filter(should_upsert), "changes"
        )

        changed_dates = changes.select(
            explode(array("txn_date", "stored.txn_date")).alias("txn_date")
        )
        self._pending.reset(
            changed_dates.unionByName(self._pending.read()).dropna().distinct()
        )
        affected_dates = self._pending.read()
        was_undated = isnotnull("stored") & isnull("stored.txn_date")
        self._ever_undated.upsert(changes.filter(isnull("txn_date") | was_undated))
        self._sales.upsert(changes)

        sales = self._sales.read()
        if affected_dates.count() <= MAX_BROADCAST_DATES:
            sales = sales.join(broadcast(affected_dates), "txn_date", "left_semi")
        self._replace(
            daily_totals(sales, "region", dated_by="txn_date").join(
                affected_dates, "txn_date"
            ),
            affected_dates,
        )
        self._pending.reset(affected_dates.limit(0))
        return affected_dates

    def _replace(self, totals: DataFrame, stale_dates: DataFrame) -> None:
        """Overwrite the date partitions in ``totals``. Placeholder rows force an overwrite of ``stale_dates`` too."""
        rollup = roll_up(
            union_all([totals, stale_dates]).filter(isnotnull("txn_date")), "region"
        )
        staged = materialize(conform_to_schema(rollup, SALES_BY_REGION), "totals")
        writer = repartition_by_date(staged, "txn_date", core_count(self._spark)).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._totals_path, "overwrite", "txn_date"
        )


def sale_date_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sale date rollup from earlier runs, apply the latest run incrementally, and return the totals."""
    history = read_history(spark, data_dir)
    latest_date = latest_run_date(history)
    rollup = SaleDateRollup(spark, scratch_folder(spark, "restated"))
    rollup.rebuild(history.filter(col("run_date") < latest_date))
    rollup.apply_run(history.filter(col("run_date") == latest_date))
    return as_report(rollup.totals())
