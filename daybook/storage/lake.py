"""Data lake layout for the output of each stage of the daily job."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from daybook import schemas
from daybook.channels import CHANNELS
from daybook.runtime import scratch_folder
from daybook.schemas import LONG, STRING, build_schema
from daybook.storage.appended import AppendOnlyFolder
from daybook.storage.dated import DatePartitionedFolder


class Lake:
    """All data lake zones under one root. The first five attributes map each channel to a folder.

    Attributes:
        text: raw lines from file-based channels, as delivered.
        unreadable: lines that failed to parse, with their original text.
        landing: ingested rows before validation.
        quarantine: rejected rows with their reason; ``copies`` is the number of landed rows each represents.
        validated: valid rows for dates that passed the quality gate.
        receipts: a log of every CSV delivery, including superseded ones.
        fact: both channels in a unified schema, one row per sale and run date.
        by_region, by_region_product, top_products: the daily rollups.
        metrics: stage summaries from the latest run for each date.
        alerts: a log of every failure.
        zones: all date-partitioned folders, keyed by path relative to the root.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.zones: dict[str, DatePartitionedFolder] = {}
        self.text = {c: self._zone(f"text/{c.name}", c.line_schema) for c in CHANNELS}
        self.unreadable = {
            c: self._zone(
                f"unreadable/{c.name}", build_schema(c.line_schema, status=STRING)
            )
            for c in CHANNELS
        }
        self.landing = {c: self._zone(f"landing/{c.name}", c.schema) for c in CHANNELS}
        self.quarantine = {
            c: self._zone(
                f"quarantine/{c.name}",
                build_schema(c.schema, reject_reason=STRING, copies=LONG),
            )
            for c in CHANNELS
        }
        self.validated = {
            c: self._zone(f"validated/{c.name}", c.schema) for c in CHANNELS
        }
        self.receipts = self._zone("receipts", schemas.DELIVERY)
        self.fact = self._zone("fact", schemas.FACT)
        self.by_region = self._rollup("by_region", schemas.SALES_BY_REGION)
        self.by_region_product = self._rollup(
            "by_region_product", schemas.SALES_BY_REGION_PRODUCT
        )
        self.top_products = self._rollup("top_products", schemas.TOP_PRODUCTS)
        self.metrics = self._zone("metrics", schemas.METRIC)
        self.alerts = AppendOnlyFolder(spark, f"{self.root}/alerts", schemas.ALERT)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared scratch folder."""
        return cls(spark, scratch_folder(spark, "lake"))

    def _zone(
        self, name: str, schema: StructType, date_column: str = "run_date"
    ) -> DatePartitionedFolder:
        self.zones[name] = DatePartitionedFolder(
            self.spark, f"{self.root}/{name}", schema, date_column
        )
        return self.zones[name]

    def _rollup(self, name: str, schema: StructType) -> DatePartitionedFolder:
        return self._zone(f"rollups/{name}", schema, "txn_date")
