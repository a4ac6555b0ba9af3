"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # In Spark 4.1, a union can violate its reported output partitioning when an upstream shuffle is reused.
    "spark.sql.unionOutputPartitioning": "false",
    # Spark would otherwise start one listing task per date partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # A daily run generates more classes than the default codegen cache limit of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "daybook", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Config precedence is ``overrides``, then ``spark-submit``, then defaults."""
    conf = SparkConf()
    for key, value in DEFAULT_SPARK_CONF.items():
        conf.setIfMissing(key, value)
    conf.setAll(list((overrides or {}).items()))
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()
