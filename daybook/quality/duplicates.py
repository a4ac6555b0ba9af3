"""Detection of duplicate sales within and across channels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit

from daybook.channels import CHANNELS, Channel
from daybook.functions.money import sale_value
from daybook.operators.screening import ChannelValidation
from daybook.operators.unify import build_validated_fact
from daybook.operators.versions import SALE_KEY
from daybook.runtime import union_all
from daybook.sources.tables import read_channels

_PURCHASE_KEY = [
    "customer_id",
    "product_name",
    "region",
    "quantity",
    "unit_price",
    "txn_date",
]


def duplicated_ids(df: DataFrame, channel: Channel) -> DataFrame:
    """Return ids duplicated among a date's complete rows, with counts of ``copies`` and distinct ``versions``."""
    duplicates_df = ChannelValidation(df, channel).ids.repeated
    return (
        duplicates_df.groupBy(*channel.schema.names)
        .count()
        .groupBy("run_date", channel.key)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("versions"))
        .select(
            "run_date",
            lit(channel.name).alias("source_channel"),
            col(channel.key).cast("string").alias("txn_id"),
            "copies",
            "versions",
        )
    )


def find_cross_channel_duplicates(fact_df: DataFrame) -> DataFrame:
    """Return purchases that appear with identical values in every channel, and the double-counted revenue."""
    channel_counts = {
        f"{c.name}_sales": count_if(col("source_channel") == c.name) for c in CHANNELS
    }
    duplicate_count = least(*channel_counts)
    return (
        fact_df.select(*_PURCHASE_KEY, *SALE_KEY)
        .distinct()
        .groupBy(*_PURCHASE_KEY)
        .agg(*(count.alias(name) for name, count in channel_counts.items()))
        .filter(duplicate_count > 0)
        .dropna()
        .withColumn("doubled_revenue", (sale_value() * duplicate_count).cast("double"))
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids for both channels. One version indicates a harmless retry; several, a conflict."""
    channel_dfs = read_channels(spark, data_dir)
    return union_all(duplicated_ids(df, channel) for channel, df in channel_dfs.items())


def cross_channel_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely cross-channel duplicates among validated sales, which per-channel id checks cannot detect."""
    return find_cross_channel_duplicates(
        build_validated_fact(read_channels(spark, data_dir))
    )
