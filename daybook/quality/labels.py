"""Detect spelling variants that split one region or product across several rollup rows."""

import unicodedata
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    pandas_udf,
    regexp_replace,
    struct,
    translate,
    trim,
)

from daybook.operators.components import connected_components
from daybook.operators.skew import salted_join
from daybook.operators.typos import single_edit_edges
from daybook.runtime import materialize
from daybook.sources.tables import read_history


def normalize_text(text: Column) -> Column:
    """Apply Unicode NFKC normalization, convert to lowercase, and collapse and trim whitespace."""

    @pandas_udf("string")
    def nfkc_lower(texts: pd.Series) -> pd.Series:
        return texts.astype(object).map(
            lambda value: unicodedata.normalize("NFKC", value).lower(), "ignore"
        )

    return trim(regexp_replace(nfkc_lower(text), "[ \t\n\r]+", " "))


def _most_frequent_spelling(col_name: str) -> Column:
    """Return the spelling with the highest row count, breaking ties by ascending code point order."""
    return F.min(struct(-col("row_count"), col_name))[col_name].alias("canonical")


def canonical_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map spellings that differ only in case, whitespace or Unicode form to the most frequent variant."""
    counts_df = (
        df.unpivot([], list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("row_count"))
    )
    spellings_df = materialize(
        counts_df.withColumn("normal_form", normalize_text(col("spelling"))), "labels"
    )
    join_keys = ["column_name", "normal_form"]
    canonical_df = spellings_df.groupBy(*join_keys).agg(
        _most_frequent_spelling("spelling")
    )
    return salted_join(spellings_df, canonical_df, join_keys).select(
        "column_name", "spelling", "normal_form", "row_count", "canonical"
    )


def typo_clusters(fact_df: DataFrame) -> DataFrame:
    """Cluster product names transitively linked by single edits, ignoring ASCII case."""
    names_df = materialize(
        fact_df.groupBy("product_name")
        .agg(count("*").alias("row_count"))
        .withColumn(
            "text", translate("product_name", ascii_uppercase, ascii_lowercase)
        ),
        "names",
    )
    indexed_df = (
        names_df.select("text")
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    nodes_df = materialize(indexed_df, "texts")
    clusters_df = nodes_df.join(
        connected_components(single_edit_edges(nodes_df)), "node", "left"
    ).select("text", coalesce("component", "node").alias("cluster"))
    members_df = materialize(salted_join(names_df, clusters_df, ["text"]), "members")
    cluster_stats_df = members_df.groupBy("cluster").agg(
        _most_frequent_spelling("product_name"),
        count("*").alias("cluster_names"),
        F.sum("row_count").alias("cluster_rows"),
    )
    return salted_join(members_df, cluster_stats_df, ["cluster"]).select(
        "product_name", "row_count", "canonical", "cluster_names", "cluster_rows"
    )


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each region and product spelling in the sales history to its canonical label."""
    return canonical_spellings(
        read_history(spark, data_dir), ["region", "product_name"]
    )


def product_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product name in the sales history to the canonical name of its typo cluster."""
    return typo_clusters(read_history(spark, data_dir))
