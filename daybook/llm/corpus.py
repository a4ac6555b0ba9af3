"""Corpus table readers and document key helpers.

Operators read only ``doc_id`` and ``text``. Reports return only their own columns, and filters pack the
caller's columns into a struct, so extra input columns cannot collide with intermediate column names.

A document is identified by its id and text. Rows that match on both are duplicates and get the same result.
Rows with different texts are different documents, even if their ids are equal or null.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from daybook.functions.hashes import bit_mask
from daybook.runtime import repartition_small_input

KEY_TYPE = "struct<unnumbered: boolean, id: long, digest: long>"
# Caps the broadcast bitmap at this many rows of two longs, or 134 million bitmap bits.
BITMAP_WORDS = 1 << 21


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table from ``data_dir``."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return repartition_small_input(df) if table in ("documents", "pages") else df


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def document_key() -> Column:
    """Build the ``doc`` key column, which identifies a document and sorts by id with nulls last."""
    # The cast makes the fields nullable like those of a stored key, so that joins can reuse a partitioning.
    return (
        struct(isnull("doc_id"), "doc_id", xxhash64(text_or_empty()))
        .cast(KEY_TYPE)
        .alias("doc")
    )


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``doc`` key and non-null ``text``."""
    return docs.select(document_key(), text_or_empty().alias("text"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select each row's ``doc`` key and pack all its columns into the ``row`` struct."""
    return docs.select(document_key(), struct("*").alias("row"))


def prefilter_by_bitmap(keyed_docs: DataFrame, target_keys: DataFrame) -> DataFrame:
    """Keep the rows of ``keyed_docs`` whose ``doc`` may be in ``target_keys``, so a later join shuffles less.

    Each target key sets one bit in a size-bounded bitmap. The false positive rate rises as the bitmap fills.
    """
    key_hash = xxhash64("doc")
    word_index = pmod(shiftright(key_hash, 6), BITMAP_WORDS).alias("word")
    bitmap = target_keys.groupBy(word_index).agg(
        bit_or(bit_mask(key_hash)).alias("bits")
    )
    probed = keyed_docs.select("*", word_index).join(broadcast(bitmap), "word")
    return probed.filter(col("bits").bitwiseAND(bit_mask(key_hash)) != 0).select(
        *keyed_docs.columns
    )


def deduplicate_by_doc_key(keyed_docs: DataFrame) -> DataFrame:
    """Deterministically keep one row per ``doc``. Each task drops its local duplicates before the shuffle."""
    tiebreaker = (
        to_json(col("row").dropFields("text"))
        if "row" in keyed_docs.columns
        else col("doc")
    )
    ranked = keyed_docs.withColumn(
        "repeat", row_number().over(Window.partitionBy("doc").orderBy(tiebreaker))
    )
    return ranked.filter("repeat = 1").drop("repeat")


def join_results_to_docs(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` (one row per document) to each input row's ``doc_id`` without shuffling text.

    The join key is skewed only if the same row is duplicated many times. Nothing downstream depends on the
    join's partitioning, so adaptive query execution can split the skewed partition.
    """
    return (
        docs.select("doc_id", document_key()).join(results, "doc", "left").drop("doc")
    )
