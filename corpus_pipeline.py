"""Corpus preprocessing: toxicity filtering, line and near-duplicate removal, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables.
All stages except the last preserve their input columns, including extra ones. Rows with null or empty text or
a null id pass through every stage and produce no tokens. Duplicate rows are retained until the near-duplicate
stage, which keeps one copy. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from daybook.llm.corpus import read_corpus_table
from daybook.llm.decontamination import drop_contaminated
from daybook.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from daybook.llm.line_dedup import drop_common_blocks
from daybook.llm.piece_encoding import PieceCodec
from daybook.llm.toxicity import drop_toxic, fit_toxicity, training_labels
from daybook.runtime import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    return drop_toxic(
        docs,
        fit_toxicity(read_corpus_table(spark, sf_dir), training_labels(spark, sf_dir)),
    )


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line blocks seen in an earlier document, drop documents left blank, and recompute ``n_chars``."""
    cleaned = drop_common_blocks(docs)
    return (
        cleaned.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 80% on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(n=5, min_pct=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with a round-trip check that they decode to the original text."""
    return PieceCodec(spark).round_trips(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_duplicate_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
