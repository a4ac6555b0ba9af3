"""Small synthetic text corpora for the tests."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "doc row size count score first line ids spans position words set item label kept".split()
# Null and empty texts, null ids, a duplicate row, an id with two texts, and characters of every UTF-8 length.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (None, "A text without an id."),
    (None, None),
    (9004, "The same row twice."),
    (9004, "The same row twice."),
    (9005, "One id with"),
    (9005, "two texts"),
    (-9006, "Ünï\x00cödé İß 日本語 𝒳 🙂   end"),
]


def make_words(seed: object, count: int) -> list[str]:
    """Generate ``count`` pseudo-random words. Different seeds rarely produce the same word."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_prose(seed: object, word_count: int = 40) -> str:
    """Generate a single line of sentences with up to ten words each."""
    words = make_words(seed, word_count)
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, word_count, 10)
    )


def make_corpus(
    spark: SparkSession, rows: Iterable, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Build a multi-partition corpus with conflicting column names. Rows without an id use their index."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    schema = pa.schema({id_col: pa.int64(), text_col: pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, pair)) for pair in pairs], schema
    )
    extra_columns = {name: lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def collect_by_id(df: DataFrame) -> dict:
    """Collect the rows of ``df`` into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def count_ids(rows: Iterable) -> Counter:
    """Count the occurrences of each id in the first column of ``rows``."""
    return Counter(row[0] for row in rows)
