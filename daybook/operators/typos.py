"""Link strings that differ by one insertion, deletion or substitution, without pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    get,
    left,
    lit,
    reverse,
    sequence,
    sha2,
    shiftright,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from daybook.runtime import core_count

_BLOCK_LENGTH = 128
# Wide enough that hash collisions are negligible.
_DIGEST_BITS = 224


def single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges ``a``, ``b`` that connect every ``node`` to those whose ``text`` is at edit distance 1.

    The texts must be distinct. Each gets one signature per position of a single-character wildcard,
    either replacing a character or inserted between two. Texts are one edit apart if and only if they
    share a signature. A signature has at most one text per possible character, and each is linked only
    to the smallest node, which is enough to connect them all.
    """
    text = col("text")
    wildcard_pos = col("hole")
    length = col("length")
    prefix_len = shiftright(wildcard_pos, 1)
    suffix_len = length - shiftright(wildcard_pos + 1, 1)
    pattern = concat_ws(
        ":",
        prefix_len,
        _prefix_digest("forwards", prefix_len),
        _prefix_digest("backwards", suffix_len),
    )
    # Signatures far outnumber texts, so repartition even a small table across all cores.
    signatures = (
        texts.repartition(core_count(texts.sparkSession), "node")
        .withColumns(
            {
                "forwards": _split_into_blocks(text),
                "backwards": _split_into_blocks(reverse(text)),
            }
        )
        .withColumn("length", F.length(text))
        .withColumn("hole", explode(sequence(lit(0), length * 2)))
        .select(
            col("node").alias("a"),
            unhex(sha2(pattern, _DIGEST_BITS)).alias("signature"),
        )
    )
    return signatures.select(
        "a", F.min("a").over(Window.partitionBy("signature")).alias("b")
    )


def _split_into_blocks(text: Column) -> Column:
    """Split the text into blocks, each paired with a digest of all preceding text."""

    def build_block(start: Column) -> Column:
        preceding_digest = when(
            start > 0, sha2(left(text, start), _DIGEST_BITS)
        ).otherwise("")
        block_text = substr(text, start + 1, lit(_BLOCK_LENGTH))
        return struct(preceding_digest.alias("earlier"), block_text.alias("own"))

    return transform(sequence(lit(0), F.length(text), lit(_BLOCK_LENGTH)), build_block)


def _prefix_digest(blocks_col: str, length: Column) -> Column:
    """Return a bounded-size fingerprint of a text's first ``length`` characters."""
    block = get(blocks_col, (length / _BLOCK_LENGTH).cast("int"))
    return concat(block["earlier"], left(block["own"], length % _BLOCK_LENGTH))
