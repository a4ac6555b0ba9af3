"""Bloom filter of loaded sale keys, so that only likely re-imports need an exact lookup."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from daybook.functions.hashes import bit_mask
from daybook.operators.screening import is_missing
from daybook.operators.versions import SALE_KEY
from daybook.runtime import scratch_folder, write_table, union_all
from daybook.schemas import LONG, build_schema
from daybook.sources.tables import read_channels, read_history

# A key sets one bit in each 64-bit word of its block. With 36 keys per block (under two bytes
# per key), the false positive rate is about 0.2%.
_WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))
_KEYS_PER_BLOCK = 36
_SCHEMA = build_schema(block=LONG, blocks=LONG, **dict.fromkeys(_WORD_COLUMNS, LONG))


def _block_index(num_blocks: int) -> Column:
    return pmod(xxhash64(*SALE_KEY), lit(num_blocks)).alias("block")


def _bit_masks() -> dict[str, Column]:
    key_hash = xxhash64(lit("bits"), *SALE_KEY)
    return {
        word: bit_mask(shiftright(key_hash, 6 * index))
        for index, word in enumerate(_WORD_COLUMNS)
    }


class LoadedKeyBloomFilter:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007), stored as one table row per block.

    It is built by an aggregation and probed by a join, so it never has to fit on a single machine.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._blocks_path = f"{path}/blocks"

    def build(self, fact_df: DataFrame) -> None:
        """Rebuild the filter from the sale keys in ``fact_df``, sized by their estimated cardinality."""
        num_keys = fact_df.agg(
            hll_sketch_estimate(hll_sketch_agg(xxhash64(*SALE_KEY)))
        ).first()[0]
        num_blocks = math.ceil(num_keys / _KEYS_PER_BLOCK) or 1
        word_aggs = (bit_or(mask).alias(word) for word, mask in _bit_masks().items())
        num_blocks_col = lit(num_blocks).cast("long").alias("blocks")
        write_table(
            fact_df.groupBy(_block_index(num_blocks)).agg(num_blocks_col, *word_aggs),
            self._blocks_path,
        )

    def screen(self, keys_df: DataFrame) -> DataFrame:
        """Return each distinct key with a ``maybe_loaded`` flag, which has no false negatives."""
        blocks_df = self.spark.read.schema(_SCHEMA).parquet(self._blocks_path)
        size_row = blocks_df.select("blocks").first()
        probes_df = (
            keys_df.select(*SALE_KEY)
            .distinct()
            .select("*", _block_index(size_row[0] if size_row else 1))
        )
        all_bits_set = reduce(
            and_,
            (col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks().items()),
        )
        return probes_df.join(blocks_df, "block", "left").select(
            "source_channel",
            "txn_id",
            coalesce(all_bits_set, lit(False)).alias("maybe_loaded"),
        )


def approx_reimport_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming IDs against a Bloom filter built from the transaction history."""
    bloom_filter = LoadedKeyBloomFilter(spark, scratch_folder(spark, "loaded_keys"))
    bloom_filter.build(read_history(spark, data_dir))
    incoming_df = union_all(
        df.filter(~is_missing(channel, channel.key)).select(
            col(channel.key).cast("string").alias("txn_id"),
            lit(channel.name).alias("source_channel"),
        )
        for channel, df in read_channels(spark, data_dir).items()
    )
    return bloom_filter.screen(incoming_df)
