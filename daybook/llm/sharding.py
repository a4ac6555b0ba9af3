"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

Every shard has many virtual nodes on a hash ring. Keys are assigned in ring order, each to the first node
clockwise whose shard has spare capacity. All keys between two nodes probe the same nodes in the same order,
so the assignment depends only on their count. Spark counts and ranks the keys; only the counts, one per
virtual node, are collected to the driver.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    pandas_udf,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from daybook.llm.corpus import read_corpus_table, text_or_empty
from daybook.llm.words import splitmix64
from daybook.operators.ranking import number_rows


class HashRing:
    """A consistent hash ring: sorted virtual node positions (``points``) and their shard ids (``owners``)."""

    def __init__(self, num_shards: int, virtual_nodes: int = 512):
        if num_shards < 1 or virtual_nodes < 1:
            raise ValueError("a ring needs at least one shard with one virtual node")
        self.shards = num_shards
        owners, replicas = np.divmod(
            np.arange(num_shards * virtual_nodes), virtual_nodes
        )
        points = splitmix64((owners << 32 | replicas).astype(np.uint64)).view(np.int64)
        order = np.argsort(points)
        self.points = points[order]
        self.owners = owners[order]

    def capacities(self, num_rows: int, slack: float) -> list[int]:
        """Return each shard's maximum row count. Without slack, these sum to exactly ``num_rows``."""
        if slack:
            return [math.ceil(num_rows * (1 + slack) / self.shards)] * self.shards
        return [
            num_rows // self.shards + (shard < num_rows % self.shards)
            for shard in range(self.shards)
        ]

    def stretches(
        self, key_counts: list[int], slack: float
    ) -> Iterator[tuple[int, int, int]]:
        """Assign each node's keys to shards, yielding (first rank, shard, first slot) per range of ranks."""
        capacities = self.capacities(sum(key_counts), slack)
        loads = [0] * self.shards
        rank = node = 0
        for primary_node, pending in enumerate(key_counts):
            # Full shards stay full, so nodes skipped by earlier keys need not be probed again.
            node = max(node, primary_node)
            while pending:
                shard = int(self.owners[node % len(self.owners)])
                assigned = min(pending, capacities[shard] - loads[shard])
                if assigned:
                    yield rank, shard, loads[shard]
                    rank, pending, loads[shard] = (
                        rank + assigned,
                        pending - assigned,
                        loads[shard] + assigned,
                    )
                else:
                    node += 1


def assign_shards(
    df: DataFrame, key: str, ring: HashRing, slack: float = 0.0
) -> DataFrame:
    """Add a ``shard`` column and a ``slot`` column, the consecutive zero-based row index within the shard.

    No shard exceeds the mean row count by more than the fraction ``slack``; with no slack, the counts differ
    by at most one. More slack moves fewer rows when a shard is added.

    Null is treated like any other key. Rows with the same key are ordered by content hash, get one slot each
    and overflow like other rows, so a hot key skews neither shards nor tasks. Existing ``shard`` and ``slot``
    columns are replaced. Empty input gives empty output.
    """
    if slack < 0:
        raise ValueError("slack cannot be negative")
    hashed = df.select(
        xxhash64(key).alias("point"),
        xxhash64(to_json(struct("*"))).alias("content"),
        spark_partition_id().alias("origin"),
        struct("*").alias("row"),
    )
    ranked = number_rows(hashed, [], ["point", "content", "origin"], "number")

    counts = (
        ranked.groupBy(_next_node(df.sparkSession, ring, "point").alias("node"))
        .count()
        .toArrow()
    )
    key_counts = np.zeros(len(ring.points) + 1, np.int64)
    key_counts[counts["node"].to_numpy()] = counts["count"].to_numpy()
    rank_ranges = np.array(
        list(ring.stretches(key_counts.tolist(), slack)), np.int64
    ).reshape(-1, 3)

    assigned = ranked.withColumn(
        "seat", _shard_and_slot(df.sparkSession, rank_ranges, col("number") - 1)
    )
    output_row = (
        col("row")
        .withField("shard", col("seat.shard"))
        .withField("slot", col("seat.slot"))
    )
    return assigned.select(output_row.alias("row")).select("row.*")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as a new Parquet dataset partitioned by shard. Each file holds
    consecutive slots, and many tasks write each shard."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, using eight shards balanced by row count."""
    encoded = text_or_empty().cast("binary")
    manifest = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (length(encoded).cast("long") + 1).alias("size"),
        crc32(encoded).alias("text_crc32"),
    )
    return assign_shards(manifest, "doc_id", HashRing(8)).select(
        *manifest.columns,
        lit("rows").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def _next_node(spark: SparkSession, ring: HashRing, point_col: str) -> Column:
    """Return the index of the first node at or after ``point_col``. One past the end means a wrap to node 0."""
    broadcast_points = spark.sparkContext.broadcast(ring.points)

    @pandas_udf("long")
    def find_next_node(key_hashes: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(broadcast_points.value, key_hashes))

    return find_next_node(point_col)


def _shard_and_slot(
    spark: SparkSession, rank_ranges: np.ndarray, rank: Column
) -> Column:
    """Look up the shard and slot of ``rank``. There is at most one range per node plus one per shard."""
    broadcast_ranges = spark.sparkContext.broadcast(rank_ranges.T.copy())

    @pandas_udf("shard int, slot long")
    def lookup_assignment(ranks: pd.Series) -> pd.DataFrame:
        first_ranks, shards, first_slots = broadcast_ranges.value
        range_idx = np.searchsorted(first_ranks, ranks, side="right") - 1
        slots = first_slots[range_idx] + ranks.to_numpy() - first_ranks[range_idx]
        return pd.DataFrame(
            {"shard": shards[range_idx].astype(np.int32), "slot": slots}
        )

    return lookup_assignment(rank)
