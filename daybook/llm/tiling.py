"""Candidate generation and work partitioning for a set similarity join.

Linked sets share an n-gram in their prefixes. Sets are grouped by anchor, the lowest node id that they share
a prefix n-gram with, and each group is hash-partitioned into blocks of bounded size. A tile is a pair of
blocks that the prefix filter cannot prune, so a large group of near-duplicates becomes many small tiles.

Both joins expect materialized ``nodes``, as ``fragment_overlaps.tile_links`` does.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)

from daybook.llm.fragment_overlaps import tile_links
from daybook.operators.components import connected_components
from daybook.operators.skew import salted_join
from daybook.runtime import materialize

GRAMS_PER_BLOCK = 1 << 19
# For anchor groups of up to this many blocks, a full comparison is faster than running a trial pass first.
FEW_BLOCKS = 4
TRIAL_SALTS = (1, 2)
NO_COMPONENT = -1


def find_components_with_link_counts(
    nodes: DataFrame, min_pct: int, sets_per_block: int
) -> DataFrame:
    """Return the ``component`` of each linked ``node``, and the total weight of its neighbours as ``links``.

    Counting requires every link, so the cost is quadratic in the size of a fully connected group.
    """
    prefix_ranks = _explode_prefix_ranks(
        _with_block_counts(_assign_anchors(nodes, min_pct), sets_per_block)
    )
    links = _compute_links(nodes, _all_candidates(prefix_ranks), min_pct)
    return (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(_components_from_links(links), "node")
    )


def find_node_components(
    nodes: DataFrame, min_pct: int, sets_per_block: int
) -> DataFrame:
    """Return the ``component`` of each linked ``node``, at linear cost for a fully connected group.

    A trial pass compares large anchor groups within their blocks only. Further links inside a resulting
    component (the ``camp`` column) are redundant. All other candidate pairs are then compared, so the
    components match those of ``find_components_with_link_counts``.
    """
    anchored = _assign_anchors(nodes, min_pct)
    groups = _with_block_counts(anchored, sets_per_block)
    large_groups = groups.filter(col("blocks") > FEW_BLOCKS)
    if large_groups.isEmpty():
        return _components_from_links(
            _compute_links(
                nodes, _all_candidates(_explode_prefix_ranks(groups)), min_pct
            )
        )

    trial_roots = _large_component_roots(
        _compute_links(nodes, _trial_candidates(large_groups), min_pct), sets_per_block
    )
    # Give each large component its own blocks, using a synthetic anchor that cannot collide with a node id.
    regrouped = anchored.join(trial_roots, "node", "left").withColumns(
        {
            "anchor": coalesce(bitwise_not("root"), "anchor"),
            "camp": coalesce("root", lit(NO_COMPONENT)),
        }
    )
    links = _compute_links(
        nodes,
        _cross_component_candidates(
            _explode_prefix_ranks(_with_block_counts(regrouped, sets_per_block), "camp")
        ),
        min_pct,
    )
    return _components_from_links(links.select("node", "root").unionByName(trial_roots))


def _assign_anchors(nodes: DataFrame, min_pct: int) -> DataFrame:
    """For each node with candidates, return its ``anchor`` and the ``prefix`` ranks it shares with other nodes."""
    prefix_length = size("ranks") - ceil(col("size") * min_pct / 100) + 1
    prefixes = nodes.select(
        "node",
        "size",
        explode(F.slice("ranks", 1, prefix_length.cast("int"))).alias("rank"),
    )
    rank_stats = prefixes.groupBy("rank").agg(
        count("*").alias("holders"), F.min("node").alias("first")
    )
    return materialize(
        salted_join(
            prefixes, rank_stats.filter("holders > 1"), ["rank"], counted_in="holders"
        )
        .groupBy("node", "size")
        .agg(F.min("first").alias("anchor"), collect_list("rank").alias("prefix")),
        "anchored_sets",
    )


def _with_block_counts(anchored: DataFrame, sets_per_block: int) -> DataFrame:
    """Add the number of ``blocks`` required by each node's anchor group."""
    num_blocks = ceil(
        greatest(count("*") / sets_per_block, F.sum("size") / GRAMS_PER_BLOCK)
    )
    group_sizes = anchored.groupBy("anchor").agg(
        count("*").alias("crowd"), num_blocks.alias("blocks")
    )
    return salted_join(anchored, group_sizes, ["anchor"], counted_in="crowd")


def _block_id(*salts: Column) -> Column:
    return xxhash64("anchor", *salts, pmod(xxhash64("node", *salts), "blocks"))


def _explode_prefix_ranks(groups: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per node and prefix ``rank``, with the node's ``block``."""
    blocked = materialize(
        groups.select("node", _block_id().alias("block"), "prefix", *keep_cols),
        "blocked_sets",
    )
    return blocked.select("node", "block", explode("prefix").alias("rank"), *keep_cols)


def _all_candidates(prefix_ranks: DataFrame) -> DataFrame:
    """Pair each node with every block (``other``) that shares one of its prefix ranks, including its own."""
    return salted_join(
        prefix_ranks,
        prefix_ranks.select("rank", col("block").alias("other")).distinct(),
        ["rank"],
    )


def _trial_candidates(groups: DataFrame) -> DataFrame:
    """Pair each node with its own block under each salt. Blocks overlap across salts, which connects them."""
    block = explode(array(*(_block_id(lit(salt)) for salt in TRIAL_SALTS)))
    return groups.select("node", block.alias("block")).withColumn("other", col("block"))


def _cross_component_candidates(prefix_ranks: DataFrame) -> DataFrame:
    """Like ``_all_candidates``, but never pair a node with the blocks of its own trial component."""
    block_index = prefix_ranks.select(
        "rank", col("camp").alias("other_camp"), col("block").alias("other")
    )
    block_index = materialize(block_index.distinct(), "prefix_places")
    components = block_index.select("rank", col("other_camp").alias("camp")).distinct()
    is_candidate = (col("camp") != col("other_camp")) | (col("camp") == NO_COMPONENT)
    return salted_join(
        prefix_ranks,
        salted_join(block_index, components, ["rank"]).filter(is_candidate),
        ["rank", "camp"],
    )


def _compute_links(nodes: DataFrame, candidates: DataFrame, min_pct: int) -> DataFrame:
    tile = (
        least("block", "other").alias("left"),
        greatest("block", "other").alias("right"),
    )
    return materialize(
        tile_links(
            nodes, candidates.select("node", "block", *tile).distinct(), min_pct
        ),
        "links",
    )


def _components_from_links(links: DataFrame) -> DataFrame:
    return connected_components(
        links.select(col("node").alias("a"), col("root").alias("b"))
    )


def _large_component_roots(links: DataFrame, sets_per_block: int) -> DataFrame:
    """Return the ``root`` of each ``node`` whose component fills a block. Smaller components share blocks."""
    members = _components_from_links(links).withColumnRenamed("component", "root")
    large_roots = members.groupBy("root").count().filter(col("count") >= sets_per_block)
    return materialize(
        salted_join(members, large_roots, ["root"], counted_in="count").select(
            "node", "root"
        ),
        "camps",
    )
