"""Set overlaps by vertical partitioning (Rong, Lin, Silva, Wang, Lu and Du, ICDE 2017).

The global order of n-grams is cut into fragments, and with it every set into segments. Each fragment's
share of an overlap is counted apart from the others, and the shares are summed for each pair.

Sets are also dealt horizontally into tiles of two bounded blocks, and the unit of work is one fragment of one
tile. Pairs never become rows: a tile gives one row for each of its linked sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    percentile_approx,
    posexplode,
    size,
    struct,
)

from daybook.llm.batches import (
    Columns,
    from_list_array,
    map_slices,
    offsets_to_parent_indices,
)

NUM_FRAGMENTS = 8
MATRIX_COLUMNS = 4096
PARTIAL_FIELDS = {
    "nodes": "long",
    "sizes": "long",
    "weights": "long",
    "ones": "short",
    "others": "short",
    "overlaps": "int",
}


def tile_links(nodes: DataFrame, seats: DataFrame, min_pct: int) -> DataFrame:
    """The links with a Jaccard similarity of at least ``min_pct`` percent among stored ``nodes``.

    Each ``node`` has a set's ``size``, a ``weight``, and the sorted ``ranks`` in the global order of those
    n-grams that it may share. ``seats`` has a node's ``block`` for each tile, from block ``left`` to block
    ``right``, that it takes part in.

    For each tile in which a node has links the result has a row with the total weight of its partners there,
    ``links``, and a ``root`` that it has in common with all nodes that it reaches there. A link is counted
    only in the tile of its two blocks.
    """
    segments = _split_into_segments(nodes.join(seats, "node"), _compute_pivots(nodes))
    partial = map_slices(
        segments.groupBy("left", "right", "fragment").agg(
            collect_list("segment").alias("segments")
        ),
        lambda cells: _compute_partial_overlaps(cells, min_pct),
        "left long, right long, "
        + ", ".join(f"{name} array<{of}>" for name, of in PARTIAL_FIELDS.items()),
    )
    tiles = (
        partial.filter(size("overlaps") > 0)
        .groupBy("left", "right")
        .agg(collect_list(struct(*PARTIAL_FIELDS)).alias("parts"))
    )
    return map_slices(
        tiles,
        lambda rows: _aggregate_links(rows, min_pct),
        "node long, root long, links long",
    )


def is_similar(overlap, one_size, other_size, min_pct: int):
    """Whether two sets link, in whole numbers. It takes arrays and columns alike."""
    return 100 * overlap >= min_pct * (one_size + other_size - overlap)


def _compute_pivots(nodes: DataFrame) -> list[int]:
    """The borders of fragments that hold about equally many n-grams of all sets."""
    shares = [number / NUM_FRAGMENTS for number in range(1, NUM_FRAGMENTS)]
    inner = nodes.select(explode("ranks").alias("rank")).select(
        percentile_approx("rank", shares, 100)
    )
    return [0, *sorted(set(inner.first()[0] or ())), np.iinfo(np.int64).max]


def _split_into_segments(seated: DataFrame, pivots: list[int]) -> DataFrame:
    def between(low: int, high: int):
        return F.filter("ranks", lambda rank: (rank > low) & (rank <= high))

    cut = seated.select(
        "*",
        posexplode(array(*map(between, pivots, pivots[1:]))).alias("fragment", "part"),
    )
    segment = struct(
        *("node", "size", "weight", "part"),
        (size("ranks") - size("part")).alias("elsewhere"),
        (col("block") == col("left")).alias("is_left"),
    )
    return cut.filter(size("part") > 0).select(
        "left", "right", "fragment", segment.alias("segment")
    )


def _compute_partial_overlaps(cells: pa.RecordBatch, min_pct: int) -> Columns:
    one_block = cells["left"].to_numpy() == cells["right"].to_numpy()
    parts = [
        _count_cell_overlaps(cell.values, alone, min_pct)
        for cell, alone in zip(cells["segments"], one_block)
    ]
    return {
        "left": cells["left"],
        "right": cells["right"],
        **dict(zip(PARTIAL_FIELDS, zip(*parts))),
    }


def _count_cell_overlaps(
    segments: pa.StructArray, one_block: bool, min_pct: int
) -> tuple[np.ndarray, ...]:
    """One fragment's overlaps, for the pairs that could link if all their other n-grams were common."""
    nodes, sizes, weights, elsewhere, is_left = (
        segments.field(name).to_numpy(zero_copy_only=False)
        for name in ("node", "size", "weight", "elsewhere", "is_left")
    )
    common = sum(
        matrix @ matrix.T for matrix in _incidence_matrices(segments.field("part"))
    ).astype(np.int32)
    wanted = nodes[:, None] < nodes if one_block else is_left[:, None] & ~is_left
    ones, others = np.nonzero(wanted & (common > 0))
    overlaps = common[ones, others]
    at_most = overlaps.astype(np.int64) + np.minimum(elsewhere[ones], elsewhere[others])
    alive = is_similar(at_most, sizes[ones], sizes[others], min_pct)
    return (
        nodes,
        sizes,
        weights,
        ones[alive].astype(np.int16),
        others[alive].astype(np.int16),
        overlaps[alive],
    )


def _incidence_matrices(parts: pa.ListArray) -> Iterator[np.ndarray]:
    """Which segment has which n-gram, as matrices of bounded width."""
    ranks, offsets = from_list_array(parts)
    order = np.argsort(ranks)
    rows = offsets_to_parent_indices(offsets)[order]
    columns = np.cumsum(np.diff(ranks[order], prepend=ranks.min()) > 0)
    for first in range(0, columns[-1] + 1, MATRIX_COLUMNS):
        begin, end = np.searchsorted(columns, (first, first + MATRIX_COLUMNS))
        matrix = np.zeros((len(parts), columns[end - 1] - first + 1))
        matrix[rows[begin:end], columns[begin:end] - first] = 1
        yield matrix


def _aggregate_links(tiles: pa.RecordBatch, min_pct: int) -> Columns:
    found = [_aggregate_tile_links(parts.values, min_pct) for parts in tiles["parts"]]
    return dict(zip(("node", "root", "links"), map(np.concatenate, zip(*found))))


def _aggregate_tile_links(
    parts: pa.StructArray, min_pct: int
) -> tuple[np.ndarray, ...]:
    """Sum a tile's partial overlaps for each pair, and reduce its links to a row for each node."""
    (
        (listed, node_offsets),
        (sizes, _),
        (weights, _),
        (ones, pair_offsets),
        (others, _),
        (overlaps, _),
    ) = (from_list_array(parts.field(name)) for name in PARTIAL_FIELDS)
    nodes, firsts, numbers = np.unique(listed, return_index=True, return_inverse=True)
    shift = node_offsets[offsets_to_parent_indices(pair_offsets)]
    common = np.zeros((len(nodes), len(nodes)), np.int64)
    np.add.at(common, (numbers[ones + shift], numbers[others + shift]), overlaps)
    linked = is_similar(common + common.T, sizes[firsts, None], sizes[firsts], min_pct)

    roots = np.arange(len(nodes))
    while not np.array_equal(
        lower := np.minimum(roots, np.where(linked, roots, len(nodes)).min(axis=1)),
        roots,
    ):
        roots = lower[lower]
    has_links = linked.any(axis=1)
    return (
        nodes[has_links],
        nodes[roots[has_links]],
        (linked @ weights[firsts])[has_links],
    )
