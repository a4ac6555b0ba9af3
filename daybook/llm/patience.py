"""Patience diff: align two sequences on the elements that occur exactly once in each."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence


def patience_matches(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> dict[int, int]:
    """Map each aligned index in ``left`` to its matching index in ``right``. The alignment preserves order."""
    matches = {}
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_end, right_start, right_end = gaps.pop()
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_start] == right[right_start]
        ):
            matches[left_start] = right_start
            left_start = left_start + 1
            right_start = right_start + 1
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches[left_end] = right_end

        left_unique, right_unique = _unique_positions(
            left, left_start, left_end
        ), _unique_positions(right, right_start, right_end)
        anchors = _longest_increasing_subsequence(
            [
                (pos, right_unique[value])
                for value, pos in left_unique.items()
                if value in right_unique
            ]
        )
        for left_pos, right_pos in anchors:
            matches[left_pos] = right_pos
            gaps.append((left_start, left_pos, right_start, right_pos))
            left_start = left_pos + 1
            right_start = right_pos + 1
        if anchors:
            gaps.append((left_start, left_end, right_start, right_end))
    return matches


def _unique_positions(
    values: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    """Map each value that occurs exactly once in ``values[start:end]`` to its index, in index order."""
    positions = {}
    for pos in range(start, end):
        positions[values[pos]] = None if values[pos] in positions else pos
    return {value: pos for value, pos in positions.items() if pos is not None}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence of ``pairs`` whose second elements increase, using patience sorting."""
    pile_tops, top_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
