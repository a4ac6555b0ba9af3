"""All maximal-scoring segments of a sequence, in linear time (Ruzzo and Tompa, ISMB 1999)."""

from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    first: int
    last: int
    low: float
    high: float
    # Index of the nearest earlier candidate with a smaller ``low``. These back pointers keep the scan linear.
    lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the first index, last index (inclusive) and score of every maximal-scoring segment."""
    positive_indices = np.flatnonzero(scores > 0)
    if not len(positive_indices):
        return []
    highs = np.cumsum(scores)[positive_indices]
    candidates: list[_Candidate] = []
    for last, low, high in zip(
        positive_indices.tolist(),
        (highs - scores[positive_indices]).tolist(),
        highs.tolist(),
    ):
        first, prev_idx = last, len(candidates) - 1
        while prev_idx >= 0 and (
            candidates[prev_idx].low >= low or candidates[prev_idx].high < high
        ):
            prev = candidates[prev_idx]
            if prev.low < low:
                first, low = prev.first, prev.low
                del candidates[prev_idx:]
            prev_idx = prev.lower
        candidates.append(_Candidate(first, last, low, high, prev_idx))
    return [
        (segment.first, segment.last, segment.high - segment.low)
        for segment in candidates
    ]
