"""Viterbi decoding of piece lattices, per-chunk transfer matrices, and the max-plus scan that combines them.

A boundary's state is the piece that covers the last character before it. A chunk's transfer matrix holds the
best score from each start state to each end state. Max-plus products of these matrices are associative, so a
tree reduction resolves all boundary states, after which each chunk can be decoded independently.
"""

import re
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from daybook.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_list_array,
)
from daybook.llm.piece_model import WORD_MARK, PieceModel
from daybook.llm.words import code_points

LATTICE_CHARS = 1 << 18
WHOLE_WORDS = re.compile(
    f"(?<=[^{WORD_MARK}]){WORD_MARK}.*[^{WORD_MARK}](?={WORD_MARK})", re.DOTALL
)


class BoundaryState(NamedTuple):
    """A piece that crosses or ends at a boundary, with its offsets in the chunk's text."""

    start: int
    end: int
    piece: int


def best_paths(model: PieceModel, texts: Sequence[str]) -> pa.ListArray:
    """Return token ids for normalised ``texts``. Pieces never span words, so each distinct word is decoded once."""
    symbols = code_points(texts)
    text_offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    is_mark = symbols == ord(WORD_MARK)
    is_boundary = np.zeros(len(symbols) + 1, bool)
    is_boundary[1:-1] = is_mark[1:] & ~is_mark[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    if len(word_offsets) == 1:
        return to_list_array(np.empty(0, np.int32), text_offsets)

    buffers = [
        None,
        pa.py_buffer(word_offsets * symbols.itemsize),
        pa.py_buffer(symbols),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    _, offsets_buffer, data_buffer = words.dictionary.buffers()
    offsets = (
        np.frombuffer(offsets_buffer, np.int64, len(words.dictionary) + 1)
        // symbols.itemsize
    )
    dictionary_symbols = np.frombuffer(data_buffer, symbols.dtype, offsets[-1])
    decoded = [
        _viterbi_decode(model, *batch)
        for *batch, _ in _batch_spans(dictionary_symbols, offsets)
    ]
    ids = pa.concat_arrays(decoded).take(words.indices)
    return to_list_array(
        ids.values, ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
    )


def boundary_states(model: PieceModel, text: str, boundary: int) -> list[BoundaryState]:
    """Return the possible states at ``boundary`` in ``text``. Each end of the text has a single empty state."""
    if boundary in (0, len(text)):
        return [BoundaryState(boundary, boundary, model.unknown)]
    return [
        BoundaryState(start, end, model.ids.get(text[start:end], model.unknown))
        for start in range(max(boundary - model.longest, 0), boundary)
        for end in range(boundary, min(start + model.longest, len(text)) + 1)
        if text[start:end] in model.ids or end - start == 1
    ]


def transfer_matrix(model: PieceModel, text: str, start: int, end: int) -> np.ndarray:
    """Return the transfer matrix of the chunk ``text[start:end]``, up to an additive constant.

    Whole words inside the chunk add the same score to every entry, so they are skipped.
    """
    entries, exits = (
        np.array(boundary_states(model, text, boundary)) for boundary in (start, end)
    )
    if inner_words := WHOLE_WORDS.search(text, start, end):
        text = text[: inner_words.start()] + text[inner_words.end() :]
        exits[:, :2] -= len(inner_words[0])
    suffixes = [text[entry_end:] for entry_end in entries[:, 1]]
    rows = []
    for symbols, offsets, spans in _batch_spans(
        code_points(suffixes), lengths_to_offsets(len(text) - entries[:, 1])
    ):
        scores, last_pieces = _viterbi_forward(
            model, symbols, offsets, entries[spans, 2]
        )
        gaps = exits[:, 0] - entries[spans, 1, None]
        start_slots = len(symbols) + np.arange(len(gaps))
        slots = np.where(gaps > 0, offsets[:-1, None] + gaps - 1, start_slots[:, None])
        exit_weights = model.weights(
            last_pieces[slots].ravel(), np.tile(exits[:, 2], len(slots))
        ).reshape(slots.shape)
        rows.append(np.where(gaps >= 0, scores[slots] + exit_weights, -np.inf))
    return np.concatenate(rows)


def best_boundaries(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state of every boundary on the best path, including both endpoints.

    The up-sweep multiplies adjacent matrices in pairs. The down-sweep recovers each product's middle state
    from the states at its endpoints.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
    outer_states = best_boundaries([*products, *matrices[2 * len(pairs) :]])
    states = []
    for (left, right), (start_state, end_state) in zip(pairs, pairwise(outer_states)):
        states += [start_state, int(np.argmax(left[start_state] + right[:, end_state]))]
    return states + outer_states[len(pairs) :]


def _batch_spans(symbols: np.ndarray, offsets: np.ndarray):
    """Yield the symbols, offsets and span slice for each batch of about ``LATTICE_CHARS`` symbols."""
    batch_starts = np.unique(
        np.searchsorted(offsets, np.arange(LATTICE_CHARS, offsets[-2], LATTICE_CHARS))
    )
    for start, end in pairwise([0, *batch_starts, len(offsets) - 1]):
        yield symbols[offsets[start] : offsets[end]], offsets[
            start : end + 1
        ] - offsets[start], slice(start, end)


def _viterbi_forward(
    model: PieceModel, symbols: np.ndarray, offsets: np.ndarray, prev_ids
) -> tuple[np.ndarray, ...]:
    """Run the Viterbi forward pass vectorised over all spans, each starting after its piece in ``prev_ids``.

    Returns the best score and its last piece after each symbol, followed by each span's initial values.
    """
    n_symbols = len(symbols)
    span_ids = offsets_to_parent_indices(offsets)
    positions = np.arange(n_symbols) - offsets[span_ids]
    starts, pieces = model.edges(symbols, np.diff(offsets)[span_ids] - positions)
    ends = starts + model.lengths[pieces] - 1
    steps = positions[ends].astype(np.min_scalar_type(positions.max(initial=0)))
    order = np.argsort(steps, kind="stable")
    origins = np.where(positions > 0, np.arange(n_symbols) - 1, n_symbols + span_ids)[
        starts[order]
    ]
    ends, pieces = ends[order], pieces[order]

    scores = np.concatenate([np.full(n_symbols, -np.inf), np.zeros(len(offsets) - 1)])
    last_pieces = np.full(len(scores), model.unknown, np.int32)
    last_pieces[n_symbols:] = prev_ids
    for start, stop in pairwise(lengths_to_offsets(np.bincount(steps)).tolist()):
        origin = origins[start:stop]
        end = ends[start:stop]
        piece = pieces[start:stop]
        candidate_scores = scores[origin] + model.weights(last_pieces[origin], piece)
        np.maximum.at(scores, end, candidate_scores)
        is_best = candidate_scores == scores[end]
        last_pieces[end[is_best]] = piece[is_best]
    return scores, last_pieces


def _viterbi_decode(
    model: PieceModel, symbols: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Return the token ids on the best path through each span. Spans must be non-empty."""
    last_pieces = _viterbi_forward(model, symbols, offsets, model.unknown)[1]
    on_path = np.zeros(len(symbols), bool)
    positions = offsets[1:] - 1
    span_starts = offsets[:-1]
    while len(positions):
        on_path[positions] = True
        positions = positions - model.lengths[last_pieces[positions]]
        positions, span_starts = (
            positions[positions >= span_starts],
            span_starts[positions >= span_starts],
        )
    ends = np.flatnonzero(on_path)
    ids, id_offsets = model.with_byte_fallback(last_pieces[ends], symbols[ends])
    return to_list_array(ids, id_offsets[np.searchsorted(ends, offsets)])
