"""A SentencePiece model as a max-plus lattice, where the best path through a text gives its encoding.

In a unigram model, an edge's weight is its piece's score. A BPE model merges greedily and has no such scores,
but its encoding is the only path where every adjacent pair of pieces is also the encoding of their concatenation
(Berglund and van der Merwe, 2023). A BPE edge therefore has weight 0 after a compatible piece and negative
infinity otherwise.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from daybook.llm.batches import lengths_to_offsets

WORD_MARK = "▁"
CODE_POINT_BITS = 21
PAIR_CACHE_SLOTS = 2_097_143

# Field numbers and enum values from the model file's protobuf schema.
PIECE_FIELD, TRAINER_FIELD, TYPE_FIELD = 1, 2, 3
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNKNOWN_PENALTY = 10.0


class PieceModel:
    """A unigram or BPE vocabulary. User-defined pieces and pieces that span words are not supported."""

    def __init__(self, serialized: bytes):
        self._processor = SentencePieceProcessor(model_proto=serialized)
        fields = list(_iter_protobuf_fields(serialized))
        piece_types = [
            dict(_iter_protobuf_fields(value)).get(TYPE_FIELD, NORMAL)
            for field, value in fields
            if field == PIECE_FIELD
        ]
        self._algorithm = dict(
            _iter_protobuf_fields(dict(fields).get(TRAINER_FIELD, b""))
        ).get(TYPE_FIELD, UNIGRAM)
        self._pieces = self._processor.id_to_piece(list(range(len(piece_types))))
        self.ids = {
            piece: piece_id
            for piece_id, piece in enumerate(self._pieces)
            if piece_types[piece_id] == NORMAL
        }
        if self._algorithm not in (UNIGRAM, BPE) or {USER_DEFINED, UNUSED} & set(
            piece_types
        ):
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )
        if any(WORD_MARK in piece.lstrip(WORD_MARK) for piece in self.ids):
            raise ValueError("pieces that span words are not supported")

        self.unknown = self._processor.unk_id()
        self.lengths = np.array(
            [len(piece) if piece in self.ids else 1 for piece in self._pieces], np.int32
        )
        self.longest = int(self.lengths.max())
        self.byte_ids = np.flatnonzero(np.array(piece_types) == BYTE)
        self._scores = np.array(
            self._processor.get_score(list(range(len(piece_types))))
        )
        self._scores[self.unknown] = (
            self._scores[list(self.ids.values())].min() - UNKNOWN_PENALTY
        )
        self._priorities = {
            piece: float(self._scores[piece_id]) for piece, piece_id in self.ids.items()
        }
        self._pair_memo = np.full(PAIR_CACHE_SLOTS, -1, np.int64)
        self._surfaces = pa.array(
            map(self._surface, self._pieces, piece_types), pa.large_binary()
        )
        self._has_mark = np.array(
            [piece.startswith(WORD_MARK) for piece in self._pieces]
        )

        prefixes = sorted(
            {piece[:end] for piece in self.ids for end in range(1, len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)} | {"": -1}
        self._branches = pd.Index(
            [
                nodes[prefix[:-1]] << CODE_POINT_BITS | ord(prefix[-1])
                for prefix in prefixes
            ]
        )
        self._piece_at = np.array(
            [self.ids.get(prefix, -1) for prefix in prefixes] + [-1], np.int32
        )

    def normalize(self, text: str) -> str:
        """Apply the model's normalization to ``text``, replacing spaces with word boundary markers."""
        return self._processor.normalize(text)

    def edges(
        self, code_points: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and ids of all matching pieces, shortest first.

        ``max_lengths`` limits the piece length at each offset. Out-of-vocabulary characters get the unknown id.
        """
        starts = np.arange(len(code_points), dtype=np.int32)
        matches = []
        nodes = np.full(len(code_points), -1, np.int64)
        for depth in range(self.longest):
            nodes = self._branches.get_indexer(
                nodes << CODE_POINT_BITS | code_points[starts + depth]
            )
            piece_ids = self._piece_at[nodes]
            if not depth:
                piece_ids[piece_ids < 0] = self.unknown
            matches.append((starts[piece_ids >= 0], piece_ids[piece_ids >= 0]))
            can_extend = (nodes >= 0) & (max_lengths[starts] > depth + 1)
            starts = starts[can_extend]
            nodes = nodes[can_extend]
            if not len(starts):
                break
        return tuple(map(np.concatenate, zip(*matches)))

    def weights(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return each piece's edge weight given the previous piece, which is the unknown id at the start of a text."""
        if self._algorithm == UNIGRAM:
            return self._scores[piece_ids]
        pairs = prev_ids.astype(np.int64) * len(self._pieces) + piece_ids
        entries = self._pair_memo[pairs % PAIR_CACHE_SLOTS]
        cache_misses = np.flatnonzero(entries >> 1 != pairs)
        if len(cache_misses):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            new_entries = new_pairs << 1 | [
                self._may_follow(*divmod(pair, len(self._pieces)))
                for pair in new_pairs.tolist()
            ]
            self._pair_memo[new_pairs % PAIR_CACHE_SLOTS] = new_entries
            entries[cache_misses] = new_entries[inverse]
        return np.where(entries & 1, 0.0, -np.inf)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each sequence of ``ids`` delimited by ``offsets``. Invalid UTF-8 is replaced with U+FFFD."""
        ids = np.where((ids >= 0) & (ids < len(self._pieces)), ids, self.unknown)
        _, byte_offsets, data = self._surfaces.take(ids).buffers()
        byte_offsets, data = np.frombuffer(
            byte_offsets, np.int64, len(ids) + 1
        ), memoryview(data)
        starts = byte_offsets[offsets[:-1]]
        ends = byte_offsets[offsets[1:]]
        if self.normalize("a").startswith(WORD_MARK):
            non_empty = starts < ends
            starts[non_empty] += self._has_mark[
                ids[np.searchsorted(byte_offsets, starts[non_empty], side="right") - 1]
            ]
        return [
            str(data[start:end], "utf-8", "replace") for start, end in zip(starts, ends)
        ]

    def with_byte_fallback(
        self, piece_ids: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand unknown pieces into UTF-8 byte ids. Return the new ids and each original piece's offset in them."""
        needs_fallback = (piece_ids == self.unknown) & bool(len(self.byte_ids))
        widths = np.ones(len(piece_ids), np.int64)
        widths[needs_fallback] += np.searchsorted(
            (0x80, 0x800, 0x10000), code_points[needs_fallback], side="right"
        )
        utf8_bytes = np.frombuffer(
            code_points[needs_fallback].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(piece_ids, widths)
        ids[np.repeat(needs_fallback, widths)] = self.byte_ids[utf8_bytes]
        return ids, lengths_to_offsets(widths)

    def _may_follow(self, prev_id: int, next_id: int) -> bool:
        pair = [
            self._pieces[piece_id]
            for piece_id in (prev_id, next_id)
            if piece_id != self.unknown
        ]
        return self._merged("".join(pair)) == pair

    def _merged(self, characters: Sequence[str]) -> list[str]:
        """Apply BPE to a short sequence: repeatedly merge the highest-scoring adjacent pair, leftmost on ties."""
        parts = list(characters)
        while len(parts) > 1:
            scores = [
                self._priorities.get(left + right, -np.inf)
                for left, right in zip(parts, parts[1:])
            ]
            best_idx = scores.index(max(scores))
            if scores[best_idx] == -np.inf:
                break
            parts[best_idx : best_idx + 2] = [parts[best_idx] + parts[best_idx + 1]]
        return parts

    def _surface(self, piece: str, piece_type: int) -> bytes:
        if piece_type == BYTE:
            return bytes([int(piece[1:-1], 16)])
        if piece_type == NORMAL:
            return piece.replace(WORD_MARK, " ").encode()
        return (
            self._processor.decode([self.unknown]).encode()
            if piece_type == UNKNOWN
            else b""
        )


@lru_cache(maxsize=2)
def load_model(serialized: bytes) -> PieceModel:
    """Deserialize a model, caching it so that each worker builds it only once."""
    return PieceModel(serialized)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] & 0x80:
            pos += 1
        pos += 1
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:pos]))

    while pos < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field, message[pos - size : pos]
