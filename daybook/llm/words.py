"""Vectorized word tokenization and hashing for batches of texts."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa

from daybook.llm.batches import lengths_to_offsets, offsets_to_parent_indices

# A character map is a lookup table from code points to normalized symbols. These two values are reserved.
SEPARATOR = 0
SINGLE_CHAR_TOKEN_FLAG = 1 << 31
# Thai, kana and the Han ideographs, which are written without spaces.
UNSPACED_SCRIPTS = (
    (0x0E01, 0x0E4F),
    (0x3041, 0x30FB),
    (0x3400, 0xA000),
    (0x20000, 0x32000),
)
LAST_CASED_PLANE_END = 0x20000
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@cache
def whitespace_char_map() -> np.ndarray:
    """Build a character map that splits on ASCII whitespace and lowercases only A to Z."""
    table = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    table[[ord(space) for space in " \t\n\v\f\r"]] = SEPARATOR
    return table


@cache
def unicode_char_map() -> np.ndarray:
    """Build a case-folding character map in which words are runs of letters, marks and digits.

    In unspaced scripts, each character is a separate word.
    """
    table = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    table[:LAST_CASED_PLANE_END] = [
        (
            ord(character.casefold()[0]) + 1
            if unicodedata.category(character)[0] in "LMN"
            else SEPARATOR
        )
        for character in map(chr, range(LAST_CASED_PLANE_END))
    ]
    for start, end in UNSPACED_SCRIPTS:
        table[start:end] |= np.uint32(SINGLE_CHAR_TOKEN_FLAG)
    return table


def code_points(texts: Sequence[str]) -> np.ndarray:
    """Return the concatenated code points of ``texts``."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def to_strings(texts: pa.Array) -> list[str]:
    """Decode Arrow ``texts`` to strings. Nulls become empty; invalid UTF-8, which Spark allows, becomes U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 output function to unsigned 64-bit ``values``."""
    mixed = values + GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively. ``offsets`` holds each text's first word index."""

    def __init__(self, texts: pa.Array, char_map: np.ndarray):
        strings = to_strings(texts)
        symbols = char_map.take(code_points([" ", " ".join(strings), " "]))
        in_word = symbols != SEPARATOR
        is_single_char = symbols >= SINGLE_CHAR_TOKEN_FLAG
        is_boundary = (
            (in_word[1:] != in_word[:-1]) | is_single_char[1:] | is_single_char[:-1]
        )
        self._starts = np.flatnonzero(is_boundary & in_word[1:])
        self._text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in strings])
        )
        self.lengths = np.flatnonzero(is_boundary & in_word[:-1]) - self._starts
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.text_numbers = offsets_to_parent_indices(self.offsets)

        # A word's hash is the sum of the hashes of its (position, symbol) pairs.
        self._first_symbols = lengths_to_offsets(self.lengths)[:-1]
        packed = np.arange(self.lengths.sum()) - np.repeat(
            self._first_symbols, self.lengths
        )
        packed <<= 32
        packed |= symbols[in_word]
        self._sums = np.zeros(len(packed) + 1, np.uint64)
        np.cumsum(splitmix64(packed.view(np.uint64)), out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.lengths)

    def hashes(self, max_chars: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_chars`` characters."""
        lengths = (
            self.lengths if max_chars is None else np.minimum(self.lengths, max_chars)
        )
        return (
            self._sums[self._first_symbols + lengths] - self._sums[self._first_symbols]
        )

    def starts(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the start offset of each given word within its text, in code points."""
        return (
            self._starts[word_indices]
            - self._text_starts[self.text_numbers[word_indices]]
        )

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.offsets[1:][self.text_numbers] - np.arange(len(self))


def ngram_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """For each word, combine the hashes of the words at ``offsets`` after it. Positions past the end count as 0."""
    factors = splitmix64(np.array(offsets, np.uint64)) | np.uint64(1)
    combined = np.zeros_like(hashes)
    for offset, factor in zip(offsets, factors, strict=True):
        shifted = hashes[offset:]
        combined[: len(shifted)] += shifted * factor
    return combined
