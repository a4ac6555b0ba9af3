"""Tests for word hashing against a regex reference, and for size-bounded batch slicing."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.batches import map_slices
from daybook.llm.words import (
    TokenizedTexts,
    unicode_char_map,
    whitespace_char_map,
    to_strings,
)
from tests.llm.texts import make_corpus


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAÉé \t\n\x00\xa0🙂", max_size=12), min_size=1, max_size=5))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = TokenizedTexts(pa.array(texts), whitespace_char_map())
    matches = [
        (i, match)
        for i, text in enumerate(texts)
        for match in re.finditer(r"[^ \t\n]+", text)
    ]
    assert words.text_numbers.tolist() == [i for i, _ in matches]
    assert words.starts(np.arange(len(words))).tolist() == [
        match.start() for _, match in matches
    ]
    normalized_words = [match[0].replace("A", "a") for _, match in matches]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(normalized_words, hashes)))
        == len(set(normalized_words))
        == len(set(hashes))
    )


def test_unicode_tokenization_ignores_case_and_punctuation_and_splits_unspaced_scripts():
    words = TokenizedTexts(
        pa.array(["“École,” ΟΔΟΣ—42 日本", "école οδος 42 日 本"]), unicode_char_map()
    )
    assert words.offsets.tolist() == [0, 5, 10]
    assert words.hashes()[:5].tolist() == words.hashes()[5:].tolist()


def test_prefix_hash_matches_hash_of_identical_whole_word():
    assert (
        len(
            set(
                TokenizedTexts(pa.array(["walk walking walked"]), unicode_char_map())
                .hashes(4)
                .tolist()
            )
        )
        == 1
    )


def test_invalid_utf8_is_replaced():
    assert to_strings(pa.array([b"a\xffb"]).view(pa.string())) == ["a�b"]


def test_slices_respect_byte_limit_and_preserve_all_rows(spark):
    texts_df = make_corpus(spark, ["x" * 100] * 60 + ["x" * 5000]).select("text")
    slice_stats_df = map_slices(
        texts_df,
        lambda batch: {"n": [len(batch)], "bytes": [batch.nbytes]},
        "n long, bytes long",
        500,
    )
    actual = slice_stats_df.collect()
    assert sum(row.n for row in actual) == 61
    assert all(row.bytes <= 500 or row.n == 1 for row in actual)
