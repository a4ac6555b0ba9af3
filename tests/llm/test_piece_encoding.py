"""Tests for max-plus scan tokenization against SentencePiece, and for encode/decode round trips."""

import os
import random
from collections import Counter
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from daybook.llm.corpus import read_corpus_table
from daybook.llm.max_plus import best_boundaries, best_paths
from daybook.llm.piece_encoding import DEFAULT_MODEL, PieceCodec, encoded_documents
from daybook.llm.piece_model import load_model
from tests.llm.texts import EDGE_CASE_ROWS, collect_by_id, make_corpus, make_prose

TEXT_FRAGMENTS = [
    "the",
    "international",
    "ing",
    "a",
    "=",
    "====",
    " ",
    " " * 9,
    "\n",
    "日本",
    "é",
    "🦩",
    "<s>",
    "▁",
    "7",
]


@cache
def read_bpe_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@cache
def load_reference_tokenizer(model_proto: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model_proto)


def make_edge_case_texts(fragments):
    rng = random.Random(9)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(120)
    ] + ["a" * 150, "ab" * 70]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
    )
)
def test_best_paths_match_sentencepiece(texts):
    model = load_model(read_bpe_model())
    assert best_paths(
        model, list(map(model.normalize, texts))
    ).to_pylist() == load_reference_tokenizer(read_bpe_model()).encode(texts)


@pytest.mark.parametrize("chunks", range(1, 8))
def test_scan_finds_highest_scoring_state_sequence(chunks):
    rng = np.random.default_rng(chunks)
    sizes = [1, *rng.integers(1, 4, chunks - 1), 1]
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]

    def score_path(states):
        return sum(
            matrix[from_state, to_state]
            for matrix, from_state, to_state in zip(matrices, states, states[1:])
        )

    assert tuple(best_boundaries(matrices)) == max(
        product(*map(range, sizes)), key=score_path
    )


@pytest.mark.parametrize("chunk_chars", [16, 37])
def test_token_ids_match_sentencepiece_for_arbitrary_chunk_boundaries(
    spark, chunk_chars
):
    texts = [*make_edge_case_texts(TEXT_FRAGMENTS), " " * 100]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *[(None, texts[0])] * 2]
    actual = (
        PieceCodec(spark, chunk_chars=chunk_chars)
        .encode(make_corpus(spark, rows))
        .collect()
    )
    expected = Counter(
        (doc_id, tuple(load_reference_tokenizer(read_bpe_model()).encode(text or "")))
        for doc_id, text in rows
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == expected


def test_unigram_model_returns_highest_scoring_paths(spark, tmp_path):
    # The last value of a protobuf field takes precedence, so this sets the model type to unigram and keeps the pieces.
    unigram_proto = read_bpe_model() + bytes([0x12, 2, 0x18, 1])
    (tmp_path / "unigram.model").write_bytes(unigram_proto)
    texts = make_edge_case_texts(
        ["the", " the", "international", "ing", " and", "est", "re"]
    )
    actual = collect_by_id(
        PieceCodec(spark, str(tmp_path / "unigram.model"), 20).round_trips(
            make_corpus(spark, texts)
        )
    )
    get_score = load_reference_tokenizer(unigram_proto).get_score

    @cache
    def get_best_score(suffix):
        piece_ids = {
            end: load_reference_tokenizer(unigram_proto).piece_to_id(suffix[:end])
            for end in range(1, min(len(suffix), 16) + 1)
        }
        return max(
            (
                get_score(piece_id) + get_best_score(suffix[end:])
                for end, piece_id in piece_ids.items()
                if piece_id
            ),
            default=0,
        )

    for doc_id, text in enumerate(texts):
        assert actual[doc_id].round_trip
        assert sum(get_score(actual[doc_id].ids)) == get_best_score(
            load_reference_tokenizer(unigram_proto).normalize(text)
        )
    assert any(
        actual[doc_id].ids != load_reference_tokenizer(read_bpe_model()).encode(text)
        for doc_id, text in enumerate(texts)
    )


def test_large_documents_round_trip(spark):
    texts = [
        make_prose(1, 100_000),
        make_prose(2, 15_000).replace(" ", ""),
        "日本語の文章。" * 10_000,
        "a ▁ mark",
    ]
    actual = collect_by_id(PieceCodec(spark).round_trips(make_corpus(spark, texts)))
    assert [actual[i].ids for i in range(4)] == load_reference_tokenizer(
        read_bpe_model()
    ).encode(texts)
    assert [actual[i].round_trip for i in range(4)] == [True, True, True, False]


def test_decode_matches_sentencepiece_and_handles_invalid_ids(spark):
    valid_sequences = [[1, 415, 2], [415, 0, 415], [243, 162], [28705], [35, 415], []]
    rows = [
        (row_id, ids, "old")
        for row_id, ids in enumerate([*valid_sequences, None, [None, -1, 10**6]])
    ]
    encoded_df = spark.createDataFrame(
        rows, "`row.id` int, ids array<long>, text string"
    )
    actual = collect_by_id(PieceCodec(spark).decode(encoded_df))
    expected = [
        load_reference_tokenizer(read_bpe_model()).decode(ids)
        for ids in [*valid_sequences, [], [0, 0, 0]]
    ]
    assert [actual[i].text.replace("�", "") for i in range(8)] == [
        text.replace("�", "") for text in expected
    ]


def test_round_trip_handles_empty_corpus_and_null_text(spark):
    assert PieceCodec(spark).round_trips(make_corpus(spark, [])).collect() == []
    assert PieceCodec(spark).round_trips(make_corpus(spark, [None])).collect() == [
        (0, 0, [], True)
    ]


def test_sample_token_ids_match_sentencepiece(spark, medium_dir):
    docs = collect_by_id(read_corpus_table(spark, medium_dir))
    actual = collect_by_id(encoded_documents(spark, medium_dir))
    assert [actual[doc_id].ids for doc_id in docs] == load_reference_tokenizer(
        read_bpe_model()
    ).encode([doc.text for doc in docs.values()])
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) for row in actual.values()
    )
