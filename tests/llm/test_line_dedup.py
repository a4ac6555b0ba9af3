"""Tests for patience diff and cross-document deduplication of line blocks."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.corpus import read_corpus_table
from daybook.llm.line_dedup import (
    find_common_blocks,
    deduplicate_lines,
    deduplicated_texts,
    drop_common_blocks,
)
from daybook.llm.patience import patience_matches
from tests.llm.texts import EDGE_CASE_ROWS, collect_by_id, make_corpus, make_prose


def make_text_from_outline(outline):
    """Build a text with one line per letter: a long line for uppercase, 12 characters for lowercase."""
    return "\n".join(
        make_prose(letter, 12) if letter.isupper() else letter.strip() * 12
        for letter in outline
    )


def assert_only_duplicates_removed(texts, deduped_texts):
    """Assert that each output keeps its unseen lines in order and has no long line from an earlier text."""
    seen = set()
    for original, deduped in zip(texts, deduped_texts, strict=True):
        before, after = (
            [line.strip() for line in text.split("\n") if line.strip()]
            for text in (original, deduped)
        )
        assert [line for line in after if line not in seen] == [
            line for line in before if line not in seen
        ]
        assert all(len(line) < 30 for line in after if line in seen)
        seen.update(before)


def brute_force_block_dedup(texts, min_block_chars):
    """Yield each text's remaining non-blank lines after checking every block against all blocks in earlier texts."""
    seen = set()
    for text in texts:
        lines = text.split()
        blocks = [
            (range(start, end), tuple(lines[start:end]))
            for start, end in combinations(range(len(lines) + 1), 2)
        ]
        duplicate_indices = {
            i
            for span, block in blocks
            if block in seen and sum(map(len, block)) >= min_block_chars
            for i in span
        }
        seen.update(block for _, block in blocks)
        yield [line for i, line in enumerate(lines) if i not in duplicate_indices]


@settings(deadline=None, database=None)
@given(st.text("abcdefg", max_size=14), st.text("abcdefg", max_size=14))
def test_matches_pair_equal_elements_in_order(left, right):
    pairs = sorted(patience_matches(left, right).items())
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(previous[1] < current[1] for previous, current in zip(pairs, pairs[1:]))
    assert len(patience_matches(left, left)) == len(left)


def test_unique_elements_anchor_the_alignment():
    assert patience_matches("1A}}}}2", "3}}}}A4") == {1: 5}
    assert patience_matches("1}A}xB2", "3}}A}yB4") == {1: 2, 2: 3, 3: 4, 5: 6}


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_removes_duplicate_blocks_from_later_documents(
    spark, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    expected = {
        "AaBbcdefgC": "AaBbcdefgC",
        "DAaE": "DE",  # A short line is removed with an adjacent long line
        "FaG": "FaG",  # An isolated short line is kept
        "HbcdI": "HI",  # Consecutive short lines form a block
        "JdbcK": "JdbcK",  # Reordered short lines do not match
        "LefgMbcd": "LM",  # Reordered blocks still match
        "bcdNbcd": "N",  # Every occurrence of a block is removed
        "Ob c dP": "OP",  # Blank lines do not split a block
        "QDAaEHbcdIR": "QR",  # Adjacent blocks can come from different documents
    }
    texts = [
        *map(make_text_from_outline, expected),
        " " + make_text_from_outline("AaBbcdefgC").replace("\n", "\r\n"),
    ]
    actual = collect_by_id(deduplicate_lines(make_corpus(spark, texts)))
    assert [actual[i].text for i in range(len(texts))] == [
        *map(make_text_from_outline, expected.values()),
        "",
    ]
    assert (actual[1].n_lines_removed, actual[1].n_chars_removed) == (
        2,
        len(make_text_from_outline("Aa")) + 1,
    )


def test_block_shared_by_all_documents_yields_one_pair_per_duplicate(spark):
    texts = [
        f"{make_prose(seed)}\n{make_text_from_outline('Abc')}\n{make_prose(-seed)}"
        for seed in range(1, 400)
    ]
    actual = find_common_blocks(make_corpus(spark, texts)).collect()
    assert sorted((row.doc.id, *row[1:]) for row in actual) == [
        (doc_id, 0, 1, 3) for doc_id in range(1, 399)
    ]


def test_deduplicates_block_of_short_lines_first_seen_separately(spark):
    actual = collect_by_id(
        deduplicate_lines(
            make_corpus(
                spark, map(make_text_from_outline, ["a", "b", "c", *["abc"] * 20])
            )
        )
    )
    assert [actual[i].text for i in range(23)] == [
        *map(make_text_from_outline, ["a", "b", "c", "abc"]),
        *[""] * 19,
    ]


@pytest.mark.parametrize(
    ("min_block_chars", "broadcast_limit"), [(30, "10m"), (45, "-1")]
)
def test_deduplicated_texts_match_brute_force(
    spark, set_conf, min_block_chars, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = random.Random(8)
    lines = [
        letter * size for letter, size in zip("abcdefgh", (0, 1, 5, 9, 10, 15, 29, 30))
    ]
    texts = [
        "\n".join(rng.choices([*lines, f"own{i}"], k=rng.randint(1, 25)))
        for i in range(300)
    ]
    actual = collect_by_id(
        deduplicate_lines(make_corpus(spark, texts), min_block_chars)
    )
    assert [actual[i].text.split() for i in range(len(texts))] == list(
        brute_force_block_dedup(texts, min_block_chars)
    )


def test_removes_only_duplicates_from_random_and_large_documents(spark):
    rng = random.Random(7)
    texts = [
        make_text_from_outline(
            "".join(rng.choices("ABCDEFGHIJKLabcdef ", k=rng.randint(1, 9)))
        )
        for _ in range(150)
    ]
    large_doc_lines = [f"line {i} of a very long document" for i in range(20_000)]
    texts += [
        "\n".join(large_doc_lines),
        "\n".join(reversed(large_doc_lines)),
        make_text_from_outline("Z" * 5000),
        make_text_from_outline("Y" + "Z" * 5000),
    ]
    actual = collect_by_id(deduplicate_lines(make_corpus(spark, texts)))
    assert_only_duplicates_removed(texts, [actual[i].text for i in range(len(texts))])


def test_keeps_edge_case_rows_and_drops_emptied_documents(spark):
    unchanged_rows = [*EDGE_CASE_ROWS, *[(1, make_text_from_outline("AB"))] * 2]
    docs_df = make_corpus(
        spark,
        [
            *unchanged_rows,
            (2, make_text_from_outline("B A")),
            *[(None, make_text_from_outline("AC"))] * 2,
        ],
    )
    deduped_df = drop_common_blocks(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [*unchanged_rows, *[(None, make_text_from_outline("C"))] * 2]
    )


def test_keeps_block_in_one_of_two_documents_with_same_id(spark):
    actual = deduplicate_lines(
        make_corpus(
            spark,
            [(1, make_text_from_outline("AB")), (1, make_text_from_outline("AC"))],
        )
    ).collect()
    assert sorted(row.n_lines_removed for row in actual) == [0, 1]


def test_empty_corpus_returns_no_rows(spark):
    assert deduplicate_lines(make_corpus(spark, [])).collect() == []


def test_removes_only_duplicates_from_sample_documents(spark, medium_dir):
    docs = collect_by_id(read_corpus_table(spark, medium_dir))
    actual = collect_by_id(deduplicated_texts(spark, medium_dir))
    assert_only_duplicates_removed(
        *([rows[doc_id].text for doc_id in sorted(docs)] for rows in (docs, actual))
    )
