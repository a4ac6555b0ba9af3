"""Tests for spaced-seed decontamination, checked against a brute-force sliding-window search."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import pytest

from daybook.llm import decontamination
from daybook.llm.corpus import read_corpus_table
from daybook.llm.decontamination import (
    MIN_EQUAL,
    SEED_MASKS,
    WINDOW,
    benchmark_contamination,
    detect_contamination,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_corpus,
    count_ids,
    make_prose,
    make_words,
)


def overlaps(text, item):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    min_matches = min(math.ceil(0.75 * len(item_words)), MIN_EQUAL)
    for shift in range(-len(item_words), len(doc_words)) if item_words else ():
        matches = [
            i
            for i, word in enumerate(item_words)
            if 0 <= i + shift < len(doc_words) and doc_words[i + shift] == word
        ]
        if any(
            last - first < WINDOW
            for first, last in zip(matches, matches[min_matches - 1 :])
        ):
            return True
    return False


def test_seed_masks_cover_all_allowed_substitutions():
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(WINDOW - len(mask) + 1)
    ]
    for substituted in combinations(range(WINDOW), WINDOW - MIN_EQUAL):
        assert any(placement.isdisjoint(substituted) for placement in placements)


def test_detects_short_items_with_up_to_a_quarter_of_words_substituted(spark):
    items = {size: [f"w{size}x{i}" for i in range(size)] for size in range(1, WINDOW)}
    variants = [
        (
            size,
            count,
            " ".join(
                "other" if i in substituted else word for i, word in enumerate(item)
            ),
        )
        for size, item in items.items()
        for count in range(size // 4 + 2)
        for substituted in combinations(range(size), count)
    ]
    benchmark_df = make_corpus(
        spark, [(size, " ".join(item)) for size, item in items.items()], "item_id"
    )
    actual = find_overlaps(
        make_corpus(spark, [text for _, _, text in variants]), benchmark_df
    ).collect()
    expected = [
        (doc_id, size, size - count)
        for doc_id, (size, count, _) in enumerate(variants)
        if count <= size // 4
    ]
    assert sorted((row.doc.id, row.item_id, row.n_equal) for row in actual) == expected


@pytest.mark.parametrize("is_large", [False, True])
def test_overlaps_match_brute_force(spark, set_conf, monkeypatch, is_large):
    if is_large:
        set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", 64)
    rng = random.Random(6)
    items = [
        " ".join(make_words(("item", n), size))
        for n, size in enumerate((5, 6, 9, 12, 16, 25, 40, 40))
    ]

    def make_text_with_noisy_item(seed):
        substitution_rate = rng.choice((0, 0.1, 0.25, 0.4))
        words = rng.choice(items).split()[rng.choice((0, 0, 3)) :]
        noisy_words = [
            "other" if rng.random() < substitution_rate else word for word in words
        ]
        return " ".join(
            [
                *make_words(seed, rng.choice((0, 30))),
                *noisy_words,
                *make_words(-seed, rng.choice((0, 3))),
            ]
        )

    texts = [make_text_with_noisy_item(seed) for seed in range(1, 200)]
    expected = {
        (d, i)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        if overlaps(text, item)
    }
    actual = find_overlaps(
        make_corpus(spark, texts), make_corpus(spark, items, "item_id")
    ).collect()
    assert 40 < len(expected) < 160
    assert {(row.doc.id, row.item_id) for row in actual} == expected


def test_locates_overlap_despite_case_punctuation_and_substitutions(spark):
    item = make_words("item", 24)
    passage = ", ".join(
        "other" if i % 4 == 2 else word.upper() for i, word in enumerate(item)
    )
    text = f"🙂 {make_prose(1, 100_000)} “{passage}” {make_prose(2)}"
    (overlap,) = find_overlaps(
        make_corpus(spark, [text]), make_corpus(spark, [" ".join(item)], "item_id")
    ).collect()
    assert text[overlap.start : overlap.end] == passage
    assert (overlap.n_words, overlap.n_equal) == (24, 18)


def test_detect_and_drop_handle_edge_case_rows(spark):
    item = make_prose("item", 20)
    rows = [*EDGE_CASE_ROWS, (1, item), (1, item), (1, make_prose(1)), (None, item)]
    docs_df = make_corpus(spark, rows)
    benchmark_df = make_corpus(
        spark, [(8, item), (8, item), (7, item), (None, None), (2, "")], "item_id"
    )
    report = detect_contamination(docs_df, benchmark_df).collect()
    assert count_ids(report) == count_ids(rows)
    assert Counter(tuple(r) for r in report if r.contaminated) == {
        (1, True, 2, 20, 7): 2,
        (None, True, 2, 20, 7): 1,
    }
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert Counter(clean_df.collect()) == Counter(
        row for row in docs_df.collect() if row.text != item
    )


def test_empty_tables(spark):
    assert (
        detect_contamination(
            make_corpus(spark, []), make_corpus(spark, [make_prose(1)], "item_id")
        ).collect()
        == []
    )
    assert (
        not detect_contamination(
            make_corpus(spark, [make_prose(1)]), make_corpus(spark, [], "item_id")
        )
        .first()
        .contaminated
    )


def test_flags_sample_documents_containing_benchmark_items(spark, medium_dir):
    flagged_ids = {
        doc_id
        for doc_id, row in collect_by_id(
            benchmark_contamination(spark, medium_dir)
        ).items()
        if row.contaminated
    }
    items = [
        item.text
        for item in read_corpus_table(spark, medium_dir, "benchmark").collect()
    ]
    docs = collect_by_id(read_corpus_table(spark, medium_dir))
    exact_match_ids = {
        doc_id
        for doc_id, doc in docs.items()
        if any(item in doc.text for item in items)
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert all(
        any(overlaps(docs[doc_id].text, item) for item in items)
        for doc_id in flagged_ids - exact_match_ids
    )
