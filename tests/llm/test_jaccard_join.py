"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from daybook.llm import tiling
from daybook.llm.corpus import read_corpus_table
from daybook.llm.fragment_overlaps import tile_links
from daybook.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_documents,
    similarity_components,
)
from daybook.llm.sql import SIMILARITY_COMPONENTS_SQL
from tests.compare import assert_same_rows, run_sql
from tests.llm.texts import EDGE_CASE_ROWS, make_corpus, make_words
from tests.rows import get_physical_plan


def brute_force_jaccard_join(rows, config):
    def get_shingles(text):
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        return {
            tuple(words[i : i + config.n])
            for i in range(max(len(words) - config.n + 1, bool(words)))
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    components, link_counts = list(range(len(rows))), Counter()
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= config.min_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts.update((left, right))
            components = [
                components[left] if component == components[right] else component
                for component in components
            ]

    def get_min_doc_id(component):
        return min(
            (
                doc_id
                for (doc_id, _), label in zip(rows, components)
                if label == component and doc_id is not None
            ),
            default=None,
        )

    return Counter(
        (doc_id, len(shingle_sets[i]), get_min_doc_id(components[i]), link_counts[i])
        for i, (doc_id, _) in enumerate(rows)
    )


def make_varied_texts():
    rng, texts = random.Random(8), []
    for cluster_id, (size, n_copies) in enumerate(
        [(150, 70), (60, 12), (25, 8), (400, 6), (4, 4), (2, 3), (30_000, 2)]
    ):
        for _ in range(n_copies):
            words = make_words(cluster_id, size)
            for _ in range(rng.choice((0, 1, 1, 2, 3, 6))):
                words[rng.randrange(size)] = rng.choice(["same", f"new{rng.random()}"])
            texts.append(
                rng.choice((" ", "\n", " \t")).join(
                    words[: size - rng.choice((0, 0, 1))]
                )
            )
    chain_words = make_words("chain", 260)
    texts += [
        " ".join(chain_words[start : start + 100])
        for start in rng.sample(range(0, 160, 4), 40)
    ]
    texts += [
        " ".join([*make_words(size, size), f"stamp{i}"])
        for size in (14, 90)
        for i in range(15)
    ]
    texts += [" ".join(make_words(14, 14)), texts[0].upper(), "É b c", "é b c"]
    # Pairs exactly at and just below both similarity thresholds.
    texts += [
        " ".join(make_words(seed, size))
        for seed, sizes in enumerate([(11, 12), (10, 11), (8, 9), (7, 8)], 100)
        for size in sizes
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0])]


@pytest.mark.parametrize(
    ("similarity", "broadcast_limit"),
    [
        (SimilarityConfig(3, 90, sets_per_block=7), "-1"),
        (SimilarityConfig(5, 80), "10m"),
        (SimilarityConfig(1, 30, 16), "10m"),
    ],
)
def test_components_and_links_match_brute_force(
    spark, set_conf, similarity, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = make_varied_texts()
    actual = find_similar_documents(make_corpus(spark, rows), similarity).collect()
    assert Counter(map(tuple, actual)) == brute_force_jaccard_join(rows, similarity)


def test_keeps_only_first_document_per_component(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    words = make_words(1, 100)
    duplicates = [
        (5, " ".join(words)),
        (3, " ".join(words[2:])),
        (3, " ".join(words[2:])),
        (None, " ".join(words)),
    ]
    docs_df = make_corpus(spark, [*EDGE_CASE_ROWS, *duplicates])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput \[[23]\]: \[doc#\d+, row#",
                get_physical_plan(deduped_df),
            )
        )
        == 1
    )
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        {*EDGE_CASE_ROWS, duplicates[1]}
    )


def make_edited_text(positions):
    return " ".join(
        f"changed{i}" if i in positions else word
        for i, word in enumerate(make_words("edition", 300))
    )


def test_deduplicates_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    cluster = [
        make_edited_text(positions) for positions in combinations(range(5, 185, 6), 2)
    ]
    # Outliers that match, respectively, one cluster member, only the first outlier, and nothing.
    outliers = [
        make_edited_text({5, 11, *range(200, end, 6)}) for end in (230, 260)
    ] + [make_edited_text({17, *range(190, 290, 6)})]
    outliers += [make_edited_text({23, 29, *range(202, 244, 6)})]
    rows = list(
        enumerate(
            [*cluster, *outliers, *(text for _, text in make_varied_texts()[:100])]
        )
    )
    config = SimilarityConfig(5, 80, sets_per_block=12)
    assignment_counts = []

    def tile_links_spy(nodes, assignments, min_pct):
        assignment_counts.append(assignments.count())
        return tile_links(nodes, assignments, min_pct)

    monkeypatch.setattr(tiling, "tile_links", tile_links_spy)
    retained_ids = sorted(
        row.doc_id
        for row in drop_near_duplicates(make_corpus(spark, rows), config).collect()
    )
    assert retained_ids == sorted(
        {component for _, _, component, _ in brute_force_jaccard_join(rows, config)}
    )
    assert retained_ids[:3] == [0, len(cluster) + 2, len(cluster) + 3]
    # An all-pairs comparison would assign each member to a tile for each of the cluster's 37 blocks.
    assert len(assignment_counts) == 2 and sum(assignment_counts) < 6 * len(rows)


def test_empty_corpus_returns_no_rows(spark):
    assert find_similar_documents(make_corpus(spark, [])).collect() == []


def test_sample_components_match_reference_sql(spark, medium_dir):
    expected = run_sql(
        medium_dir,
        SIMILARITY_COMPONENTS_SQL,
        documents=read_corpus_table(spark, medium_dir).toArrow(),
    )
    assert_same_rows(similarity_components(spark, medium_dir).toArrow(), expected)
