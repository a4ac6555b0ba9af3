"""Tests for maximal segments against brute force and toxicity on held-out documents. The insults are made-up words."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from daybook.llm.corpus import read_corpus_table
from daybook.llm.segments import maximal_segments
from daybook.llm.toxicity import (
    Calibration,
    drop_toxic,
    fit_toxicity,
    is_held_out,
    score_toxicity,
    toxicity_scores,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_corpus,
    count_ids,
    make_words,
)

NEUTRAL_WORDS = make_words("everyday", 300)
INSULTS = ["grobnak", "grobnaks", "grobnaked", "zwerp", "zwerpish"]


def reference_max_scoring_segments(scores, start, end):
    candidates = [
        (-sum(scores[a:b]), b - a, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    neg_score, _, best_start, best_end = min(candidates, default=(0, 0, 0, 0))
    if neg_score >= 0:
        return []
    return [
        *reference_max_scoring_segments(scores, start, best_start),
        (best_start, best_end - 1, -neg_score),
        *reference_max_scoring_segments(scores, best_end, end),
    ]


def make_comment(seed, n_neutral_words, insults=0):
    rng = random.Random(seed)
    words = rng.choices(NEUTRAL_WORDS, k=n_neutral_words) + rng.choices(
        INSULTS, k=insults
    )
    return " ".join(rng.sample(words, len(words)))


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_corpus(
        spark,
        [
            *((i, make_comment(i, 120, 4 * (i < 40))) for i in range(300)),
            *EDGE_CASE_ROWS,
        ],
    )
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, 0),
        (9003, None),
        (9004, 0),
        (9004, 0),
        (0, 0),
        (12345, 1),
    ]
    return fit_toxicity(
        docs_df,
        make_labels_df(
            spark, [*((i, int(i < 40)) for i in range(300)), *edge_case_labels]
        ),
    )


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.integers(-4, 4), max_size=16))
def test_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == reference_max_scoring_segments(
        scores, 0, len(scores)
    )


def test_detects_all_toxic_passages_in_long_text_despite_unseen_suffixes(spark, model):
    first = f"Zwerp, {make_comment(1, 5)} GROBNAKS zwerp zwerp"
    second = "grobnakery zwerping grobnaking zwerps"
    text = f"é {make_comment(2, 50_000)} {first} {make_comment(3, 50_000)} {second}!"
    actual = collect_by_id(
        score_toxicity(make_corpus(spark, [text, make_comment(4, 100_000)]), model)
    )
    assert [text[passage.start : passage.end] for passage in actual[0].passages] == [
        first,
        second,
    ]
    assert actual[0].score > 0.7 and actual[1].score < 0.05 and not actual[1].passages


def test_same_passage_scores_lower_in_longer_text(spark, model):
    actual = collect_by_id(
        score_toxicity(
            make_corpus(
                spark, [f"zwerp {make_comment(5, n_words)}" for n_words in (10, 20_000)]
            ),
            model,
        )
    )
    assert actual[0].score > actual[1].score


def test_edge_case_rows_are_scored_and_kept(spark, model):
    toxic_text = make_comment(6, 50, insults=5)
    rows = [
        *EDGE_CASE_ROWS,
        (1, toxic_text),
        (1, toxic_text),
        (1, make_comment(7, 50)),
        (None, toxic_text),
    ]
    docs_df = make_corpus(spark, rows)
    scored_rows = score_toxicity(docs_df, model).collect()
    assert count_ids(scored_rows) == count_ids(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert Counter(drop_toxic(docs_df, model).collect()) == Counter(
        row for row in docs_df.collect() if row.text != toxic_text
    )


def test_label_noise_raises_calibration_floor_without_changing_slope_or_intercept():
    evidence = np.array([0.0, 1.0, 1.6, 2.2, 3.0])
    non_toxic_counts = np.array([900, 60, 30, 1, 0])
    baseline_counts, noisy_counts = (
        np.array([n_noisy_labels, 0, 1, 30, 70]) for n_noisy_labels in (0, 40)
    )
    baseline, noisy = (
        Calibration.fit(evidence, toxic_counts, toxic_counts + non_toxic_counts)
        for toxic_counts in (baseline_counts, noisy_counts)
    )
    assert (noisy.intercept, noisy.slope) == (baseline.intercept, baseline.slope)
    assert baseline.floor < 0.001 and noisy.floor == pytest.approx(0.04, abs=0.005)


def test_duplicated_toxic_text_does_not_bias_its_neutral_words(spark):
    neutral_text = " ".join(make_words("harmless", 12))
    rows = [(i, make_comment(i, 120, 4 * (i < 40))) for i in range(300)]
    duplicates = [
        (i, f"{make_comment('copied', 60, insults=4)} {neutral_text}")
        for i in range(300, 450)
    ]
    labels_df = make_labels_df(spark, ((i, int(not 40 <= i < 300)) for i in range(450)))
    fitted_model = fit_toxicity(make_corpus(spark, rows + duplicates), labels_df)
    actual = collect_by_id(
        score_toxicity(
            make_corpus(
                spark, [f"{make_comment(9, 60)} {neutral_text}", duplicates[0][1]]
            ),
            fitted_model,
        )
    )
    assert actual[0].score < 0.05 and actual[1].score > 0.7


def test_model_without_training_data_predicts_non_toxic(spark):
    empty_model = fit_toxicity(make_corpus(spark, []), make_labels_df(spark, []))
    assert (
        score_toxicity(
            make_corpus(spark, [make_comment(8, 10, insults=5)]), empty_model
        )
        .first()
        .score
        < 0.1
    )
    assert score_toxicity(make_corpus(spark, []), empty_model).collect() == []


def test_predictions_match_labels_on_held_out_sample_documents(spark, large_dir):
    labeled_pdf = (
        toxicity_scores(spark, large_dir)
        .join(read_corpus_table(spark, large_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert list(labeled_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labeled_pdf.doc_id
    ]
    held_out_pdf = labeled_pdf[labeled_pdf.held_out]
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() > 0.9
    assert held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() < 0.02


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    read_corpus_table(spark, small_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, small_dir).select("doc_id", "text").repartition(
        3
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_id(toxicity_scores(spark, str(tmp_path))) == collect_by_id(
        toxicity_scores(spark, small_dir)
    )
