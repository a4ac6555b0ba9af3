"""Tests for line cleaning on handwritten cases, metrics against brute force, and verdicts against labels."""

import random
import re
from collections import Counter

from daybook.llm.corpus import read_corpus_table
from daybook.llm.quality_rules import clean_documents, quality_verdicts
from tests.llm.texts import EDGE_CASE_ROWS, collect_by_id, make_corpus, make_prose

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "b ", "\n", "é# ", "\r", "<\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 70))) for _ in range(300)]
    rows = [
        *enumerate(
            [*texts, "a a a a a", "a a a a a a", "\n".join([make_prose(1, 50_000)] * 2)]
        ),
        *EDGE_CASE_ROWS,
    ]
    actual = clean_documents(make_corpus(spark, rows)).select(*METRIC_COLUMNS).collect()
    assert Counter(map(tuple, actual)) == Counter(
        reference_metrics(*row) for row in rows
    )


def test_removes_only_low_quality_lines(spark):
    first = make_prose(1, 60)
    second = make_prose(2, 60) + " It costs $5 & rose 3% before it was cut"
    lines = [
        "Home | News | Sport | Weather",
        first,
        "",
        "« Next page »",
        "BUY!!! NOW!!! CHEAP!!!",
        "a heading without a stop",
        second,
        "© Example Ltd. All Rights Reserved.",
    ]
    (row,) = clean_documents(make_corpus(spark, ["\n".join(lines)])).collect()
    assert row.clean_text == f"{first}\n\n{second}"
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 2)
    assert row.kept


def test_rejects_document_only_when_threshold_exceeded(spark):
    body = make_prose(3, 30)[:119] + "."
    actual = collect_by_id(
        clean_documents(
            make_corpus(
                spark,
                [f"{body}\n{'x' * 80}", f"{body}\n{'x' * 81}", "Too short.", None],
            )
        )
    )
    assert actual[0].lost_share == 0.4
    assert [actual[i].kept for i in range(4)] == [True, False, False, False]
    assert actual[3].clean_text == ""


def test_empty_corpus_returns_no_rows(spark):
    assert clean_documents(make_corpus(spark, [])).collect() == []


def test_verdicts_match_labels_without_shuffle_or_python_udfs(
    spark, medium_dir, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", "1m")
    verdicts_df = quality_verdicts(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Exchange",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )
    labeled_pdf = verdicts_df.join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    ).toPandas()
    assert (
        labeled_pdf[(labeled_pdf.quality == 1) & ~labeled_pdf.base_failed].kept.mean()
        > 0.98
    )
    assert labeled_pdf[labeled_pdf.quality == 0].kept.mean() < 0.05
